"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagweave.plans import (
    captures,
    dense,
    estimates,
    graphs,
    learning,
    network,
    posts,
    streams,
    topics,
    updates,
    watchlists,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    topics,
    dense,
    captures,
    posts,
    watchlists,
    graphs,
    network,
    updates,
    streams,
    estimates,
    learning,
)


def queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
