"""Test helpers for building small DataFrames and comparing results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import combinations, count

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagweave.sources.files import Files
from tests.made_up_tables import SCHEMAS

POST_SCHEMA = "post_id bigint, user_id bigint, tags array<string>"
ARRIVAL_SCHEMA = (
    f"arrival_id bigint, received_at timestamp, created_at timestamp, {POST_SCHEMA}"
)
THREADS = 6

# Covers duplicate rows, identical tag lists, varied case and order, repeated tags, and no pairs.
SMALL_POSTS = [
    (1, 10, ["Spark", "Data", "ML"]),
    (1, 10, ["Spark", "Data", "ML"]),
    (2, 11, ["Spark", "Data", "ML"]),
    (3, 10, ["spark", "data"]),
    (4, 12, ["data", "spark"]),
    (5, 12, ["ML", "ml", "Spark"]),
    (6, 13, ["solo"]),
    (7, 13, []),
    (8, 14, ["Echo", "echo"]),
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at_commit(number):
    """Crash the ``number``-th batch commit after writing its rows but before its commit marker."""
    commit_counter = count(1)
    create_marker = Files.create_marker

    def create_marker_or_crash(files, path):
        if next(commit_counter) == number:
            raise SimulatedCrash
        create_marker(files, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Files, "create_marker", create_marker_or_crash)
        yield


def parametrize_query(query, on=("sample", "awkward")):
    """Parametrize a test with a catalog query's ``result`` and its input ``data_dir``."""
    return pytest.mark.parametrize(
        "query, tables", [(query, name) for name in on], ids=list(on)
    )


def side_by_side(check, cases):
    """Run ``check`` on each case concurrently and return the results in input order."""
    with ThreadPoolExecutor(THREADS) as pool:
        futures = [(case, pool.submit(check, case)) for case in cases]
    for case, future in futures:
        if error := future.exception():
            error.add_note(f"in case {case!r}")
            raise error
    return [future.result() for _, future in futures]


def record_calls(monkeypatch, module, name):
    """Spy on a module's function and return a list that records each call's positional args."""
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples, using Arrow so that scans need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_posts_df(spark, rows):
    return make_df(spark, rows, POST_SCHEMA)


def make_post_json(post_id, user_id, tags):
    hashtags = [{"text": tag} for tag in tags]
    return json.dumps(
        {"id": post_id, "user": {"id": user_id}, "entities": {"hashtags": hashtags}}
    )


def make_edges_df(spark, edges):
    return make_df(spark, [sorted(edge) for edge in edges], "src string, dst string")


def make_keyed_edges_df(spark, graphs):
    rows = [(name, *sorted(edge)) for name, edges in graphs.items() for edge in edges]
    return make_df(spark, rows, "graph string, src string, dst string")


def clique(n, prefix="a"):
    return list(combinations([f"{prefix}{i}" for i in range(1, n + 1)], 2))


def star(n, hub="hub"):
    return [(hub, f"{hub}-leaf{i}") for i in range(n)]


def chain(n, prefix="c"):
    return [(f"{prefix}{i}", f"{prefix}{i + 1}") for i in range(1, n)]


def random_edges(rng, n, m):
    """Generate up to ``m`` edges on ``n`` vertices, skewed so low-numbered vertices are hubs."""
    weights = [1 / (i + 3) for i in range(n)]
    endpoints = (
        sorted(f"v{i}" for i in rng.choices(range(n), weights, k=2)) for _ in range(m)
    )
    return sorted({(src, dst) for src, dst in endpoints if src != dst})


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or other iterable as plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return [_normalize_value(row, digits=17) for row in rows]


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing doubles to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(_normalize_value(collect_rows(rows), digits=10))
        for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "(surplus, missing) rows"


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(df, metric):
    """Execute a fresh copy of a DataFrame and return ``metric`` for each shuffle exchange."""

    def collect_metrics(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_metrics(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_metrics(node.plan())
        node_metrics = (
            [node.metrics().apply(metric).value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        children = node.children()
        return node_metrics + [
            value
            for i in range(children.size())
            for value in collect_metrics(children.apply(i))
        ]

    fresh_df = df.select("*")
    fresh_df.collect()
    return collect_metrics(fresh_df._jdf.queryExecution().executedPlan())


def _normalize_value(value, digits):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item, digits) for item in value)
    if isinstance(value, float):
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
