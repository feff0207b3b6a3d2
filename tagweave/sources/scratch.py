"""Intermediate results, saved in the cluster's shared folder so that they survive executor loss.

Saving truncates the lineage of an iterative job and collects metrics in the same pass. Those
metrics drive loop control, and a saved table is broadcast only when its measured size allows it.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from tagweave.session import shared_folder
from tagweave.sources.files import Files, TempFolder

BROADCAST_BYTES = 32 * 1024 * 1024
# Divisor of the broadcast limit for tables that are rebuilt on every iteration.
_RECURRING_PARTS = 32

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@dataclass(frozen=True)
class Bounded:
    """A DataFrame with an approximate upper bound of ``size`` bytes.

    The bound is ``loose`` if it was inherited from a table that may be much larger. A ``recurring``
    table is rebuilt on every iteration, so its broadcasts would accumulate on the driver.
    """

    rows: DataFrame
    size: int
    loose: bool = field(default=False, kw_only=True)
    recurring: bool = field(default=False, kw_only=True)

    @property
    def is_small(self) -> bool:
        """Whether the rows are small enough to broadcast."""
        return (
            self.size * (_RECURRING_PARTS if self.recurring else 1) <= BROADCAST_BYTES
        )

    @property
    def lookup(self) -> DataFrame:
        """The rows as the lookup side of a join: broadcast if small, shuffled otherwise."""
        if self.is_small:
            return broadcast(self.rows)
        # Without a hint, Spark would apply its own auto-broadcast threshold.
        return self.rows.hint("merge") if self.recurring else self.rows

    def in_each_pass(self) -> "Bounded":
        """Return the same rows marked as ``recurring``."""
        return Bounded(self.rows, self.size, loose=self.loose, recurring=True)

    def bounding(self, rows: DataFrame) -> "Bounded":
        """Propagate the bound to a DataFrame with no more rows, and at most slightly wider ones."""
        return Bounded(rows, self.size, loose=True)

    def where(self, condition: str) -> "Bounded":
        """Filter the rows by a SQL condition."""
        return self.bounding(self.rows.where(condition))

    def select(self, *expressions: str) -> "Bounded":
        """Select the given SQL expressions, keeping the size bound."""
        projected = self.rows.selectExpr(*expressions)
        return Bounded(projected, self.size, loose=self.loose, recurring=self.recurring)

    def save_part(self, rows: DataFrame, **measures: str) -> "Saved":
        """Save a DataFrame within this bound: as a checkpoint if the bound is small, else Parquet."""
        return (checkpoint if self.is_small else store)(rows, **measures)


@dataclass(frozen=True)
class Saved(Bounded):
    """A materialized DataFrame with its measured size, row count and any additional metrics."""

    count: int
    measures: Mapping[str, Any]
    folder: TempFolder | None = None

    def release(self) -> None:
        """Free the table's disk space. Its rows must not be read afterwards."""
        if self.folder:
            self.folder.remove()


def checkpoint(rows: DataFrame, **measures: str) -> Saved:
    """Save rows as a reliable checkpoint: the cheapest way to keep state between iterations.

    Each keyword is a SQL aggregate to evaluate during the write, such as ``top="max(degree)"``.
    """
    return _materialize(rows, measures, _write_checkpoint)


def store(rows: DataFrame, **measures: str) -> Saved:
    """Like ``checkpoint``, but write Parquet, which suits large tables that are scanned often.

    The table lasts until it is released, or the application or enclosing ``scratch_scope`` ends.
    """
    return _materialize(rows, measures, _write_parquet)


def store_bucketed(rows: DataFrame, columns: Sequence[str], n_buckets: int) -> Saved:
    """Like ``store``, but bucket by ``columns`` so that joins on them do not shuffle this table.

    There is at least one bucket per core. Spark only reads bucketing metadata from a catalog, so
    the table is registered in the session catalog just long enough to write and open it.
    """
    spark = rows.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(max(n_buckets, spark.sparkContext.defaultParallelism), max_buckets)

    def write_bucketed(
        observed: DataFrame, shared: str
    ) -> tuple[DataFrame, TempFolder]:
        folder = _scratch_folder(spark, shared)
        table_name = f"tagweave_{uuid.uuid4().hex}"
        writer = observed.write.bucketBy(n_buckets, *columns).sortBy(*columns)
        writer.saveAsTable(table_name, format="parquet", path=folder.path)
        try:
            return spark.table(table_name), folder
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    return _materialize(rows.repartition(n_buckets, *columns), {}, write_bucketed)


def bounded(table: Bounded | DataFrame) -> Bounded:
    """Return a table whose broadcast eligibility is known, checkpointing to measure it if needed."""
    if isinstance(table, DataFrame):
        return checkpoint(table)
    return checkpoint(table.rows) if table.loose and not table.is_small else table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder for everything stored within the block, and remove it on exit."""
    with Files(spark).staging_folder(
        f"{shared_folder(spark)}/tagweave/scratch"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield folder
        finally:
            _scope_folder.reset(token)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for a job with no explicit output path."""
    return f"{shared_folder(spark)}/tagweave/{purpose}-{uuid.uuid4().hex}"


def _materialize(
    rows: DataFrame,
    measures: Mapping[str, str],
    write: Callable[[DataFrame, str], tuple[DataFrame, TempFolder | None]],
) -> Saved:
    row_size_sql = " + ".join(_size_sql(f"`{f.name}`", f.dataType) for f in rows.schema)
    aggregates = {
        "_count": "count(1)",
        "_size": f"coalesce(sum(8L + {row_size_sql}), 0)",
        **measures,
    }
    observation = Observation()
    observed = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    saved, folder = write(observed, shared_folder(rows.sparkSession))
    metrics = dict(observation.get)
    return Saved(saved, metrics.pop("_size"), metrics.pop("_count"), metrics, folder)


def _write_checkpoint(
    rows: DataFrame, shared: str
) -> tuple[DataFrame, TempFolder | None]:
    # A checkpoint inherits the size estimate of its plan, and each join multiplies estimates. In a
    # loop the estimate grows until planning stalls, so reset it periodically by writing Parquet.
    if rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 1e200:
        return _write_parquet(rows, shared)
    return rows.checkpoint(), None


def _write_parquet(rows: DataFrame, shared: str) -> tuple[DataFrame, TempFolder]:
    spark = rows.sparkSession
    folder = _scratch_folder(spark, shared)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def _scratch_folder(spark: SparkSession, shared: str) -> TempFolder:
    return Files(spark).owned_folder(
        _scope_folder.get() or f"{shared}/tagweave/scratch"
    )


def _size_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType) and (
        element_size := _fixed_size(data_type.elementType)
    ):
        return f"16 + {element_size}L * greatest(size({value}), 0)"
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        return f"16 + 4L * coalesce(octet_length(CAST({value} AS STRING)), 0)"
    return "8"


def _fixed_size(data_type: DataType) -> int | None:
    """Return the bytes per array element for a numeric type or struct of numerics, else None."""
    if isinstance(data_type, NumericType):
        return 8
    if isinstance(data_type, StructType):
        sizes = [_fixed_size(f.dataType) for f in data_type]
        return 16 + sum(sizes) if all(sizes) else None
    return None
