"""Range-partitioned Parquet tables with one independently replaceable file per key range.

A *version* is a directory containing its new data files and a manifest of all ranges in key order.
A range starts at its minimum key and ends where the next starts. The manifest alone therefore
identifies the ranges affected by a set of changes, and all other files are neither read nor written.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    format_string,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

# Target number of rows per range at write time.
RANGE_ROWS = 5_000_000

_LISTING_SCHEMA = "file string, n_rows bigint, lowest string, position bigint"
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class KeyRange(NamedTuple):
    """A manifest entry: file path relative to the table root, row count and minimum key as JSON."""

    file: str
    n_rows: int
    lowest: str


def read_ranges(spark: SparkSession, table: str, version: str) -> list[KeyRange]:
    """Read a version's ranges from its manifest, in key order."""
    manifest = (
        spark.read.schema(_LISTING_SCHEMA)
        .parquet(f"{table}/{version}/listing")
        .collect()
    )
    return [
        KeyRange(*row[:-1]) for row in sorted(manifest, key=lambda row: row.position)
    ]


def write_version(
    table: str,
    version: str,
    base_ranges: Sequence[KeyRange],
    changes: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``changes`` into ``base_ranges`` and write the result as a new version."""
    spark = changes.sparkSession
    counts = (
        changes.select(_range_index_expr(changes, keys, base_ranges).alias("n"))
        .groupBy("n")
        .count()
    )
    counts = dict(counts.collect())
    changed = {base_ranges[max(n - 1, 0)] for n in counts if base_ranges}
    unchanged = [r for r in base_ranges if r not in changed]
    n_rows = sum(counts.values()) + sum(r.n_rows for r in changed)
    if changed:
        files = [f"{table}/{r.file}" for r in changed]
        changes = changes.union(spark.read.schema(changes.schema).parquet(*files))

    # New files must not span an unchanged range, so partition by the gaps between those ranges.
    merged = merge(changes)
    with_gap = merged.withColumn("_gap", _range_index_expr(merged, keys, unchanged))
    partitioned = with_gap.repartitionByRange(n_rows // RANGE_ROWS + 1, *keys)
    output_dir = f"{table}/{version}/rows"
    partitioned.sortWithinPartitions("_gap", *keys).write.partitionBy("_gap").parquet(
        output_dir
    )

    written = spark.read.schema(with_gap.schema).parquet(output_dir)
    file_path = format_string(
        f"{version}/rows/_gap=%d/%s", "_gap", "_metadata.file_name"
    )
    file_stats = (
        written.groupBy("_gap", file_path.alias("file"))
        .agg(count("*").alias("n_rows"), F.min(struct(*keys)).alias("key"))
        .orderBy("key")
        .select("_gap", "file", "n_rows", to_json("key", _EXACT_JSON))
    )
    entries = [
        (gap, KeyRange(*fields)) for gap, *fields in file_stats.collect()
    ] + list(enumerate(unchanged))
    ranges = [r for _, r in sorted(entries, key=lambda entry: entry[0])]
    _write_manifest(spark, f"{table}/{version}/listing", ranges)


def _range_index_expr(
    rows: DataFrame, keys: Sequence[str], ranges: Sequence[KeyRange]
) -> Column:
    """Build a binary search expression counting the ranges that start at or before a row's key."""
    bounds_json = f"[{','.join(r.lowest for r in ranges)}]"
    key_type = rows.select(*keys).schema.toNullable()
    bounds = from_json(lit(bounds_json), ArrayType(key_type), _EXACT_JSON)
    key = struct(*keys)
    strides = lit([1 << power for power in range(len(ranges).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance_index)


def _write_manifest(spark: SparkSession, path: str, ranges: Sequence[KeyRange]) -> None:
    rows = [{**r._asdict(), "position": position} for position, r in enumerate(ranges)]
    schema = pa.schema(
        {"file": "str", "n_rows": "int64", "lowest": "str", "position": "int64"}
    )
    spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1).write.parquet(
        path
    )
