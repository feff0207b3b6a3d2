"""Helpers for unions, set digests and skew-resistant top-N ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_xor, col, lit, pmod, row_number, struct, xxhash64

# Spark applies per-group limits up to this value on the map side, before the shuffle.
MAP_SIDE_TOP_LIMIT = 1000
_TOP_SALTS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def set_digest(*columns: str) -> Column:
    """Aggregate a group of distinct rows, of any size, into an order-independent 128-bit hash."""
    hashes = (
        bit_xor(xxhash64(lit(seed), *columns)).alias(f"half{seed}") for seed in (1, 2)
    )
    return struct(*hashes)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, with a 1-based ``position``.

    Large groups are first limited per partition or salt bucket, so that only the top rows of each
    are shuffled to a single task.
    """

    def take_top_rows(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).where(col("position") <= limit)

    if limit > MAP_SIDE_TOP_LIMIT:
        df = take_top_rows(df, *keys, pmod(xxhash64(*df.columns), lit(_TOP_SALTS)))
    return take_top_rows(df, *keys)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the overall top ``limit`` rows by ``order_by``, prepending a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
