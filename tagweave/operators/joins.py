"""Joins that handle data skew caused by hot keys, such as a very popular tag."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tagweave.sources.scratch import Bounded, Saved, bounded, checkpoint

# Join keys are hashed into this many buckets to detect skew.
_BUCKETS = 4096
# Lower bound on the target rows per salt, which is otherwise a few times the average bucket size.
MIN_PIECE_ROWS = 5_000
# Maximum number of 64-bit words in a Bloom filter, which keeps it small enough to broadcast.
_FILTER_WORDS = 1 << 20

ROWS_PER_KEY = "_rows_per_key"


def lookup_join(
    rows: DataFrame,
    table: Bounded | DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with an inner, left, semi or anti join.

    The table is broadcast if its measured size is small. Otherwise one pass counts the rows per key
    bucket. Rows in skewed buckets are then salted, and only the table rows in those buckets are
    replicated per salt. If given, ``keyed_like`` is counted instead of ``rows``: it should be a
    cheaper DataFrame with a similar key distribution, or with counts in a ``ROWS_PER_KEY`` column.
    """
    on, table = list(on), bounded(table)
    if table.is_small:
        return rows.join(table.lookup, on, how)
    return salted_join(rows, table.rows, on, how, keyed_like)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, but always shuffle, for a table that scales with ``rows``."""
    on = list(on)
    salt_count = salt_count_expr(rows if keyed_like is None else keyed_like, on)
    if salt_count is None:
        return rows.join(table, on, how)
    salted = rows.withColumn("_salt", pmod(_salt_hash(rows), salt_count))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def salt_count_expr(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return an expression for the salt count of a key's bucket, or None if there is no skew."""
    # Equal values of different types hash differently, so cast both sides to the types in `rows`.
    keys = [col(name).cast(rows.schema[name].dataType) for name in on]
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS)).cast("int")
    row_weight = col(ROWS_PER_KEY) if ROWS_PER_KEY in rows.columns else lit(1)
    counts = dict(rows.groupBy(bucket).agg(F.sum(row_weight).cast("long")).collect())
    rows_per_salt = max(4 * sum(counts.values()) // _BUCKETS, MIN_PIECE_ROWS)
    salt_counts = [
        1 + counts.get(bucket_id, 0) // rows_per_salt for bucket_id in range(_BUCKETS)
    ]
    if max(salt_counts) == 1:
        return None
    return split(lit(" ".join(map(str, salt_counts))), " ").cast("array<int>")[bucket]


def bloom_filter_rows(rows: DataFrame, table: Saved, on: Sequence[str]) -> DataFrame:
    """Keep the ``rows`` whose key may be in a ``table`` of any size, without shuffling them.

    Only a Bloom filter of bounded size is broadcast. There are no false negatives, and the false
    positive rate is under 1% for up to four million keys and higher beyond that. Key types must
    match, and nulls compare equal.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(min(table.count // 4 + 1, _FILTER_WORDS)))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = table.rows.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom), might_contain, "left_semi")


def join_group_summary(
    rows: DataFrame, summary: Bounded | DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary``, which must have one row per group.

    Without keys, ``summary`` must be a single row and is attached as a scalar subquery.
    """
    if keys:
        return lookup_join(rows, summary, keys)
    summary_df = summary if isinstance(summary, DataFrame) else summary.rows
    summary_struct = summary_df.select(struct(*summary_df.columns)).scalar()
    return rows.select("*", summary_struct.alias("_summary")).select(
        *rows.columns, "_summary.*"
    )


def anti_join_history(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``batch`` rows whose keys are not in a much larger ``history`` (null-safe).

    The history is prefiltered with a Bloom filter, so only about a batch's worth of it is shuffled.
    """
    saved_batch = checkpoint(batch)
    join_condition = expr(
        " AND ".join(f"batch.`{key}` <=> history.`{key}`" for key in keys)
    )
    filtered_history = bloom_filter_rows(
        history.select(*keys), saved_batch, keys
    ).alias("history")
    return saved_batch.rows.alias("batch").join(
        filtered_history, join_condition, "left_anti"
    )


def _salt_hash(rows: DataFrame) -> Column:
    """Return a hash that is stable on task retry but varies by partition for duplicate rows."""
    atomic_columns = [
        rows[f.name] for f in rows.schema if isinstance(f.dataType, AtomicType)
    ]
    return F.hash(spark_partition_id(), *atomic_columns)
