"""Pair each document with the next one in id order, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from tagweave.llm.rows import (
    ROW_KEY,
    expand_copies,
    select_with_row_key,
    split_unique_and_duplicates,
)
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import store

# Maximum number of documents per ring chunk. Must be a power of two.
STRETCH_ROWS = 128


class DocumentRing:
    """A circular ordering of a corpus's distinct rows by ascending ``doc_id``, nulls last.

    Ties on id are broken by text hash. The ring is split into chunks (the ``stretch`` column), each
    of which also includes the next chunk's first row as overlap. ``rows`` contains ``doc_id`` and
    ``text``. Add columns to it, use ``following`` to read any of them from the next row, then call
    ``finish``. Texts are shuffled once, or twice if there are too many ids to broadcast.
    """

    def __init__(self, docs: DataFrame):
        sort_order = [asc_nulls_last("doc_id"), asc("text_hash")]
        keys = store(select_with_row_key(docs, "doc_id"))
        sorted_keys = keys.rows.distinct().orderBy(*sort_order)
        # The generated ids increase in sort order and are consecutive within each partition.
        indexed_keys = store(
            sorted_keys.select(*ROW_KEY, monotonically_increasing_id().alias("place"))
        )
        unique_df, duplicates_df = split_unique_and_duplicates(docs, keys.rows)
        self._has_repeats = indexed_keys.count < keys.count
        keys.release()
        positions_df = _assign_ring_positions(indexed_keys.rows)
        ring_df = unique_df.unionByName(duplicates_df).join(
            indexed_keys.bounding(positions_df).lookup, list(ROW_KEY)
        )
        self.rows = ring_df.repartition("stretch").sortWithinPartitions(
            "stretch", "seat"
        )

    @staticmethod
    def following(column: Column | str) -> Column:
        """Return the value of ``column`` in the next row of the ring."""
        return lead(column).over(Window.partitionBy("stretch").orderBy("seat"))

    def finish(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` once per corpus row, dropping overlap and restoring duplicates."""
        result_df = rows.where(col("seat") < STRETCH_ROWS).select(
            *ROW_KEY, "copies", *columns
        )
        return (expand_copies(result_df) if self._has_repeats else result_df).drop(
            *ROW_KEY, "copies", "copy"
        )


def _assign_ring_positions(indexed_df: DataFrame) -> DataFrame:
    """Return each row's chunk and position within it as ``(ROW_KEY, stretch, seat)``.

    The first row of each chunk is also appended to the previous chunk as an overlap row.
    """
    row_idx = col("place")
    partition_id = shiftright(row_idx, 33).alias("part")
    partition_ends = indexed_df.groupBy(partition_id).agg(F.max(row_idx).alias("end"))
    window = Window.orderBy("part")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_idx = F.max("end").over(full_window)
    prev_ends = partition_ends.select(
        "part", coalesce(lag("end").over(window), last_idx).alias("before")
    )

    chunk_starts = indexed_df.where(row_idx % STRETCH_ROWS == 0).select(
        "*", partition_id
    )
    is_partition_start = row_idx == shiftleft("part", 33)
    prev_idx = when(is_partition_start, col("before")).otherwise(row_idx - 1)
    overlap_df = lookup_join(chunk_starts, prev_ends, ["part"]).select(
        *ROW_KEY, prev_idx - prev_idx % STRETCH_ROWS, lit(STRETCH_ROWS)
    )
    primary_df = indexed_df.select(
        *ROW_KEY, row_idx - row_idx % STRETCH_ROWS, row_idx % STRETCH_ROWS
    )
    return primary_df.union(overlap_df).toDF(*ROW_KEY, "stretch", "seat")
