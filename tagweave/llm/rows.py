"""Helpers to identify, filter and sample corpus rows without relying on unique ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tagweave.operators.joins import lookup_join
from tagweave.operators.relational import top_per_group
from tagweave.sources.scratch import Bounded, checkpoint

ROW_KEY = ("id_hash", "text_hash")
ROW_KEY_SCHEMA = "id_hash long, text_hash long"

# Maximum number of copies of a duplicate row that one task generates.
COPIES_PER_TASK = 256


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``ROW_KEY`` (non-null hashes of the id and text), followed by ``columns``."""
    return docs.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        *columns
    )


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def exclude_by_row_key(
    docs: DataFrame, excluded_keys: Bounded | DataFrame
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``ROW_KEY``, preserving all columns."""
    return lookup_join(
        select_with_row_key(docs, row_struct()), excluded_keys, ROW_KEY, "left_anti"
    ).select("row.*")


def split_unique_and_duplicates(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into unique rows and one representative of each duplicated row.

    Both results have the ``ROW_KEY``, ``doc_id``, ``text`` and a ``copies`` count. ``keys`` must
    contain the key of every row in ``docs``. Only the texts of duplicate rows need to be shuffled.
    """
    rows = select_with_row_key(docs, "doc_id", "text")
    counts = keys.groupBy(*ROW_KEY).agg(count("*").alias("copies"))
    duplicate_keys = checkpoint(counts.where("copies > 1"))
    with_copies = rows.withColumn("copies", lit(1).cast("long"))
    if not duplicate_keys.count:
        return with_copies, with_copies.limit(0)
    return (
        lookup_join(with_copies, duplicate_keys.select(*ROW_KEY), ROW_KEY, "left_anti"),
        lookup_join(rows, duplicate_keys, ROW_KEY).distinct(),
    )


def expand_copies(rows: DataFrame) -> DataFrame:
    """Replicate each keyed row ``copies`` times across tasks, with a zero-based ``copy`` index."""
    chunk_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_TASK))
    chunks = rows.withColumn("copy", explode(chunk_starts)).repartition(
        *ROW_KEY, "copy"
    )
    last_copy = least(col("copy") + COPIES_PER_TASK, "copies") - 1
    return chunks.withColumn("copy", explode(sequence("copy", last_copy))).drop(
        "copies"
    )


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per label as ``(text_hash, label, text)``.

    ``labels`` has ``(text_hash, label)``. Sampling is deterministic and depends only on the texts.
    """
    distinct_labels = checkpoint(labels.distinct())
    counts = distinct_labels.bounding(distinct_labels.rows.groupBy("label").count())
    # Hashes are uniformly distributed, so only rank those likely to be among the smallest.
    estimated_rank = (col("text_hash") / 2.0**64 + 0.5) * col("count")
    candidates = lookup_join(distinct_labels.rows, counts, ["label"]).where(
        estimated_rank <= 2 * max_per_label + 20
    )
    sampled = top_per_group(candidates, ["label"], ["text_hash"], max_per_label).drop(
        "count", "position"
    )
    texts = select_with_row_key(docs, "text").drop("id_hash")
    return (
        lookup_join(texts, sampled, ["text_hash"])
        .select("text_hash", "label", "text")
        .distinct()
    )
