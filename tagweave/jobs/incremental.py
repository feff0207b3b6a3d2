"""Incrementally maintained tables that stay exact without reprocessing historical posts.

Every batch has an id, and applying a batch is idempotent: reapplying the same id is a no-op, and
an interrupted batch can be completed by retrying it.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, size, struct

from tagweave.functions.times import DAY, period_number, period_start
from tagweave.operators.cooccurrence import sum_weights, weighted_tag_edges
from tagweave.operators.graph import ENDS
from tagweave.operators.joins import lookup_join, anti_join_history
from tagweave.operators.tag_stats import (
    count_occurrences,
    sum_tag_counts,
    tag_occurrences,
)
from tagweave.sources.batch_table import BatchTable
from tagweave.sources.scratch import checkpoint

_COUNT_SCHEMA = "tag string, n_posts bigint, n_users bigint"
_POST_COLUMNS = ["post_id", "created_at", "user_id", "tags"]
_POST_SCHEMA = (
    "post_id bigint, created_at timestamp, user_id bigint, tags array<string>"
)
_ARRIVAL_SCHEMA = f"received_at timestamp, arrival_id bigint, {_POST_SCHEMA}"


def iter_daily_batches(arrivals: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(ISO date, arrivals)`` for each UTC date of ``received_at``, in ascending order."""
    days = arrivals.select(period_number("received_at", DAY)).distinct()
    for (day,) in sorted(days.collect()):
        start, end = (period_start(lit(epoch_day), DAY) for epoch_day in (day, day + 1))
        batch_df = arrivals.where(
            (col("received_at") >= start) & (col("received_at") < end)
        )
        yield (date(1970, 1, 1) + day * DAY).isoformat(), batch_df


class TagCounts:
    """Distinct post and user counts per tag. Post edits can add tags but never retract them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = BatchTable(
            spark, f"{folder}/counted", "tag string, kind string, id bigint"
        )
        self.table = BatchTable(
            spark, f"{folder}/counts", _COUNT_SCHEMA, sum_tag_counts, ["tag"]
        )

    def apply(self, batch_id: str, posts: DataFrame) -> None:
        """Update ``table`` with the posts and users not yet counted for each tag."""
        if not self._counted.holds(batch_id):
            occurrences = tag_occurrences(posts).distinct()
            self._counted.apply(batch_id, _filter_new_rows(self._counted, occurrences))
        self.table.apply(
            batch_id, count_occurrences(self._counted.applied_in(batch_id))
        )


class TagGraph:
    """Incrementally maintained weighted tag edges, equivalent to a full rebuild from all posts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = BatchTable(spark, f"{folder}/counted", "tags array<string>")
        self.table = open_edge_table(spark, f"{folder}/edges")

    def apply(self, batch_id: str, posts: DataFrame) -> None:
        """Update ``table`` with the edge weights of tag lists not seen in earlier batches."""
        if not self._counted.holds(batch_id):
            tag_lists = posts.where(size("tags") > 1).select("tags").distinct()
            self._counted.apply(batch_id, _filter_new_rows(self._counted, tag_lists))
        self.table.apply(
            batch_id, weighted_tag_edges(self._counted.applied_in(batch_id))
        )


class PostArchive:
    """A post archive that keeps the latest version of each id received after the initial load.

    Updates are spread across the whole archive, so rewriting it for each batch would cost time
    proportional to its total size. Instead, arrivals are upserted into a separate table that
    overrides the initial posts at read time (merge-on-read). Posts must have a ``created_at``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._initial = BatchTable(spark, f"{folder}/initial", _POST_SCHEMA)
        self._latest = BatchTable(
            spark,
            f"{folder}/latest",
            _ARRIVAL_SCHEMA,
            _get_latest_arrivals,
            ["post_id"],
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", _ARRIVAL_SCHEMA)

    def start(self, posts: DataFrame) -> None:
        """Load the initial posts, dropping exact duplicates. An id may have multiple versions."""
        initial_posts = posts.select(*_POST_COLUMNS)
        self.quarantine.apply("initial", initial_posts.where("post_id IS NULL"))
        self._initial.apply(
            "initial", initial_posts.where("post_id IS NOT NULL").distinct()
        )

    def apply(self, batch_id: str, arrivals: DataFrame) -> None:
        """Upsert posts versioned by ``(received_at, arrival_id)``. They may arrive out of order."""
        batch_df = arrivals.select("received_at", "arrival_id", *_POST_COLUMNS)
        self.quarantine.apply(batch_id, batch_df.where("post_id IS NULL"))
        self._latest.apply(
            batch_id, _get_latest_arrivals(batch_df.where("post_id IS NOT NULL"))
        )

    def read(self) -> DataFrame:
        """Return the current snapshot as ``(post_id, created_at, user_id, tags, action)``.

        ``action`` is ``kept``, ``inserted`` or ``replaced``.
        """
        initial = self._initial.read()
        latest = self._latest.read()
        upserted_ids = checkpoint(latest.select("post_id"))
        unchanged_posts = lookup_join(initial, upserted_ids, ["post_id"], "left_anti")
        replaced_posts = lookup_join(initial, upserted_ids, ["post_id"], "left_semi")
        actions = replaced_posts.selectExpr(
            "post_id", "'replaced' AS action"
        ).distinct()
        upserted_posts = latest.join(actions, "post_id", "left").fillna(
            {"action": "inserted"}
        )
        return upserted_posts.select(*_POST_COLUMNS, "action").unionByName(
            unchanged_posts.withColumn("action", lit("kept"))
        )


def open_edge_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a ``(src, dst, weight)`` table that sums edge weights across batches."""
    return BatchTable(
        spark, path, "src string, dst string, weight bigint", sum_weights, ENDS
    )


def _filter_new_rows(table: BatchTable, df: DataFrame) -> DataFrame:
    return anti_join_history(df, table.read(), df.columns) if table.batches() else df


def _get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*arrivals.columns), struct("received_at", "arrival_id"))
    latest_df = arrivals.groupBy("post_id").agg(
        latest_row.dropFields("post_id").alias("latest")
    )
    return latest_df.select("post_id", "latest.*").select(*arrivals.columns)
