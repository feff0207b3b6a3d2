"""Streaming aggregations of tag activity by event time.

Both jobs consume posts with ``created_at`` and ``received_at`` columns. A post is *late* if it was
received more than an hour after it was created. Lateness is evaluated per post, because with a
watermark a single future-dated post would cause all subsequent posts to be dropped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, size, struct

from tagweave.functions.times import HOUR, exceeds_gap, period_number
from tagweave.operators.activity import (
    BURST_GAP,
    assign_burst_ids,
    aggregate_slot_spans,
    count_pairs_by_window,
    with_time_slots,
)
from tagweave.operators.joins import lookup_join, anti_join_history
from tagweave.operators.posts import explode_tags
from tagweave.sources.batch_table import BatchTable, PartitionedBatchTable
from tagweave.sources.scratch import Saved, checkpoint
from tagweave.sources.tables import append_to_partitions, read_table, replace_partitions
from tagweave.streaming.job import StreamingJob

ALLOWED_LATENESS = HOUR

_LATE_SCHEMA = """received_at timestamp, created_at timestamp,
    post_id bigint, user_id bigint, tags array<string>"""
_ON_TIME_SCHEMA = (
    "post_id bigint, created_at timestamp, tags array<string>, hour bigint"
)
_COUNT_SCHEMA = "window_start timestamp, src string, dst string, n_posts bigint"
_BURST_KEYS = ["opened_at", "tag"]
_OCCURRENCE_SCHEMA = (
    "tag string, opened_at timestamp, kind string, id bigint, hour bigint"
)
# last_slot stores the end as a number because Spark's default Parquet timestamps lack statistics.
_BURST_SCHEMA = """tag string, opened_at timestamp, started_at timestamp, ended_at timestamp,
    n_posts bigint, n_users bigint, absorbed boolean, last_slot bigint"""


class StreamingWindowPairs(StreamingJob):
    """Maintains ``count_pairs_by_window`` for on-time posts and writes late posts to ``late``.

    On-time posts are appended to a table partitioned by hour, and each batch recomputes only the
    windows it can affect. Windows count distinct ids, so duplicate appends do not change results.
    """

    def __init__(self, spark: SparkSession, folder: str, window_hours: int = 2):
        super().__init__(spark, folder)
        self._window_hours = window_hours
        self.late = BatchTable(spark, f"{folder}/late", _LATE_SCHEMA)

    def counts(self) -> DataFrame:
        """Return ``(window_start, src, dst, n_posts)``, including windows that are still open."""
        return read_table(self.spark, f"{self.folder}/counts", _COUNT_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "received_at", "created_at", "post_id", "user_id", "tags"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.late.apply(batch_id, batch_df.where(_is_late()))
        on_time_posts = (
            _filter_on_time(batch_df)
            .where(size("tags") > 1)
            .select(
                "post_id",
                "created_at",
                "tags",
                period_number("created_at", HOUR).alias("hour"),
            )
        )
        min_hour, max_hour = on_time_posts.agg(F.min("hour"), F.max("hour")).first()
        if min_hour is None:
            return
        append_to_partitions(on_time_posts, f"{self.folder}/timely", "hour")

        overlap = self._window_hours - 1
        history = read_table(self.spark, f"{self.folder}/timely", _ON_TIME_SCHEMA)
        window_posts = history.where(
            col("hour").between(min_hour - overlap, max_hour + overlap)
        )
        counts = count_pairs_by_window(window_posts, self._window_hours)
        affected_counts = counts.withColumn(
            "hour", period_number("window_start", HOUR)
        ).where(col("hour").between(min_hour - overlap, max_hour))
        replace_partitions(affected_counts, f"{self.folder}/counts", "hour")


class StreamingBursts(StreamingJob):
    """Incrementally maintains ``find_tag_bursts`` for on-time posts, skipping unaffected history.

    A burst is keyed by ``tag`` and ``opened_at``. ``counted`` stores the post and user ids of every
    burst, and each batch is deduplicated against it. When an out-of-order post bridges bursts, the
    smaller ones are merged into the largest (marked ``absorbed``) and only their ids are recounted.

    ``counted`` is partitioned by the hour of ``opened_at``, and a batch reads only the partitions
    of the bursts it affects, so a burst's ids are reread for as long as it is active. Burst states
    are sorted by ``opened_at`` so that scans can use Parquet statistics to skip finished bursts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counted = PartitionedBatchTable(
            spark, f"{folder}/counted", _OCCURRENCE_SCHEMA, "hour"
        )
        self.states = BatchTable(
            spark, f"{folder}/bursts", _BURST_SCHEMA, _latest_states, _BURST_KEYS
        )

    def bursts(self, min_posts: int = 3) -> DataFrame:
        """Return ``(tag, started_at, ended_at, n_posts, n_users)``, including active bursts."""
        current = self.states.read().select(
            "tag", "started_at", "ended_at", "n_posts", "n_users"
        )
        return current.where(col("n_posts") >= min_posts)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return explode_tags(_filter_on_time(stream_df)).select(
            "tag", "created_at", "post_id", "user_id"
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        if self.states.holds(batch_id):
            return
        spans = self._place_spans(batch_df)
        if not self.counted.holds(batch_id):
            self.counted.apply(batch_id, self._new_sightings(batch_df, spans))

        deltas = self.counted.applied_in(batch_id, spans.measures["hours"]).selectExpr(
            *_BURST_KEYS,
            "bigint(kind = 'post') AS n_posts",
            "bigint(kind = 'user') AS n_users",
        )
        baseline = spans.rows.selectExpr(
            "tag",
            "started_at",
            "ended_at",
            *(
                f"if(opened_at = target, {name}, 0) AS {name}"
                for name in ("n_posts", "n_users")
            ),
            "target AS opened_at",
            "false AS absorbed",
        )
        updated_bursts = _merge_burst_states(
            baseline.unionByName(deltas, allowMissingColumns=True), F.sum
        )
        absorbed_bursts = spans.rows.where("absorbed").select(*updated_bursts.columns)
        self.states.apply(batch_id, updated_bursts.union(absorbed_bursts))

    def _place_spans(self, batch_df: DataFrame) -> Saved:
        """Assign a merge ``target`` to each of the batch's spans and each burst they affect.

        Also collects the opening hours of targets (``hours``) and of absorbed bursts
        (``absorbed_hours``) as metrics.
        """
        new_spans = checkpoint(
            aggregate_slot_spans(batch_df), first_slot="coalesce(min(slot), 1L << 62)"
        )
        recent_bursts = self.states.read(
            where=f"last_slot >= {new_spans.measures['first_slot'] - 1}"
        )
        batch_tags = new_spans.bounding(new_spans.rows.select("tag").distinct())
        candidates = lookup_join(recent_bursts, batch_tags, ["tag"], "left_semi")
        spans = assign_burst_ids(
            new_spans.rows.unionByName(candidates, allowMissingColumns=True)
        )
        burst_window = Window.partitionBy("tag", "burst")
        largest_opened_at = F.max(struct("n_posts", "opened_at")).over(burst_window)[
            "opened_at"
        ]
        assigned_spans = spans.select(
            "*",
            coalesce(largest_opened_at, F.min("started_at").over(burst_window)).alias(
                "target"
            ),
            count("slot").over(burst_window).alias("n_fresh"),
        )
        affected_spans = assigned_spans.where("n_fresh > 0").withColumns(
            {
                "absorbed": expr("opened_at <> target"),
                "hour": period_number(coalesce("opened_at", "target"), HOUR),
            }
        )
        return checkpoint(
            affected_spans.drop("burst", "n_fresh"),
            hours="collect_set(if(absorbed, NULL, hour))",
            absorbed_hours="collect_set(if(absorbed, hour, NULL))",
        )

    def _new_sightings(self, batch_df: DataFrame, spans: Saved) -> DataFrame:
        """Return post and user ids from the batch or absorbed bursts that are new to the target."""
        slots = spans.where("slot IS NOT NULL").select("tag", "slot", "target")
        occurrences = lookup_join(
            with_time_slots(batch_df), slots, ["tag", "slot"]
        ).selectExpr(
            "tag", "target", "stack(2, 'post', post_id, 'user', user_id) AS (kind, id)"
        )
        if absorbed_hours := spans.measures["absorbed_hours"]:
            absorbed_bursts = spans.where("absorbed").select(*_BURST_KEYS, "target")
            reassigned = lookup_join(
                self.counted.read(absorbed_hours), absorbed_bursts, _BURST_KEYS
            )
            occurrences = occurrences.union(reassigned.select(*occurrences.columns))
        occurrences = occurrences.where("id IS NOT NULL").withColumnRenamed(
            "target", "opened_at"
        )
        history = self.counted.read(spans.measures["hours"])
        new_occurrences = anti_join_history(
            occurrences.distinct(), history, occurrences.columns
        )
        return new_occurrences.withColumn("hour", period_number("opened_at", HOUR))


def _is_late() -> Column:
    return exceeds_gap("created_at", "received_at", ALLOWED_LATENESS)


def _filter_on_time(posts: DataFrame) -> DataFrame:
    return posts.where("post_id IS NOT NULL AND created_at IS NOT NULL").where(
        ~_is_late()
    )


def _latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each burst, excluding bursts that were merged into another.

    Bursts grow monotonically, so the latest state has the maximum counts and end time.
    """
    return _merge_burst_states(states, F.max).where("NOT absorbed")


def _merge_burst_states(
    states: DataFrame, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Merge each burst's ``states`` into one row spanning them; ``agg_fn`` combines the counts."""
    return states.groupBy("tag", "opened_at").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        agg_fn("n_posts").alias("n_posts"),
        agg_fn("n_users").alias("n_users"),
        bool_or("absorbed").alias("absorbed"),
        period_number(F.max("ended_at"), BURST_GAP).alias("last_slot"),
    )
