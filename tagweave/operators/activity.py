"""Time-based tag activity: sliding-window pair counts and burst detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if

from tagweave.functions.times import exceeds_gap, period_number
from tagweave.operators.cooccurrence import generate_tag_pairs
from tagweave.operators.graph import ENDS
from tagweave.operators.joins import lookup_join
from tagweave.operators.tag_stats import reach_counts

BURST_GAP = timedelta(minutes=30)


def count_pairs_by_window(posts: DataFrame, window_hours: int = 2) -> DataFrame:
    """Return ``(window_start, src, dst, n_posts)`` over ``created_at`` windows sliding hourly."""
    window = F.window("created_at", f"{window_hours} hours", "1 hour")
    return (
        generate_tag_pairs(posts, ["post_id", "created_at"])
        .groupBy(window["start"].alias("window_start"), *ENDS)
        .agg(count_distinct("post_id").alias("n_posts"))
    )


def find_tag_bursts(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each tag's events into bursts, split by inactivity longer than ``gap``.

    Takes ``(tag, created_at, post_id, user_id)`` and returns
    ``(tag, started_at, ended_at, n_posts, n_users)``.

    Events in the same time slot of length ``gap`` always belong to the same burst, so the window
    function sorts slots rather than events. Its cost depends on the number of slots in which a tag
    is active, not on the tag's popularity.
    """
    bursts = assign_burst_ids(aggregate_slot_spans(events, gap), gap).select(
        "tag", "slot", "burst"
    )
    return (
        lookup_join(with_time_slots(events, gap), bursts, ["tag", "slot"])
        .groupBy("tag", "burst")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            *reach_counts(),
        )
        .drop("burst")
    )


def with_time_slots(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Add a ``slot`` column with each event's time slot index."""
    return events.withColumn("slot", period_number("created_at", gap))


def aggregate_slot_spans(events: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Return ``(tag, slot, started_at, ended_at)``: each tag's first and last event per slot."""
    return (
        with_time_slots(events, gap)
        .groupBy("tag", "slot")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
        )
    )


def assign_burst_ids(spans: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Add a per-tag ``burst`` id to activity spans, which may overlap."""
    window = Window.partitionBy("tag").orderBy("started_at")
    active_until = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("paused", exceeds_gap(active_until, "started_at", gap))
    return flagged.withColumn("burst", count_if("paused").over(window)).drop("paused")
