"""Attribute reposts to their source posts and measure the size and speed of each cascade.

A *repost* has the form ``RT @NAME: BODY``, where the name ends at the first colon and space. Any
other row is an *original*. Reposts carry no source id, so the join key is ``message``, a SHA-256
digest of the author's name and the text.

This key can be heavily skewed, so reposts are never joined directly to originals. Both are
aggregated to one row per message and timestamp, and every window over those rows is either
partitioned by hour or has one row per hour.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    dense_rank,
    expr,
    lag,
    last,
    lead,
    least,
    max_by,
    when,
)

from tagweave.functions.times import HOUR, to_microseconds, period_number
from tagweave.operators.joins import bloom_filter_rows, lookup_join
from tagweave.sources.scratch import Saved, store


def trace_reposts(posts: DataFrame) -> Saved:
    """Save the distinct ``(post_id, user_id, created_at, source_id)`` of all reposts.

    ``posts`` must also have ``created_at``, ``text`` and the author's ``screen_name``. Rows with a
    null post id, timestamp or text are ignored. The source is the latest original with the same
    message and a different id, created at or before the repost. Ties go to the smallest id, and
    ``source_id`` is null if there is no match. Rows that share an id are traced separately.
    """
    messages = store(_extract_messages(posts))
    reposts = messages.rows.where("is_repost")
    repost_keys = store(reposts.select("message").distinct())
    originals = bloom_filter_rows(
        messages.rows.where("NOT is_repost"), repost_keys, ["message"]
    )
    sources = store(_sources_as_of(reposts, originals))
    traced_reposts = store(
        lookup_join(reposts, sources, ["message", "created_at"])
        .selectExpr(
            "post_id",
            "user_id",
            "created_at",
            "if(best = post_id, next, best) source_id",
        )
        .distinct()
    )
    for table in (messages, repost_keys, sources):
        table.release()
    return traced_reposts


def cascade_sizes(traced_reposts: DataFrame, peak: timedelta = HOUR) -> DataFrame:
    """Return ``(post_id, n_reposts, n_users, first_at, last_at, n_peak)`` for each source post.

    ``n_peak`` is the maximum number of distinct reposts in any sliding window of length ``peak``
    (end exclusive).
    """
    if peak <= timedelta(0):
        raise ValueError(f"peak must be a positive duration, not {peak}")
    matched_reposts = traced_reposts.where("source_id IS NOT NULL")
    totals = matched_reposts.groupBy("source_id").agg(
        count_distinct("post_id").alias("n_reposts"),
        count_distinct("user_id").alias("n_users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return totals.join(
        _count_peak_reposts(matched_reposts, peak), "source_id"
    ).withColumnRenamed("source_id", "post_id")


def _extract_messages(posts: DataFrame) -> DataFrame:
    """Return ``(message, is_repost, post_id, user_id, created_at)`` for matchable rows."""
    valid_posts = posts.where(
        "post_id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL"
    )
    is_repost = "startswith(text, 'RT @') AND contains(text, ': ')"
    message_parts = (
        f"if({is_repost}, split(substr(text, 5), ': ', 2), array(screen_name, text))"
    )
    return valid_posts.where(f"{is_repost} OR screen_name IS NOT NULL").selectExpr(
        f"unhex(sha2(to_json({message_parts}), 256)) AS message",
        f"{is_repost} AS is_repost",
        "post_id",
        "user_id",
        "created_at",
    )


def _sources_as_of(reposts: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``(message, created_at, best, next)``: the top two source ids as of each repost."""
    event_keys = ["message", "created_at"]
    id_rank = dense_rank().over(Window.partitionBy(*event_keys).orderBy("post_id"))
    candidates = originals.select(*event_keys, "post_id", id_rank.alias("place")).where(
        "place <= 2"
    )
    timeline = (
        candidates.unionByName(reposts.select(*event_keys), allowMissingColumns=True)
        .groupBy(*event_keys)
        .agg(
            expr("min(post_id) AS best"),
            expr("nullif(max(post_id), min(post_id)) AS next"),
            expr("bool_or(place IS NULL) AS is_asked"),
        )
        .withColumn("hour", period_number("created_at", HOUR))
    )
    filled_by_hour = _forward_fill_sources(timeline, ["message", "hour"], "created_at")
    hour_end_states = filled_by_hour.groupBy("message", "hour").agg(
        *(max_by(name, "created_at").alias(name) for name in ("best", "next"))
    )
    # Seed each hour with the state from earlier hours. The seed row's null timestamp sorts first.
    hour_window = Window.partitionBy("message").orderBy("hour")
    seed_rows = _forward_fill_sources(hour_end_states, ["message"], "hour").withColumns(
        {name: lag(name).over(hour_window) for name in ("best", "next")}
    )
    seeded_timeline = timeline.unionByName(seed_rows, allowMissingColumns=True)
    filled_timeline = _forward_fill_sources(
        seeded_timeline, ["message", "hour"], "created_at"
    )
    return filled_timeline.where("is_asked").select(*event_keys, "best", "next")


def _forward_fill_sources(
    df: DataFrame, partition_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Forward-fill ``best`` and ``next`` with the two latest distinct source ids as of each row."""
    running_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_best = last("best", ignorenulls=True).over(preceding_window)
    with_fallback = df.withColumn(
        "next", coalesce("next", when(prev_best != col("best"), prev_best))
    )
    return with_fallback.withColumns(
        {
            name: last(name, ignorenulls=True).over(running_window)
            for name in ("best", "next")
        }
    )


def _count_peak_reposts(matched_reposts: DataFrame, peak: timedelta) -> DataFrame:
    """Return the peak repost count of each source as ``(source_id, n_peak)``.

    A repost counts from its timestamp until ``peak`` has elapsed or the same post id occurs again,
    whichever comes first.
    """
    window_micros = to_microseconds(peak)
    events = matched_reposts.selectExpr(
        "source_id", "post_id", "unix_micros(created_at) AS start"
    )
    next_start = lead("start").over(
        Window.partitionBy("source_id", "post_id").orderBy("start")
    )
    deltas = (
        events.distinct()
        .withColumn("end", least(col("start") + window_micros, next_start))
        .selectExpr("source_id", "stack(2, start, 1, end, -1) AS (time, change)")
        .groupBy("source_id", "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", expr(f"time DIV {to_microseconds(HOUR)}"))
    )
    running_delta = F.sum("change").over(
        Window.partitionBy("source_id", "hour").orderBy("time")
    )
    hourly = deltas.withColumn("rise", running_delta).groupBy("source_id", "hour")
    hourly = hourly.agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
    running_total = F.sum("change").over(
        Window.partitionBy("source_id").orderBy("hour")
    )
    hourly_peaks = hourly.withColumn(
        "high", running_total - col("change") + col("rise")
    )
    return hourly_peaks.groupBy("source_id").agg(F.max("high").alias("n_peak"))
