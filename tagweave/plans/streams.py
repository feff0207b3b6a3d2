"""Queries that replay a recorded feed through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.plans import inputs, sql
from tagweave.sources.scratch import new_folder
from tagweave.streaming.activity import StreamingBursts, StreamingWindowPairs
from tagweave.streaming.ingest import StreamingIngest
from tagweave.streaming.replay import replay_arrivals, replay_lines
from tagweave.streaming.tag_counts import StreamingTagCounts
from tagweave.streaming.tag_graph import (
    StreamingTagGraph,
    StreamingTopics,
    NewEdgeAlerts,
)

_TIMELY = (
    "post_id IS NOT NULL AND epoch_us(received_at) - epoch_us(created_at) <= 3600000000"
)
_RECEIVED = "make_timestamp(epoch_us(received_at))"


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON Lines files as they arrive and return the deduplicated tagged posts."""
    job = StreamingIngest(spark, new_folder(spark, "live-ingest"))
    replay_lines(job, inputs.lines(spark, data_dir))
    return job.posts.read()


STREAM_INGEST_POSTS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT DISTINCT post_id, user_id, tags FROM line_posts WHERE len(tags) > 0"""


def stream_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact post and user counts and the first and last arrival time per streamed tag."""
    job = StreamingTagCounts(spark, new_folder(spark, "live-counts"))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.counts.read()


STREAM_TAG_STATS_SQL = f"""
WITH {sql.ARRIVALS}
SELECT tag, count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users,
       min({_RECEIVED}) AS first_received_at, max({_RECEIVED}) AS last_received_at
FROM uses GROUP BY tag"""


def stream_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted tag co-occurrence graph from the stream."""
    job = StreamingTagGraph(spark, new_folder(spark, "live-graph"))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.edges.read()


STREAM_COOCCURRENCE_SQL = f"WITH {sql.ARRIVALS} SELECT * FROM tag_edges"


def stream_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's topics, which are recomputed after every micro-batch."""
    job = StreamingTopics(spark, new_folder(spark, "live-topics"))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.topics.read()


def stream_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per tag pair that co-occurs in the stream but not in the archive."""
    job = NewEdgeAlerts(spark, new_folder(spark, "edge-alerts"))
    job.set_history(inputs.posts(spark, data_dir))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.alerts.read()


STREAM_NEW_EDGES_SQL = f"""
WITH {sql.POSTS}
SELECT src, dst, {_RECEIVED} AS received_at, arrival_id,
       (src IN (SELECT tag FROM uses))::INT + (dst IN (SELECT tag FROM uses))::INT AS n_known_ends
FROM (WITH {sql.ARRIVALS} FROM pairs) live ANTI JOIN pairs USING (src, dst)
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY live.received_at, arrival_id) = 1"""


def stream_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag pairs in two-hour sliding event-time windows, excluding late posts."""
    job = StreamingWindowPairs(spark, new_folder(spark, "window-pairs"))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.counts()


STREAM_WINDOW_PAIRS_SQL = f"""
WITH {sql.ARRIVALS}
SELECT date_trunc('hour', created_utc) - to_hours(back) AS window_start, src, dst,
       count(DISTINCT post_id) AS n_posts
FROM (SELECT *, unnest([0, 1]) AS back FROM pairs WHERE {_TIMELY}) GROUP BY ALL"""


def stream_tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts per tag: session windows with a 30-minute gap and at least three posts."""
    job = StreamingBursts(spark, new_folder(spark, "bursts"))
    replay_arrivals(job, inputs.arrivals(spark, data_dir))
    return job.bursts()


STREAM_TAG_BURSTS_SQL = f"""
WITH {sql.ARRIVALS},
gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY tag ORDER BY created_utc) AS gap
    FROM uses WHERE {_TIMELY}),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY tag ORDER BY created_utc) AS burst
    FROM gaps)
SELECT tag, min(created_utc) AS started_at, max(created_utc) AS ended_at,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users
FROM numbered GROUP BY tag, burst HAVING n_posts >= 3"""
