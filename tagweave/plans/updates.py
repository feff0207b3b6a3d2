"""Queries that initialise a table from the archive and update it in daily incremental batches."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs.incremental import (
    PostArchive,
    TagCounts,
    TagGraph,
    iter_daily_batches,
)
from tagweave.operators.graph import ENDS
from tagweave.plans import inputs, sql
from tagweave.sources.scratch import new_folder

_ARCHIVE_BATCH = "archive"

_ALL_POSTS = sql.flat_posts_sql("(FROM posts UNION ALL BY NAME FROM post_arrivals)")


def merge_post_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each incoming post into the archive and return the result."""
    archive = PostArchive(spark, new_folder(spark, "post-archive"))
    archive.start(inputs.posts(spark, data_dir))
    for day, arrivals in iter_daily_batches(inputs.arrivals(spark, data_dir)):
        archive.apply(day, arrivals)
    return archive.read()


MERGE_POST_ARRIVALS_SQL = f"""
WITH initial AS (
    WITH {sql.POSTS}
    SELECT DISTINCT post_id, created_utc AS created_at, user_id, tags
    FROM flat WHERE post_id IS NOT NULL),
latest AS (
    WITH {sql.ARRIVALS}
    SELECT post_id, created_utc AS created_at, user_id, tags FROM flat WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, arrival_id DESC) = 1)
SELECT *, 'kept' AS action FROM initial ANTI JOIN latest USING (post_id)
UNION ALL
SELECT *, if(post_id IN (SELECT post_id FROM initial), 'replaced', 'inserted') FROM latest"""


def update_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts per tag after all arrivals, with their deltas from the archive."""
    before, after = _build_before_and_after(TagCounts, spark, data_dir)
    return after.join(
        before.toDF("tag", "old_posts", "old_users"), "tag", "left"
    ).selectExpr(
        "tag",
        "n_posts",
        "n_users",
        "n_posts - coalesce(old_posts, 0) AS added_posts",
        "n_users - coalesce(old_users, 0) AS added_users",
        "old_posts IS NULL AS is_new",
    )


UPDATE_TAG_STATS_SQL = f"""
SELECT total.*, total.n_posts - coalesce(initial.n_posts, 0) AS added_posts,
       total.n_users - coalesce(initial.n_users, 0) AS added_users, initial.tag IS NULL AS is_new
FROM (WITH {_ALL_POSTS} FROM tag_counts) total
LEFT JOIN (WITH {sql.POSTS} FROM tag_counts) initial USING (tag)"""


def update_tag_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag graph after all arrivals, with each edge's weight delta from the archive."""
    before, after = _build_before_and_after(TagGraph, spark, data_dir)
    return after.join(before.toDF(*ENDS, "old_weight"), ENDS, "left").selectExpr(
        *ENDS, "weight", "weight - coalesce(old_weight, 0) AS added_weight"
    )


UPDATE_TAG_GRAPH_SQL = f"""
SELECT total.*, total.weight - coalesce(initial.weight, 0) AS added_weight
FROM (WITH {_ALL_POSTS} FROM tag_edges) total
LEFT JOIN (WITH {sql.POSTS} FROM tag_edges) initial USING (src, dst)"""


def _build_before_and_after(
    kind: type[TagCounts] | type[TagGraph], spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return table snapshots after the initial archive load and after all daily batches."""
    job = kind(spark, new_folder(spark, "maintained"))
    job.apply(_ARCHIVE_BATCH, inputs.posts(spark, data_dir))
    before = job.table.read()
    for day, arrivals in iter_daily_batches(inputs.arrivals(spark, data_dir)):
        job.apply(day, arrivals)
    return before, job.table.read()
