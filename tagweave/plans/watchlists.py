"""Queries on watchlists, the groups of tags that analysts monitor."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs.topic_reports import write_watchlist_reports
from tagweave.operators import reports, tag_stats, watchlists
from tagweave.plans import inputs, sql
from tagweave.sources.scratch import new_folder

_MEMBERS = f"""{sql.POSTS}, {sql.MEMBERS},
member_counts AS (SELECT * FROM members JOIN tag_counts USING (tag)),
member_edges AS (
    SELECT a.list_id, src, dst, weight
    FROM tag_edges JOIN members a ON a.tag = src
    JOIN members b ON b.tag = dst AND b.list_id = a.list_id),
matches AS (SELECT * FROM uses JOIN members USING (tag))"""


def member_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive-wide post and user counts for every tag in each watchlist."""
    return tag_stats.member_tag_stats(*_load_members_and_posts(spark, data_dir))


MEMBER_TAG_STATS_SQL = f"WITH {_MEMBERS} SELECT * FROM member_counts"


def subgraph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's report totals by summing its per-tag user and post counts."""
    return reports.subgraph_totals(member_tag_stats(spark, data_dir), ["list_id"])


SUBGRAPH_TOTALS_SQL = f"""
SELECT list_id, sum(n_users)::BIGINT AS nb_unique_users, sum(n_posts)::BIGINT AS nb_unique_tweets
FROM ({MEMBER_TAG_STATS_SQL}) GROUP BY list_id"""


def subgraph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the tag subgraph induced by each watchlist."""
    return watchlists.watchlist_edges(*_load_members_and_posts(spark, data_dir))


SUBGRAPH_EDGES_SQL = f"WITH {_MEMBERS} SELECT * FROM member_edges"


def subgraph_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a topic report for each watchlist, and return the reports."""
    members, posts = _load_members_and_posts(spark, data_dir)
    return write_watchlist_reports(members, posts, new_folder(spark, "reports")).drop(
        "path"
    )


SUBGRAPH_REPORTS_SQL = f"""
WITH {_MEMBERS},
links AS (
    SELECT list_id,
           list({{edge: src || dst, source: src, destination: dst}} ORDER BY src || dst, src)
               AS found
    FROM member_edges GROUP BY list_id)
SELECT list_id, coalesce(len(found), 0) / count(*) AS density,
       sum(n_users)::BIGINT AS nb_unique_users, sum(n_posts)::BIGINT AS nb_unique_tweets,
       list(tag ORDER BY tag) AS nodes, coalesce(found, []) AS edges
FROM member_counts LEFT JOIN links USING (list_id) GROUP BY list_id, found"""


def cap_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each watchlist to its best-connected tags, with a target size of 15."""
    return watchlists.cap_watchlists(*_load_members_and_posts(spark, data_dir))


def watchlist_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by post count for each watchlist."""
    return watchlists.watchlist_top_users(*_load_members_and_posts(spark, data_dir))


WATCHLIST_TOP_USERS_SQL = f"""
WITH {_MEMBERS},
activity AS (
    SELECT list_id, user_id, count(DISTINCT post_id) AS n_posts, count(DISTINCT tag) AS n_tags
    FROM matches WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY n_posts DESC, user_id)::INT AS position,
       user_id, n_posts, n_tags, n_posts / sum(n_posts) OVER (PARTITION BY list_id) AS share
FROM activity QUALIFY position <= 10"""


def watchlist_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly post volume and user growth for each watchlist."""
    return watchlists.watchlist_timeline(*_load_members_and_posts(spark, data_dir))


WATCHLIST_TIMELINE_SQL = f"""
WITH {_MEMBERS},
timed AS (
    SELECT *, date_trunc('hour', created_utc) AS hour_start,
           min(hour_start) OVER (PARTITION BY list_id, user_id) AS first_hour
    FROM matches WHERE created_at IS NOT NULL)
SELECT list_id, hour_start,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (hour_start = first_hour) AS n_new_users,
       sum(n_new_users) OVER (PARTITION BY list_id ORDER BY hour_start)::BIGINT AS users_so_far
FROM timed GROUP BY list_id, hour_start"""


def _load_members_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.watchlists(spark, data_dir), inputs.posts(spark, data_dir)
