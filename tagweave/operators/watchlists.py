"""Operators for watchlists, the groups of tags that analysts monitor.

``members`` is always the result of ``watchlist_members``. A post *matches* a watchlist if it
contains at least one of the watchlist's tags.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from tagweave.functions.times import utc_hour
from tagweave.operators.cooccurrence import (
    filter_member_lists,
    tag_edges,
    weighted_member_edges,
)
from tagweave.operators.graph import induced_edges_by_group
from tagweave.operators.joins import lookup_join
from tagweave.operators.mining.trimming import cap_subgraphs
from tagweave.operators.posts import explode_tags
from tagweave.operators.relational import top_per_group
from tagweave.operators.reports import report_entries
from tagweave.operators.tag_stats import member_tag_stats, reach_counts
from tagweave.sources.scratch import checkpoint


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Clean manually entered ``(list_id, tag)`` rows: drop null tags, lowercase and deduplicate."""
    return (
        watchlists.where("tag IS NOT NULL")
        .selectExpr("list_id", "lower(tag) AS tag")
        .distinct()
    )


def watchlist_edges(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(list_id, src, dst, weight)`` for the tag subgraph induced by each watchlist."""
    ids = checkpoint(members.withColumnRenamed("tag", "id"))
    return induced_edges_by_group(weighted_member_edges(posts, ids), ids, ["list_id"])


def watchlist_report_entries(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Build ``report_entries`` for each watchlist, using only the tags that occur in posts."""
    edges = watchlist_edges(members, posts)
    return report_entries(member_tag_stats(members, posts), edges, ["list_id"])


def cap_watchlists(
    members: DataFrame, posts: DataFrame, max_nodes: int = 15
) -> DataFrame:
    """Return ``(list_id, tag, degree)`` for the best-connected tags of each watchlist.

    Posts are scanned once: both vertices and edges are derived from the filtered tag lists.
    """
    ids = checkpoint(members.withColumnRenamed("tag", "id"))
    tag_lists = checkpoint(filter_member_lists(posts, ids, least=1).select("tags")).rows
    vertices = lookup_join(tag_lists.selectExpr("explode(tags) AS id"), ids, ["id"])
    edges = induced_edges_by_group(tag_edges(tag_lists), ids, ["list_id"])
    return cap_subgraphs(vertices, edges, max_nodes, ["list_id"]).withColumnRenamed(
        "id", "tag"
    )


def watchlist_top_users(
    members: DataFrame, posts: DataFrame, limit: int = 10
) -> DataFrame:
    """Return ``(list_id, position, user_id, n_posts, n_tags, share)`` for the most active users."""
    matches = _match_posts(
        members, posts.where("post_id IS NOT NULL AND user_id IS NOT NULL")
    )
    activity = checkpoint(
        matches.groupBy("list_id", "user_id").agg(
            count_distinct("post_id").alias("n_posts"),
            count_distinct("tag").alias("n_tags"),
        )
    ).rows
    totals = activity.groupBy("list_id").agg(F.sum("n_posts").alias("n_all"))
    top_users = top_per_group(
        activity, ["list_id"], [desc("n_posts"), "user_id"], limit
    )
    return top_users.join(totals, "list_id").selectExpr(
        "list_id",
        "position",
        "user_id",
        "n_posts",
        "n_tags",
        "n_posts / n_all AS share",
    )


def watchlist_timeline(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(list_id, hour_start, n_posts, n_users, n_new_users, users_so_far)`` by hour.

    Posts require ``created_at``, and hours without activity are omitted. The running total is
    computed over hourly aggregates rather than per-user rows.
    """
    hourly = posts.where("created_at IS NOT NULL").withColumn(
        "hour_start", utc_hour("created_at")
    )
    matches = _match_posts(members, hourly)
    group_keys = ["list_id", "hour_start"]
    first_seen = (
        matches.where("user_id IS NOT NULL")
        .groupBy("list_id", "user_id")
        .agg(F.min("hour_start").alias("hour_start"))
    )
    new_user_counts = first_seen.groupBy(*group_keys).agg(
        count("*").alias("n_new_users")
    )
    cumulative_window = Window.partitionBy("list_id").orderBy("hour_start")
    return (
        matches.groupBy(*group_keys)
        .agg(*reach_counts())
        .join(new_user_counts, group_keys, "left")
        .fillna({"n_new_users": 0})
        .withColumn("users_so_far", F.sum("n_new_users").over(cumulative_window))
    )


def _match_posts(members: DataFrame, posts: DataFrame) -> DataFrame:
    return lookup_join(explode_tags(posts), members, ["tag"])
