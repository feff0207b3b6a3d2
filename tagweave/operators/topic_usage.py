"""Relate mined topics to posts and to each other.

``members`` has ``(rank, tag)`` for vertex-disjoint topics, with consecutive ranks starting at 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, min_by, struct

from tagweave.operators.cooccurrence import filter_member_lists, generate_tag_pairs
from tagweave.operators.graph import to_neighbours, with_endpoint_values
from tagweave.operators.joins import lookup_join
from tagweave.operators.posts import explode_tags
from tagweave.operators.relational import top_per_group
from tagweave.operators.reports import subgraph_totals
from tagweave.operators.tag_stats import reach_counts
from tagweave.sources.scratch import checkpoint


def topic_reach(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(rank, n_tags, n_posts, n_users, nb_unique_tweets, nb_unique_users)`` per topic.

    ``n_posts`` and ``n_users`` are distinct counts over the whole topic. The ``nb_unique_*``
    report totals are aggregated from per-tag counts, so they are not deduplicated across tags.
    """
    occurrences = topic_uses(members, posts)
    tag_counts = occurrences.groupBy("rank", "tag").agg(*reach_counts())
    topic_sizes = members.groupBy("rank").agg(count("*").alias("n_tags"))
    return (
        occurrences.groupBy("rank")
        .agg(*reach_counts())
        .join(subgraph_totals(tag_counts, ["rank"]), "rank")
        .join(topic_sizes, "rank")
        .select(
            "rank",
            "n_tags",
            "n_posts",
            "n_users",
            "nb_unique_tweets",
            "nb_unique_users",
        )
    )


def assign_posts(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Assign each post to the topic with the most matching tags.

    Returns ``(post_id, rank, n_matched, n_topics)``. Tags are combined across all versions of a
    post id. Ties are broken by the lowest rank.
    """
    occurrences = topic_uses(members, posts.where("post_id IS NOT NULL"))
    matches = occurrences.groupBy("post_id", "rank").agg(
        count_distinct("tag").alias("n_tags")
    )
    return matches.groupBy("post_id").agg(
        min_by("rank", struct(-col("n_tags"), "rank")).alias("rank"),
        F.max("n_tags").alias("n_matched"),
        count("*").alias("n_topics"),
    )


def topic_links(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(rank_a, rank_b, n_edges, n_posts)`` for every topic pair, including self-pairs."""
    ranks = checkpoint(members.selectExpr("tag AS id", "rank"))
    pairs = generate_tag_pairs(
        filter_member_lists(posts, ranks, ["post_id"]), ["post_id"]
    )
    links = with_endpoint_values(pairs, ranks, "rank").selectExpr(
        "least(src_rank, dst_rank) AS rank_a",
        "greatest(src_rank, dst_rank) AS rank_b",
        "src",
        "dst",
        "post_id",
    )
    all_rank_pairs = ranks.rows.selectExpr(
        "explode(sequence(0, rank)) AS rank_a", "rank AS rank_b"
    )
    return (
        links.unionByName(all_rank_pairs, allowMissingColumns=True)
        .groupBy("rank_a", "rank_b")
        .agg(
            count_distinct("src", "dst").alias("n_edges"),
            count_distinct("post_id").alias("n_posts"),
        )
    )


def topic_neighbours(
    members: DataFrame, edges: DataFrame, limit: int = 10
) -> DataFrame:
    """Return ``(rank, position, tag, n_links, coverage)`` for each topic's top non-member tags.

    These are the tags most likely to be included under a larger size cap. ``n_links`` counts a
    tag's edges into the topic, and ``coverage`` is ``n_links`` divided by the topic's tag count.
    """
    ranks = checkpoint(members.selectExpr("tag AS id", "rank"))
    links = (
        to_neighbours(edges, ranks)
        .groupBy("rank", "id")
        .agg(count("*").alias("n_links"))
    )
    non_members = links.join(ranks.lookup, ["rank", "id"], "left_anti")
    top_neighbours = top_per_group(
        non_members, ["rank"], [desc("n_links"), "id"], limit
    )
    return top_neighbours.join(ranks.rows.groupBy("rank").count(), "rank").selectExpr(
        "rank", "position", "id AS tag", "n_links", "n_links / count AS coverage"
    )


def topic_lineage(daily_members: DataFrame) -> DataFrame:
    """Match each topic to the previous day's topics that share tags with it.

    Returns ``(day, rank, previous_rank, n_shared, jaccard)``.
    """
    members = checkpoint(daily_members.select("day", "rank", "tag")).rows
    topic_sizes = members.groupBy("day", "rank").agg(count("*").alias("n"))
    current_day = members.join(topic_sizes, ["day", "rank"])
    previous_day = current_day.selectExpr(
        "date_add(day, 1) AS day", "tag", "rank AS previous_rank", "n AS previous_n"
    )
    return (
        current_day.join(previous_day, ["day", "tag"])
        .groupBy("day", "rank", "previous_rank")
        .agg(
            count("*").alias("n_shared"),
            expr("count(1) / (max(n + previous_n) - count(1))").alias("jaccard"),
        )
    )


def topic_uses(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Explode posts to one row per topic tag occurrence; ``tag`` and ``rank`` replace ``tags``."""
    return lookup_join(explode_tags(posts), members.select("rank", "tag"), ["tag"])
