"""Exact distinct post and user counts per tag.

Spark computes distinct counts by first grouping on both the key and the value, so a popular tag
is spread across all tasks and only partial counts reach the final aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lower,
    min_by,
    struct,
)

from tagweave.operators.joins import lookup_join
from tagweave.operators.posts import explode_tags, tagged_posts
from tagweave.sources.scratch import checkpoint


def reach_counts() -> list[Column]:
    """Return the distinct-count aggregates ``n_posts`` and ``n_users``, each ignoring nulls."""
    return [
        count_distinct("post_id").alias("n_posts"),
        count_distinct("user_id").alias("n_users"),
    ]


def tag_stats(posts: DataFrame) -> DataFrame:
    """Return ``(tag, n_posts, n_users)`` for every tag."""
    return explode_tags(posts).groupBy("tag").agg(*reach_counts())


def member_tag_stats(
    members: DataFrame, posts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_posts`` and ``n_users`` to each row of ``members`` whose ``tag`` occurs in posts.

    If given, ``keys`` must exist in both DataFrames, and each member is counted only over posts
    with matching keys. Non-member tags are filtered out before aggregation.
    """
    join_keys = [*keys, "tag"]
    saved_members = checkpoint(members)
    matched_tags = lookup_join(
        explode_tags(posts), saved_members, join_keys, "left_semi"
    )
    counts = matched_tags.groupBy(*join_keys).agg(*reach_counts())
    return counts.join(saved_members.lookup, join_keys).select(
        *members.columns, "n_posts", "n_users"
    )


def tag_list_stats(posts: DataFrame) -> DataFrame:
    """Return ``(tags, n_rows, n_posts, n_users)`` per non-empty tag list, without normalising."""
    return (
        tagged_posts(posts)
        .groupBy("tags")
        .agg(count("*").alias("n_rows"), *reach_counts())
    )


def tag_spellings(posts: DataFrame) -> DataFrame:
    """Return ``(tag, label, label_users, n_spellings)`` for every tag.

    ``label`` is the spelling with the most distinct users.
    """
    spellings = posts.select(explode("tags").alias("spelling"), "user_id")
    user_counts = spellings.groupBy("spelling").agg(
        count_distinct("user_id").alias("users")
    )
    return user_counts.groupBy(lower("spelling").alias("tag")).agg(
        min_by("spelling", struct(-col("users"), "spelling")).alias("label"),
        F.max("users").alias("label_users"),
        count("*").alias("n_spellings"),
    )


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """Return ``(tag, kind, id)``, with one ``post`` row and one ``user`` row per use of a tag.

    Counts stay exact across batches if occurrences are deduplicated against earlier batches. Null
    ids are kept so that their tags still get a row.
    """
    return explode_tags(posts).selectExpr(
        "tag", "stack(2, 'post', post_id, 'user', user_id) AS (kind, id)"
    )


def count_occurrences(occurrences: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``tag_occurrences`` rows into ``(tag, n_posts, n_users)``."""
    return occurrences.groupBy("tag").agg(
        expr("count(id) FILTER (WHERE kind = 'post') AS n_posts"),
        expr("count(id) FILTER (WHERE kind = 'user') AS n_users"),
    )


def sum_tag_counts(counts: DataFrame) -> DataFrame:
    """Sum ``n_posts`` and ``n_users`` by tag."""
    return counts.groupBy("tag").agg(
        *(F.sum(name).alias(name) for name in ("n_posts", "n_users"))
    )
