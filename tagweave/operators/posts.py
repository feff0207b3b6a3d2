"""Flatten nested posts.

*Nested posts* have the nullable fields ``id``, ``user.id`` and ``entities.hashtags[].text``.
All other operators take flat *posts* with the schema ``(post_id, user_id, tags)``. The ``tags``
array keeps the original spelling and order, is never null and contains no nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lower, posexplode, size

from tagweave.functions.tags import clean_tag_list, sorted_distinct_tags

POSTS_VIEW = "tweets"


def create_sql_view(nested_posts: DataFrame, name: str = POSTS_VIEW) -> DataFrame:
    """Register nested posts as a temporary view and return the view."""
    nested_posts.createOrReplaceTempView(name)
    return nested_posts.sparkSession.table(name)


def project_posts(nested_posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten nested posts, passing through ``extra_cols``. Only three leaf fields are read."""
    return nested_posts.select(
        *extra_cols,
        col("id").alias("post_id"),
        col("user.id").alias("user_id"),
        clean_tag_list(col("entities.hashtags.text")).alias("tags"),
    )


def tagged_posts(posts: DataFrame) -> DataFrame:
    """Return the posts that have at least one tag."""
    return posts.where(size("tags") > 0)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts. Edited versions with a different tag list are kept."""
    return posts.select("post_id", "user_id", "tags").distinct()


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per element, replacing it with a lowercase ``tag`` column."""
    exploded = posts.withColumn("tag", explode("tags")).drop("tags")
    return exploded.withColumn("tag", lower("tag"))


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """Return ``(post_id, user_id, position, tag)`` for distinct posts, with 1-based positions."""
    exploded = distinct_posts(tagged_posts(posts)).select("*", posexplode("tags"))
    return exploded.selectExpr(
        "post_id", "user_id", "pos + 1 AS position", "lower(col) AS tag"
    )


def with_tag_sets(posts: DataFrame) -> DataFrame:
    """Lowercase, deduplicate and sort each post's ``tags``."""
    return posts.withColumn("tags", sorted_distinct_tags(col("tags")))
