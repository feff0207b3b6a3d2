"""Detect trending tags by day-over-day growth in usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_sub, desc, expr, lag, when

from tagweave.functions.times import utc_day
from tagweave.operators.joins import join_group_summary
from tagweave.operators.posts import explode_tags, tagged_posts
from tagweave.operators.relational import top_per_group


def trending_tags(posts: DataFrame, limit: int = 10, min_posts: int = 3) -> DataFrame:
    """Rank the fastest-growing tags for each UTC day.

    Returns ``(day, position, tag, n_posts, n_previous, growth)``. Posts require ``created_at``.
    Growth is ``(n_posts + 1) / (n_previous + 1)``. The first day is excluded because it has no
    baseline.
    """
    dated_posts = tagged_posts(posts).where(
        "post_id IS NOT NULL AND created_at IS NOT NULL"
    )
    dated_posts = dated_posts.withColumn("day", utc_day("created_at"))
    daily_counts = (
        explode_tags(dated_posts)
        .groupBy("tag", "day")
        .agg(count_distinct("post_id").alias("n_posts"))
    )
    tag_window = Window.partitionBy("tag").orderBy("day")
    has_previous_day = lag("day").over(tag_window) == date_sub("day", 1)
    with_previous = daily_counts.withColumn(
        "n_previous",
        when(has_previous_day, lag("n_posts").over(tag_window)).otherwise(0),
    )
    trending = (
        join_group_summary(
            with_previous, dated_posts.agg(F.min("day").alias("first_day"))
        )
        .where(f"day > first_day AND n_posts >= {min_posts} AND n_posts > n_previous")
        .withColumn("growth", expr("(n_posts + 1) / (n_previous + 1)"))
    )
    ranked = top_per_group(
        trending, ["day"], [desc("growth"), desc("n_posts"), "tag"], limit
    )
    return ranked.select("day", "position", "tag", "n_posts", "n_previous", "growth")
