"""Select a small set of posts that covers all of a topic's tags, using greedy set cover.

The standard greedy algorithm selects one post at a time. However, a post that is the best candidate
for each of its uncovered tags keeps its marginal gain until it is selected, so each iteration
selects all such posts at once. Gains never increase, so sorting the selected posts by gain and id
recovers the sequential order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, expr, row_number, sort_array

from tagweave.operators.joins import lookup_join
from tagweave.operators.relational import union_all
from tagweave.operators.topic_usage import topic_uses
from tagweave.sources.scratch import checkpoint, store


def build_topic_digest(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(rank, position, post_id, n_new, text)`` for each topic's covering posts.

    Posts are chosen by ``select_covering_posts``. ``posts`` must have a ``text`` column. For a post
    with multiple versions, the minimum non-null text is returned, if there is one.
    """
    selected_posts = checkpoint(select_covering_posts(members, posts))
    versions = lookup_join(
        posts.select("post_id", "text"), selected_posts, ["post_id"], "left_semi"
    )
    texts = versions.groupBy("post_id").agg(F.min("text").alias("text"))
    return selected_posts.rows.join(texts, "post_id", "left").select(
        *selected_posts.rows.columns, "text"
    )


def select_covering_posts(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(rank, position, post_id, n_new)`` for a greedy set cover of each topic's tags.

    Each selected post covers the most remaining ``(rank, tag)`` pairs, with ties broken by the
    smallest id. Posts with a null id are ignored, and tags are combined across a post's versions.
    """
    candidates = store(_find_cover_candidates(members, posts))
    selected_dfs = []
    while True:
        covered = checkpoint(_select_dominant_posts(candidates.rows))
        selected_dfs.append(covered.rows.select("rank", "post_id", "n_new"))
        previous = candidates
        candidates = candidates.save_part(
            lookup_join(candidates.rows, covered, ["rank", "tag"], "left_anti")
        )
        previous.release()
        if candidates.count == 0:
            break
    candidates.release()
    selection_window = Window.partitionBy("rank").orderBy(desc("n_new"), "post_id")
    position = row_number().over(selection_window).alias("position")
    return (
        union_all(selected_dfs).distinct().select("rank", position, "post_id", "n_new")
    )


def _find_cover_candidates(members: DataFrame, posts: DataFrame) -> DataFrame:
    """Return ``(rank, post_id, tag)``, keeping the lowest post id per set of a topic's tags."""
    tag_uses = topic_uses(
        members, posts.where("post_id IS NOT NULL").select("post_id", "tags")
    )
    post_tags = tag_uses.groupBy("rank", "post_id").agg(
        sort_array(collect_set("tag")).alias("tags")
    )
    deduplicated = post_tags.groupBy("rank", "tags").agg(
        F.min("post_id").alias("post_id")
    )
    return deduplicated.selectExpr("rank", "post_id", "explode(tags) AS tag")


def _select_dominant_posts(candidates: DataFrame) -> DataFrame:
    """Return ``(rank, tag, post_id, n_new)`` for posts that rank first for all of their tags."""
    count_per_post = count("*").over(Window.partitionBy("rank", "post_id"))
    best_per_tag = (
        candidates.withColumn("n_new", count_per_post)
        .groupBy("rank", "tag")
        .agg(
            expr("min_by(post_id, struct(-n_new, post_id)) AS post_id"),
            expr("max(n_new) AS n_new"),
        )
    )
    return (
        best_per_tag.withColumn("n_won", count_per_post)
        .where("n_won = n_new")
        .drop("n_won")
    )
