"""Link prediction, user tag recommendation and post tag completion using the association model.

Each has an evaluation function that adds a ``hit`` column based on later, held-out posts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, lit, lower, try_element_at

from tagweave.functions.tags import sorted_distinct_tags
from tagweave.operators.cooccurrence import tag_edges
from tagweave.operators.graph import symmetrize_edges
from tagweave.operators.joins import lookup_join
from tagweave.operators.learning.associations import ANY_TAG, suggest_tags
from tagweave.operators.usage import tag_usage
from tagweave.sources.scratch import checkpoint, store


def predict_edges(model: DataFrame, limit: int = 10, min_degree: int = 5) -> DataFrame:
    """Predict new edges as ``(tag, position, candidate, score)`` for tags meeting ``min_degree``."""
    edges = model.where(col("via") != ANY_TAG)
    vertices = checkpoint(edges.groupBy("via").count().toDF("tag", "degree"))
    popularity = model.where(col("via") == ANY_TAG).join(
        vertices.lookup, "tag", "left_semi"
    )
    vertex_model = edges.unionByName(checkpoint(popularity).rows)

    subjects = vertices.where(f"degree >= {min_degree}").select("tag AS subject")
    neighbours = edges.selectExpr("via AS subject", "tag", "strength AS affinity")
    known = lookup_join(neighbours, subjects, ["subject"], "left_semi").union(
        subjects.rows.selectExpr("subject", "subject", "double(NULL)")
    )
    return suggest_tags(vertex_model, known, limit).toDF(
        "tag", "position", "candidate", "score"
    )


def mark_edge_hits(predictions: DataFrame, held_out_posts: DataFrame) -> DataFrame:
    """Add a ``hit`` column: whether the predicted tag pair co-occurs in a held-out post."""
    return _mark_hits(
        predictions,
        symmetrize_edges(tag_edges(held_out_posts)).toDF("tag", "candidate"),
    )


def recommend_tags(
    model: DataFrame, posts: DataFrame, limit: int = 5, min_tags: int = 3
) -> DataFrame:
    """Recommend unused tags as ``(user_id, position, tag, score)`` to users meeting ``min_tags``."""
    usage = store(tag_usage(posts).toDF("subject", "tag", "affinity")).rows
    active_users = checkpoint(
        usage.groupBy("subject").count().where(col("count") >= min_tags)
    )
    known = lookup_join(usage, active_users, ["subject"], "left_semi")
    return suggest_tags(model, known, limit).withColumnRenamed("subject", "user_id")


def mark_user_hits(recommendations: DataFrame, held_out_posts: DataFrame) -> DataFrame:
    """Add a ``hit`` column: whether the user used the recommended tag in a held-out post."""
    return _mark_hits(
        recommendations, tag_usage(held_out_posts).select("user_id", "tag")
    )


def complete_tag_lists(
    model: DataFrame, drafts: DataFrame, key: str, limit: int = 5
) -> DataFrame:
    """Suggest more tags as ``(KEY, position, suggestion, score)`` for each draft with ``tags``."""
    known = drafts.select(
        col(key).alias("subject"),
        explode(sorted_distinct_tags(col("tags"))).alias("tag"),
        lit(1.0).alias("affinity"),
    )
    return suggest_tags(model, known, limit).toDF(
        key, "position", "suggestion", "score"
    )


def predict_held_out_tags(
    model: DataFrame, posts: DataFrame, key: str, limit: int = 5
) -> DataFrame:
    """Hold out the last tag of each multi-tag post and run ``complete_tag_lists`` on the rest.

    Returns ``(KEY, position, hidden_tag, suggestion, score, hit)``.
    """
    hidden_tag = lower(try_element_at("tags", lit(-1)))
    input_tags = array_remove(sorted_distinct_tags(col("tags")), hidden_tag)
    drafts = store(
        posts.select(key, hidden_tag.alias("hidden_tag"), input_tags.alias("tags"))
    ).rows
    predictions = complete_tag_lists(model, drafts.drop("hidden_tag"), key, limit)
    return predictions.join(drafts, key).selectExpr(
        key,
        "position",
        "hidden_tag",
        "suggestion",
        "score",
        "suggestion = hidden_tag AS hit",
    )


def _mark_hits(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    joined = predictions.join(
        actuals.withColumn("hit", lit(True)), actuals.columns, "left"
    )
    return joined.select(*predictions.columns, col("hit").isNotNull().alias("hit"))
