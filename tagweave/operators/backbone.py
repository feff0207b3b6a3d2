"""Backbone extraction: separate the significant edges of a tag graph from noise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, least, struct

from tagweave.operators.cooccurrence import generate_tag_pairs
from tagweave.operators.graph import ENDS, explode_endpoints, with_endpoint_values
from tagweave.sources.scratch import store


def significant_edges(edges: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Return ``(src, dst, weight, p_value)`` for edges significant at either endpoint.

    Applies the disparity filter (Serrano, Boguñá and Vespignani, "Extracting the Multiscale
    Backbone of Complex Weighted Networks", 2009) at significance level ``alpha``. The p-value is
    the probability that an edge gets at least this weight when a vertex's total weight is split
    randomly among its edges. Unlike a global weight threshold, this preserves small topics.
    """
    stored_edges = store(edges.select(*ENDS, "weight")).rows
    stats = struct(count("*").alias("degree"), F.sum("weight").alias("total"))
    vertices = (
        explode_endpoints(stored_edges, ["weight"])
        .groupBy("id")
        .agg(stats.alias("end"))
    )
    p_values = (
        expr(f"pow(1 - weight / {e}_end.total, {e}_end.degree - 1)") for e in ENDS
    )
    return (
        with_endpoint_values(stored_edges, vertices, "end")
        .select(*ENDS, "weight", least(*p_values).alias("p_value"))
        .where(col("p_value") < alpha)
    )


def corroborated_edges(posts: DataFrame) -> DataFrame:
    """Return the ``(src, dst)`` edges with at least two distinct non-null authors."""
    return _edge_author_bounds(posts).where("first_user < last_user").select(*ENDS)


def single_author_edge_stats(posts: DataFrame) -> DataFrame:
    """Return ``(user_id, n_edges, n_tags, density)`` for each user's single-author subgraph.

    A large, dense subgraph means that one account can create an apparent topic on its own.
    """
    single_author_edges = _edge_author_bounds(posts).where("first_user = last_user")
    return (
        explode_endpoints(single_author_edges, ["first_user AS user_id"])
        .groupBy("user_id")
        .agg(expr("count(1) DIV 2 AS n_edges"), count_distinct("id").alias("n_tags"))
        .withColumn("density", col("n_edges") / col("n_tags"))
    )


def _edge_author_bounds(posts: DataFrame) -> DataFrame:
    """Return each edge's min and max non-null user id, which differ if it has multiple authors."""
    pairs = generate_tag_pairs(posts.where("user_id IS NOT NULL"), ["user_id"])
    return pairs.groupBy(*ENDS).agg(
        F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user")
    )
