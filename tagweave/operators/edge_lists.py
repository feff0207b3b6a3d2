"""Clean and compare edge lists from external sources.

Input rows ``(src, dst, weight)`` may have either direction and may include duplicates, self-loops
or nulls. Vertex names are compared exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from tagweave.operators.graph import ENDS


def to_simple_edges(raw_edges: DataFrame) -> DataFrame:
    """Deduplicate input rows into simple edges ``(src, dst, weight)``, keeping the max weight."""
    return deduplicate_edge_rows(raw_edges).select(*ENDS, "weight")


def deduplicate_edge_rows(raw_edges: DataFrame) -> DataFrame:
    """Deduplicate edges as in ``to_simple_edges``, adding ``n_rows`` and ``mirrored``.

    ``n_rows`` counts an edge's input rows, and ``mirrored`` is true if both directions occurred.
    """
    normalized = raw_edges.where("src <> dst").selectExpr(
        "least(src, dst) AS src",
        "greatest(src, dst) AS dst",
        "weight",
        "src < dst AS forward",
    )
    return normalized.groupBy(*ENDS).agg(
        F.max("weight").alias("weight"),
        count("*").alias("n_rows"),
        (F.min("forward") != F.max("forward")).alias("mirrored"),
    )


def rejected_rows(raw_edges: DataFrame) -> DataFrame:
    """Return the input rows that are not valid edges, with the rejection ``reason``."""
    reason = expr(
        "CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end' WHEN src = dst THEN 'self_loop' END"
    )
    return raw_edges.withColumn("reason", reason).where("reason IS NOT NULL")


def edge_union(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, origin)`` for the edges in either graph.

    A non-null weight in ``fresh`` takes precedence.
    """
    stored_edges = stored.selectExpr(
        *ENDS, "weight AS stored_weight", "true AS in_stored"
    )
    fresh_edges = fresh.selectExpr(*ENDS, "weight AS fresh_weight", "true AS in_fresh")
    origin = (
        when(col("in_stored") & col("in_fresh"), "both")
        .when(col("in_stored"), "stored")
        .otherwise("fresh")
    )
    return stored_edges.join(fresh_edges, ENDS, "full").select(
        *ENDS,
        coalesce("fresh_weight", "stored_weight").alias("weight"),
        origin.alias("origin")
    )


def edge_difference(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the edges in ``stored`` that are not in ``fresh``."""
    return stored.join(fresh, ENDS, "left_anti")


def edge_intersection(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return ``(src, dst, stored_weight, fresh_weight, weight_change)`` for shared edges."""
    stored_edges = stored.selectExpr(*ENDS, "weight AS stored_weight")
    fresh_edges = fresh.selectExpr(*ENDS, "weight AS fresh_weight")
    return stored_edges.join(fresh_edges, ENDS).withColumn(
        "weight_change", expr("fresh_weight - stored_weight")
    )
