"""Triangle counting and k-truss extraction.

Each edge is oriented from its lower-degree endpoint to its higher-degree endpoint. A vertex then
has at most ``sqrt(2 * m)`` successors, and a hub has almost none, so a successor list safely fits
in one row. An edge's triangles are found by intersecting the successor lists of its endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, monotonically_increasing_id

from tagweave.operators.graph import (
    ENDS,
    symmetrize_edges,
    degrees,
    with_endpoint_values,
)
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree, n_triangles, clustering)``; ``clustering`` is null for degree 1.

    After the edges are oriented, vertex ids are replaced with much smaller numeric surrogate keys.
    """
    stored_edges = store(edges.select(*ENDS)).rows
    vertices = checkpoint(
        degrees(stored_edges).withColumn("number", monotonically_increasing_id())
    )
    ranked = vertices.select("id", "degree", "struct(degree, number) AS rank")
    oriented = _orient_edges(stored_edges, ranked, min_degree=2, by="rank")
    triangles = _enumerate_triangles(
        oriented.selectExpr("low.number AS tail", "high.number AS head")
    )
    counts = (
        triangles.selectExpr("explode(corners) AS number").groupBy("number").count()
    )
    return vertices.rows.join(counts, "number", "left").selectExpr(
        "id",
        "degree",
        "coalesce(count, 0) AS n_triangles",
        "try_divide(2D * coalesce(count, 0), degree * (degree - 1D)) AS clustering",
    )


def truss_edges(edges: DataFrame, min_support: int = 3) -> DataFrame:
    """Return ``(src, dst, support)`` for the edges of the truss.

    The truss is the largest subgraph in which every edge is in at least ``min_support`` triangles.
    The full triangle count runs once. Each iteration then enumerates only the triangles lost by
    pruning edges below the threshold.
    """
    if min_support < 1:
        raise ValueError(f"min_support must be at least 1, not {min_support}")
    prune_condition = f"support < {min_support}"
    stored_edges = store(edges.select(*ENDS)).rows
    oriented = _orient_edges(
        stored_edges, checkpoint(degrees(stored_edges)), min_support + 1
    )
    oriented = store(oriented.drop("low", "high")).rows
    edge_support = oriented.join(
        _count_triangles_per_edge(_enumerate_triangles(oriented), "support"), ENDS
    )
    while True:
        truss = checkpoint(edge_support, n_weak=f"count_if({prune_condition})")
        if not truss.measures["n_weak"]:
            return truss.rows.select(*ENDS, "support")
        lost_support = truss.bounding(
            _count_triangles_per_edge(
                _enumerate_triangles_where(truss, prune_condition), "lost"
            )
        ).lookup
        edge_support = (
            truss.rows.where(f"NOT {prune_condition}")
            .join(lost_support, ENDS, "left")
            .selectExpr(*ENDS, "tail", "head", "support - coalesce(lost, 0) AS support")
            .where("support > 0")
        )


def _orient_edges(
    edges: DataFrame, vertices: Bounded, min_degree: int, by: str = "degree"
) -> DataFrame:
    """Orient the edges whose endpoints both have a degree of at least ``min_degree``.

    Returns ``(src, dst, tail, head, low, high)``. Each edge is directed from the endpoint with the
    lower value in column ``by`` (``low``) to the one with the higher value (``high``).
    """
    eligible = vertices.where(f"degree >= {min_degree}")
    return with_endpoint_values(edges, eligible, by).selectExpr(
        *ENDS,
        f"if(src_{by} <= dst_{by}, src, dst) AS tail",
        f"if(src_{by} <= dst_{by}, dst, src) AS head",
        f"least(src_{by}, dst_{by}) AS low",
        f"greatest(src_{by}, dst_{by}) AS high",
    )


def _enumerate_triangles(oriented: DataFrame) -> DataFrame:
    """Return one row per triangle, with its three vertices in ``corners``."""
    successors = checkpoint(
        oriented.groupBy("tail").agg(collect_list("head").alias("heads"))
    )
    directed_edges = successors.rows.selectExpr("*", "explode(heads) AS head")
    return (
        lookup_join(
            directed_edges,
            successors.select("tail AS head", "heads AS next_heads"),
            ["head"],
        )
        .selectExpr(
            "tail", "head", "explode(array_intersect(heads, next_heads)) AS third"
        )
        .selectExpr("array(tail, head, third) AS corners")
    )


def _enumerate_triangles_where(edges: Saved, condition: str) -> DataFrame:
    """Return the ``corners`` of each distinct triangle with an edge matching ``condition``."""
    directed_edges = symmetrize_edges(edges.rows.select(*ENDS)).toDF("tail", "third")
    matching_edges = checkpoint(edges.rows.where(condition).select("tail", "head"))
    return (
        lookup_join(directed_edges, matching_edges, ["tail"])
        .selectExpr("*", "least(head, third) AS src", "greatest(head, third) AS dst")
        .join(edges.select(*ENDS).lookup, ENDS, "left_semi")
        .selectExpr("sort_array(array(tail, head, third)) AS corners")
        .distinct()
    )


def _count_triangles_per_edge(triangles: DataFrame, name: str) -> DataFrame:
    triangle_edges = triangles.selectExpr("sort_array(corners) AS c").selectExpr(
        "stack(3, c[0], c[1], c[0], c[2], c[1], c[2]) AS (src, dst)"
    )
    return triangle_edges.groupBy(*ENDS).agg(count("*").alias(name))
