"""Degree-based graph statistics.

``vertex_degrees`` is always the output of ``graph.degrees``. Functions that compare a vertex with
the whole graph checkpoint it first, so that the edges are aggregated only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from tagweave.functions.density import (
    compute_density,
    edge_count_agg,
    peeling_threshold_factor,
)
from tagweave.operators.graph import (
    ENDS,
    Graph,
    degrees,
    induced_edges,
    with_endpoint_values,
)
from tagweave.operators.joins import join_group_summary
from tagweave.sources.scratch import checkpoint, store


def graph_density(vertex_degrees: DataFrame) -> DataFrame:
    """Return a single summary row ``(n, m, density, n_isolated, min_degree, max_degree)``."""
    return vertex_degrees.agg(
        count("*").alias("n"),
        edge_count_agg().alias("m"),
        compute_density(count("*"), edge_count_agg()).alias("density"),
        count_if(col("degree") == 0).alias("n_isolated"),
        F.min("degree").alias("min_degree"),
        F.max("degree").alias("max_degree"),
    )


def low_degree_vertices(vertex_degrees: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Return ``(id, degree, at_minimum)`` for vertices at or below the peeling threshold."""
    degrees_df = checkpoint(vertex_degrees).rows
    low_degree_df = join_group_summary(degrees_df, graph_density(degrees_df)).where(
        col("degree") <= peeling_threshold_factor(epsilon) * col("density")
    )
    return low_degree_df.selectExpr("id", "degree", "degree = min_degree AS at_minimum")


def min_degree_vertices(vertex_degrees: DataFrame) -> DataFrame:
    """Return ``(id, degree)`` for all vertices with the minimum degree."""
    return (
        low_degree_vertices(vertex_degrees).where("at_minimum").select("id", "degree")
    )


def remove_low_degree_vertices(graph: Graph, epsilon: float = 0.1) -> Graph:
    """Remove all low-degree vertices in one step, unless that would leave the graph empty."""
    edges = store(graph.edges).rows
    vertex_degrees = checkpoint(degrees(edges, graph.vertices))
    threshold = peeling_threshold_factor(epsilon) * col("density")
    retained = join_group_summary(
        vertex_degrees.rows, graph_density(vertex_degrees.rows)
    ).where((col("degree") > threshold) | (col("max_degree") <= threshold))
    ids = checkpoint(retained.select("id"))
    return Graph(
        graph.vertices.join(ids.lookup, "id", "left_semi"), induced_edges(edges, ids)
    )


def degree_changes(graph: Graph, subgraph: Graph) -> DataFrame:
    """Return ``(id, degree_before, degree_after)`` for each vertex in ``subgraph``."""
    degrees_before = degrees(graph.edges).withColumnRenamed("degree", "before")
    return (
        degrees(subgraph.edges, subgraph.vertices)
        .join(degrees_before, "id", "left")
        .selectExpr(
            "id", "coalesce(before, 0) AS degree_before", "degree AS degree_after"
        )
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(degree, n_vertices, share_at_least, mean_neighbour_degree)`` per observed degree."""
    edges = store(graph.edges.select(*ENDS)).rows
    vertex_degrees = checkpoint(degrees(edges, graph.vertices))
    neighbour_degrees = with_endpoint_values(
        edges, vertex_degrees, "degree"
    ).selectExpr(
        "stack(2, src_degree, dst_degree, dst_degree, src_degree) AS (degree, far_degree)"
    )
    degree_rows = neighbour_degrees.unionByName(
        vertex_degrees.rows.select("degree"), allowMissingColumns=True
    )
    histogram = degree_rows.groupBy("degree").agg(
        count_if(col("far_degree").isNull()).alias("n_vertices"),
        avg("far_degree").alias("mean_neighbour_degree"),
    )
    # A graph with m edges has at most 2 * sqrt(m) + 1 distinct degrees, so this window is small.
    cumulative_count = F.sum("n_vertices").over(Window.orderBy(desc("degree")))
    share = (cumulative_count / vertex_degrees.count).alias("share_at_least")
    return histogram.select("degree", "n_vertices", share, "mean_neighbour_degree")
