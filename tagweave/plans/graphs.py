"""Queries that clean, profile, modify and compare input graphs."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs.graph_tables import MergedGraph, import_edge_list, write_graph
from tagweave.operators import edge_lists, graph_stats
from tagweave.operators.graph import degrees, drop_isolated, remove_vertices
from tagweave.plans import inputs, sql
from tagweave.sources.scratch import new_folder
from tagweave.sources.tables import load_table

_BOTH_GRAPHS = f"""
older AS ({sql.clean_edges_sql("stored_edges")}), newer AS ({sql.clean_edges_sql("fresh_edges")})"""

_PEEL_THRESHOLD = (
    "(SELECT (2 * (1 + 0.1::DOUBLE)) * (sum(degree) / 2 / count(*)) FROM degrees)"
)

_DEGREE_CHANGES = """
SELECT id, degree AS degree_before, count(dst) AS degree_after
FROM staying LEFT JOIN (SELECT * FROM arcs WHERE dst IN (SELECT id FROM staying)) ON src = id
GROUP BY ALL"""


def load_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the older edge list, store it as a simple graph, and return its edges."""
    raw_edges = load_table(spark, data_dir, "stored_edges")
    return import_edge_list(raw_edges, new_folder(spark, "imported-graph")).edges


LOAD_EDGE_LIST_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, max(weight) AS weight,
       count(*) AS n_rows, count(DISTINCT stored_edges.src) = 2 AS mirrored
FROM stored_edges WHERE src <> dst GROUP BY 1, 2"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of every vertex, with 0 for isolated vertices."""
    return degrees(
        inputs.stored_edges(spark, data_dir), inputs.stored_vertices(spark, data_dir)
    )


VERTEX_DEGREES_SQL = f"WITH {sql.STORED_GRAPH} SELECT * FROM degrees"


def graph_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's size, density and degree range as a single row."""
    return graph_stats.graph_density(vertex_degrees(spark, data_dir))


GRAPH_DENSITY_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT count(*) AS n, (coalesce(sum(degree), 0) // 2)::BIGINT AS m, m / nullif(n, 0) AS density,
       count(*) FILTER (degree = 0) AS n_isolated,
       min(degree) AS min_degree, max(degree) AS max_degree
FROM degrees"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution, for assessing skew and tuning mining settings."""
    return graph_stats.degree_distribution(inputs.stored_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT near.degree, count(DISTINCT near.id) AS n_vertices,
       sum(n_vertices) OVER (ORDER BY near.degree DESC) / sum(n_vertices) OVER () AS share_at_least,
       avg(far.degree) AS mean_neighbour_degree
FROM degrees near LEFT JOIN arcs ON src = near.id LEFT JOIN degrees far ON dst = far.id
GROUP BY near.degree"""


def low_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices at or below the peeling threshold, flagging those of minimum degree."""
    return graph_stats.low_degree_vertices(vertex_degrees(spark, data_dir))


LOW_DEGREE_VERTICES_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT *, degree = (SELECT min(degree) FROM degrees) AS at_minimum
FROM degrees WHERE degree <= {_PEEL_THRESHOLD}"""


def min_degree_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all minimum-degree vertices, which a trimming step would mark for removal."""
    return graph_stats.min_degree_vertices(vertex_degrees(spark, data_dir))


MIN_DEGREE_VERTICES_SQL = (
    f"{VERTEX_DEGREES_SQL} WHERE degree = (SELECT min(degree) FROM degrees)"
)


def peel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one peeling step and return the remaining vertices' degrees before and after."""
    graph = inputs.stored_graph(spark, data_dir)
    return graph_stats.degree_changes(
        graph, graph_stats.remove_low_degree_vertices(graph)
    )


PEEL_STEP_SQL = f"""
WITH {sql.STORED_GRAPH},
above AS (SELECT * FROM degrees WHERE degree > {_PEEL_THRESHOLD}),
staying AS (SELECT * FROM above UNION ALL SELECT * FROM degrees WHERE NOT EXISTS (FROM above))
{_DEGREE_CHANGES}"""


def remove_blocked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph without blocked tags and return the remaining vertices' degree changes."""
    graph = inputs.stored_graph(spark, data_dir)
    remaining = remove_vertices(graph, inputs.blocked_ids(spark, data_dir))
    return graph_stats.degree_changes(
        graph, write_graph(remaining, new_folder(spark, "unblocked"))
    )


REMOVE_BLOCKED_VERTICES_SQL = f"""
WITH {sql.STORED_GRAPH},
staying AS (SELECT * FROM degrees ANTI JOIN blocked_tags ON id = {sql.lower_sql("tag")})
{_DEGREE_CHANGES}"""


def drop_isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-isolated vertices and their labels, flagging those in the vertex list."""
    connected = drop_isolated(inputs.stored_graph(spark, data_dir)).vertices
    listed_vertices = inputs.stored_vertices(spark, data_dir).selectExpr(
        "id", "true AS listed"
    )
    return connected.join(listed_vertices, "id", "left").fillna({"listed": False})


DROP_ISOLATED_VERTICES_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT d.id, coalesce(label, d.id) AS label, v.id IS NOT NULL AS listed
FROM degrees d LEFT JOIN stored_vertices v ON v.id = d.id WHERE degree > 0"""


def graph_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older graph, merge the newer one into it, and return the merged edges."""
    graph = MergedGraph(spark, new_folder(spark, "merged-graph"))
    vertices = inputs.stored_vertices(spark, data_dir)
    graph.merge("stored", inputs.stored_edges(spark, data_dir), vertices)
    graph.merge("fresh", inputs.fresh_edges(spark, data_dir))
    return graph.read().edges


GRAPH_UNION_SQL = f"""
WITH {_BOTH_GRAPHS}
SELECT src, dst, coalesce(newer.weight, older.weight) AS weight,
       CASE WHEN newer.src IS NULL THEN 'stored' WHEN older.src IS NULL THEN 'fresh'
            ELSE 'both' END AS origin
FROM older FULL JOIN newer USING (src, dst)"""


def edge_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the older graph that are missing from the newer one."""
    stored = inputs.stored_edges(spark, data_dir)
    fresh = inputs.fresh_edges(spark, data_dir)
    return edge_lists.edge_difference(stored, fresh)


EDGE_DIFFERENCE_SQL = (
    f"WITH {_BOTH_GRAPHS} SELECT * FROM older ANTI JOIN newer USING (src, dst)"
)


def edge_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges present in both the older and newer graphs, with their weight changes."""
    stored = inputs.stored_edges(spark, data_dir)
    fresh = inputs.fresh_edges(spark, data_dir)
    return edge_lists.edge_intersection(stored, fresh)


EDGE_INTERSECTION_SQL = f"""
WITH {_BOTH_GRAPHS}
SELECT src, dst, older.weight AS stored_weight, newer.weight AS fresh_weight,
       newer.weight - older.weight AS weight_change
FROM older JOIN newer USING (src, dst)"""
