"""Undirected graphs represented as DataFrames.

*Edges* have one row per edge with ``src < dst``, and *vertices* have one row per ``id``. Functions
that take ``keys`` process multiple independent graphs at once, identified by those columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr

from tagweave.operators.joins import ROWS_PER_KEY, lookup_join
from tagweave.sources.scratch import Bounded, bounded

ENDS = ["src", "dst"]

# Rows keyed by vertex id, for joining to edges. A plain DataFrame has its size measured first.
Vertices = Bounded | DataFrame


@dataclass(frozen=True)
class Graph:
    """A graph that may have isolated vertices. Every edge endpoint is in ``vertices``."""

    vertices: DataFrame
    edges: DataFrame


def build_graph(edges: DataFrame, listed: DataFrame | None = None) -> Graph:
    """Build a graph whose ``(id, label)`` vertices are the edge endpoints plus any in ``listed``.

    A vertex's label defaults to its id.
    """
    if listed is None:
        return Graph(
            explode_endpoints(edges).distinct().selectExpr("id", "id AS label"), edges
        )
    vertex_rows = listed.select("id", "label").unionByName(
        explode_endpoints(edges), allowMissingColumns=True
    )
    label = coalesce(F.max("label"), "id").alias("label")
    return Graph(vertex_rows.groupBy("id").agg(label), edges)


def label_edges(edges: DataFrame) -> DataFrame:
    """Prepend an ``edge`` column concatenating both endpoints. It is a label, not a unique key."""
    return edges.select(concat(*ENDS).alias("edge"), "*")


def explode_endpoints(edges: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one ``(*extra_columns, id)`` row for each endpoint of each edge."""
    return edges.selectExpr(*extra_columns, "explode(array(src, dst)) AS id")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    other_columns = [name for name in edges.columns if name not in ENDS]
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.selectExpr(both_directions, *other_columns)


def degrees(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    keys: Sequence[str] = (),
    weighted: bool = False,
) -> DataFrame:
    """Return ``(*keys, id, degree)`` for all endpoints, with degree 0 for isolated ``vertices``.

    If ``weighted`` is true, sum the ``weight`` column instead of counting edges.
    """
    endpoints = explode_endpoints(
        edges, [*keys, "weight AS degree" if weighted else "1L AS degree"]
    )
    if vertices is not None:
        endpoints = endpoints.unionByName(
            vertices.selectExpr(*keys, "id", "0L AS degree")
        )
    return endpoints.groupBy(*keys, "id").agg(expr("sum(degree) AS degree"))


def induced_edges(
    edges: DataFrame, vertices: Vertices, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with both endpoints in ``vertices``."""
    return _join_endpoints(edges, vertices, keys, "left_semi").select(*edges.columns)


def exclude_incident_edges(
    edges: DataFrame, vertices: Vertices, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with neither endpoint in ``vertices``."""
    return _join_endpoints(edges, vertices, keys, "left_anti").select(*edges.columns)


def with_endpoint_values(
    edges: DataFrame, vertices: Vertices, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``induced_edges`` with a vertex column added as ``src_COLUMN`` and ``dst_COLUMN``."""
    return _join_endpoints(edges, vertices, keys, "inner", column)


def to_neighbours(
    edges: DataFrame, messages: Vertices, keys: Sequence[str] = ()
) -> DataFrame:
    """Send each message from vertex ``id`` to all of its neighbours.

    The result includes the edge's other columns, and its ``id`` is the receiving neighbour.
    """
    directed_edges = symmetrize_edges(edges).withColumnRenamed("src", "id")
    return (
        lookup_join(directed_edges, messages, [*keys, "id"])
        .drop("id")
        .withColumnRenamed("dst", "id")
    )


def induced_edges_by_group(
    edges: DataFrame, members: Vertices, keys: Sequence[str]
) -> DataFrame:
    """Extract from one graph the induced subgraph of each group of ``(*keys, id)`` members.

    Member rows must be distinct, but groups may overlap. Returns the keys followed by the columns
    of ``edges``.
    """
    members = bounded(members)
    sources, targets = (members.select(*keys, f"id AS {endpoint}") for endpoint in ENDS)
    outgoing_edges = lookup_join(edges, sources, ["src"])
    return lookup_join(outgoing_edges, targets, [*keys, "dst"], "left_semi").select(
        *keys, *edges.columns
    )


def remove_vertices(graph: Graph, ids: Vertices) -> Graph:
    """Remove the given vertices and their edges. Neighbours are kept, even if left isolated."""
    removed = bounded(ids)
    vertices = graph.vertices.join(removed.lookup, "id", "left_anti")
    return Graph(vertices, exclude_incident_edges(graph.edges, removed))


def drop_isolated(graph: Graph) -> Graph:
    """Remove vertices that have no edges."""
    endpoints = explode_endpoints(graph.edges).distinct()
    return Graph(graph.vertices.join(endpoints, "id", "left_semi"), graph.edges)


def _join_endpoints(
    edges: DataFrame, vertices: Vertices, keys: Sequence[str], how: str, *columns: str
) -> DataFrame:
    joined, vertices = edges, bounded(vertices)
    for endpoint in ENDS:
        lookup_table = vertices.select(
            *keys, f"id AS {endpoint}", *(f"{c} AS {endpoint}_{c}" for c in columns)
        )
        key_distribution = edges
        # Use precomputed degrees to detect hot keys without an extra scan of the edges.
        if not vertices.is_small and "degree" in vertices.rows.columns:
            key_distribution = vertices.rows.selectExpr(
                *keys, f"id AS {endpoint}", f"degree AS {ROWS_PER_KEY}"
            )
        joined = lookup_join(
            joined, lookup_table, [*keys, endpoint], how, keyed_like=key_distribution
        )
    return joined
