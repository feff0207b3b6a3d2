"""Read and write graphs stored as a directory with ``vertices`` and ``edges`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagweave.operators.cooccurrence import weighted_tag_edges
from tagweave.operators.edge_lists import deduplicate_edge_rows, rejected_rows
from tagweave.operators.graph import ENDS, Graph, build_graph, label_edges
from tagweave.sources.batch_table import BatchTable
from tagweave.sources.tables import write_table

# Batch numbers of the merges in which an edge was first seen, last seen and last given a weight.
_MERGE_VERSION_COLUMNS = ("first", "last", "weighed")
_EDGE_SCHEMA = "src string, dst string, weight bigint, first int, last int, weighed int"
_VERTEX_SCHEMA = "id string, label string, first int"


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the graph stored in ``folder``."""
    return Graph(
        spark.read.parquet(f"{folder}/vertices"), spark.read.parquet(f"{folder}/edges")
    )


def write_graph(graph: Graph, folder: str) -> Graph:
    """Overwrite the vertex and edge tables in ``folder`` and return the stored graph."""
    return Graph(
        write_table(graph.vertices, f"{folder}/vertices"),
        write_table(graph.edges, f"{folder}/edges"),
    )


def write_tag_graph(posts: DataFrame, folder: str) -> Graph:
    """Write the weighted tag graph of ``posts``, with edges ``(edge, src, dst, weight)``."""
    return _write_edges_and_vertices(label_edges(weighted_tag_edges(posts)), folder)


def import_edge_list(raw_edges: DataFrame, folder: str) -> Graph:
    """Import an edge list as a simple graph, writing invalid rows to ``quarantine``."""
    write_table(rejected_rows(raw_edges), f"{folder}/quarantine")
    return _write_edges_and_vertices(deduplicate_edge_rows(raw_edges), folder)


def _write_edges_and_vertices(edges: DataFrame, folder: str) -> Graph:
    saved_edges = write_table(edges, f"{folder}/edges")
    return Graph(
        write_table(build_graph(saved_edges).vertices, f"{folder}/vertices"),
        saved_edges,
    )


class MergedGraph:
    """A stored graph updated by upserts, where each edge keeps its latest non-null weight.

    A merge writes only its own edges and vertices, without reading existing data. An interrupted
    merge can be completed by retrying it. An edge's ``origin`` indicates whether it was in the
    incoming graph, the stored graph or both at the latest merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._vertices = BatchTable(
            spark, f"{folder}/vertices", _VERTEX_SCHEMA, _merge_vertex_versions, ["id"]
        )
        self._edges = BatchTable(
            spark, f"{folder}/edges", _EDGE_SCHEMA, _merge_edge_versions, ENDS
        )

    def merge(
        self, batch_id: str, edges: DataFrame, extra_vertices: DataFrame | None = None
    ) -> None:
        """Upsert edges, and insert any endpoints and ``extra_vertices`` that are new."""
        version = _next_batch_number(self._edges)
        versioned_edges = edges.select(*ENDS, "weight").withColumns(
            dict.fromkeys(_MERGE_VERSION_COLUMNS, version)
        )
        self._edges.apply(batch_id, versioned_edges)
        vertices = build_graph(
            self._edges.applied_in(batch_id), extra_vertices
        ).vertices
        self._vertices.apply(
            batch_id, vertices.withColumn("first", _next_batch_number(self._vertices))
        )

    def compact(self) -> None:
        """Compact all merges into the stored key ranges. Periodic compaction is also automatic."""
        self._edges.compact()
        self._vertices.compact()

    def read(self) -> Graph:
        """Return the graph as of the latest merge."""
        latest = len(self._edges.batches()) - 1
        origin_sql = f"CASE {latest} WHEN first THEN 'fresh' WHEN last THEN 'both' ELSE 'stored' END"
        edges = self._edges.read().selectExpr(
            *ENDS, "weight", f"{origin_sql} AS origin"
        )
        return Graph(self._vertices.read().drop("first"), edges)


def _next_batch_number(table: BatchTable) -> Column:
    return lit(len(table.batches()))


def _merge_vertex_versions(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("id").agg(
        expr("min_by(label, first) AS label"), expr("min(first) AS first")
    )


def _merge_edge_versions(edges: DataFrame) -> DataFrame:
    weight_version_sql = "if(weight IS NULL, NULL, weighed)"
    return edges.groupBy(*ENDS).agg(
        expr(f"max_by(weight, {weight_version_sql}) AS weight"),
        expr("min(first) AS first"),
        expr("max(last) AS last"),
        expr(f"max({weight_version_sql}) AS weighed"),
    )
