"""Adjacency structures for iterative message passing without reshuffling the edges.

Small message sets are broadcast to the stored edges. For larger ones, the edges are written once in
both directions, bucketed by source vertex, and the messages are shuffled to those buckets. Either
way, an iteration moves only the changed vertices and their neighbours' degree decrements.
"""

from collections.abc import Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence

from tagweave.operators.graph import ENDS, symmetrize_edges, degrees
from tagweave.operators.joins import salt_count_expr, lookup_join
from tagweave.sources.scratch import (
    Bounded,
    Saved,
    bounded,
    checkpoint,
    store,
    store_bucketed,
)

# Target uncompressed size of an edge bucket.
BUCKET_BYTES = 128 << 20
# Up to this many edges, rescanning is cheaper than materializing the remaining subset.
RESCAN_EDGES = 1_000_000


class Adjacency:
    """Materialized ``edges`` of one or more graphs, identified by ``keys``.

    Degrees are weighted if the edges have a ``weight`` column.
    """

    def __init__(self, edges: Saved, keys: Sequence[str] = ()):
        self.edges, self.keys = edges, list(keys)
        self._vertex = [*keys, "id"]
        self._weighted = "weight" in edges.rows.columns
        self._arcs = symmetrize_edges(edges.rows).withColumnRenamed("src", "id")
        self._buckets: tuple[Saved, Column] | None = None

    @classmethod
    def of(
        cls, edges: DataFrame, keys: Sequence[str] = (), weighted: bool = False
    ) -> "Adjacency":
        """Materialize the keys and endpoints of ``edges``, plus their weights if ``weighted``."""
        return cls(
            store(edges.select(*keys, *ENDS, *(["weight"] if weighted else []))), keys
        )

    def degrees(self, vertices: DataFrame | None = None) -> DataFrame:
        """Return ``(*keys, id, degree)`` per endpoint, with degree 0 for isolated ``vertices``."""
        return degrees(self.edges.rows, vertices, self.keys, self._weighted)

    def send(self, messages: Bounded) -> DataFrame:
        """Emit each message once per incident edge, with ``id`` set to the receiving neighbour."""
        return (
            self._join(self._arcs, messages)
            .drop("id", "piece")
            .withColumnRenamed("dst", "id")
        )

    def degrees_without(self, remaining: DataFrame, removed: Bounded) -> DataFrame:
        """Return ``remaining``, subtracting edges to ``removed`` vertices from each ``degree``."""
        vertex_key = self._vertex
        extra_cols = [
            name for name in remaining.columns if name not in (*vertex_key, "degree")
        ]
        decrements = self._join(
            self._round_arcs, removed.select(*vertex_key)
        ).selectExpr(
            *self.keys,
            "dst AS id",
            "weight AS lost" if self._weighted else "1L AS lost",
        )
        return (
            remaining.unionByName(decrements, allowMissingColumns=True)
            .groupBy(*vertex_key)
            .agg(
                expr("max(degree) - coalesce(sum(lost), 0) AS degree"),
                *(expr(f"max({name}) AS {name}") for name in extra_cols),
            )
            .where("degree IS NOT NULL")
        )

    def among(self, vertices: Bounded) -> DataFrame:
        """Return the subgraph induced by ``vertices``, shuffling only their incident edges."""
        ids = bounded(vertices.select(*self._vertex))
        arcs = self.send(ids.select("*", "id AS src")).where("src < id")
        induced = lookup_join(arcs, ids, self._vertex, "left_semi").withColumnRenamed(
            "id", "dst"
        )
        return induced.select(*self.edges.rows.columns)

    def release(self) -> None:
        """Free the disk space used by the edges and their bucketed copy."""
        self.edges.release()
        if self._buckets:
            self._buckets[0].release()

    @cached_property
    def _round_arcs(self) -> DataFrame:
        """The arcs scanned in every iteration.

        Small graphs are checkpointed, since reading them is faster than planning a Parquet scan.
        """
        return checkpoint(self._arcs).rows if self.edges.is_small else self._arcs

    def _join(self, arcs: DataFrame, messages: Bounded) -> DataFrame:
        """Join on source vertex: small message sets to ``arcs``, large ones to the buckets."""
        messages = bounded(messages)
        if messages.is_small:
            return arcs.join(messages.lookup, self._vertex)
        buckets, n_salts = self._bucketed()
        replicated = messages.rows.withColumn(
            "piece", explode(sequence(lit(0), n_salts - 1))
        )
        return buckets.rows.join(
            replicated.hint("shuffle_hash"), [*self._vertex, "piece"]
        )

    def _bucketed(self) -> tuple[Saved, Column]:
        """Return the bucketed ``(*keys, id, piece, dst)`` arcs and the per-vertex salt count.

        High-degree vertices are salted with ``piece`` to avoid bucket skew.
        """
        if not self._buckets:
            n_salts = salt_count_expr(self._arcs, self._vertex)
            n_salts = lit(1) if n_salts is None else n_salts
            salted = self._arcs.withColumn("piece", pmod(F.hash("dst"), n_salts))
            n_buckets = ceil(2 * self.edges.size / BUCKET_BYTES)
            self._buckets = (
                store_bucketed(salted, [*self._vertex, "piece"], n_buckets),
                n_salts,
            )
        return self._buckets


class ShrinkingEdges:
    """Context manager that compacts an iteratively scanned ``graph`` once few edges remain.

    The graph may still contain edges of removed vertices. Each compacted copy is released after
    the next is written, and the last one on exiting the ``with`` block.
    """

    def __init__(self, graph: Adjacency):
        self.graph = self._given = graph

    def __enter__(self) -> "ShrinkingEdges":
        return self

    def __exit__(self, *_) -> None:
        self._replace(self._given)

    def shrink_to(self, vertices: Bounded, m: int) -> None:
        """Compact to the subgraph induced by ``vertices`` if the reduction justifies a rewrite.

        ``m`` is an upper bound on the subgraph's edge count.
        """
        if self.graph.edges.count > max(RESCAN_EDGES, 4 * m):
            self._replace(Adjacency(store(self.graph.among(vertices)), self.graph.keys))

    def _replace(self, graph: Adjacency) -> None:
        if self.graph is not self._given:
            self.graph.release()
        self.graph = graph
