"""Trim graphs towards a target size by repeatedly removing all vertices of minimum degree.

The cap is soft. Trimming continues while there are more than ``max_nodes`` vertices, and rejects a
step that would leave fewer than ``max_nodes - 1``, so ties can leave a graph of any size.

A step may remove a single vertex, so one Spark job per step would be far too slow. Instead, steps
are partitioned into segments (see ``stretches``). The result depends only on the last segment, so
the search finds the innermost core with more than ``max_nodes`` vertices and skips everything
before it. If per-step details are requested, the skipped segments are simulated in parallel.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tagweave.operators.adjacency import Adjacency
from tagweave.operators.joins import lookup_join
from tagweave.operators.mining.peeling import save_degrees
from tagweave.operators.mining.stretches import TrimSegmenter
from tagweave.sources.scratch import Bounded, Saved


class Trimming:
    """Trim graphs given their ``save_degrees`` output. Edges to other vertices are ignored."""

    def __init__(self, vertices: Saved, graph: Adjacency, max_nodes: int):
        self._vertices = vertices
        self._graph = graph
        self._max_nodes = max_nodes
        self._cutter = TrimSegmenter(vertices, graph, max_nodes)
        self._keys = graph.keys

    @property
    def passes(self) -> int:
        """The number of segmentation passes run so far."""
        return self._cutter.passes

    def kept(self) -> DataFrame:
        """Return ``(*keys, id, degree)`` for the vertices that remain after trimming."""
        return self._ending.rows.where("kept").select(*self._keys, "id", "degree")

    def exits(self) -> DataFrame:
        """Return ``(*keys, id, step, degree, kept)`` for every vertex.

        ``step`` is the last state (1-based) that contained the vertex, ``degree`` is its degree in
        that state, and ``kept`` is whether it survived trimming.
        """
        return self._numbered(self._played.rows).select(
            *self._keys, "id", "step", "degree", "kept"
        )

    def trace(self) -> DataFrame:
        """Return ``(*keys, step, n, m, n_isolated, n_removed)`` per step, even a rejected one."""
        states = state_sizes(self._played, self._graph)
        steps = self._numbered(states.where(f"n > {self._max_nodes}"))
        return steps.select(*self._keys, "step", "n", "m", "n_isolated", "n_removed")

    def lengths(self) -> DataFrame:
        """Count the steps per segment as ``(*keys, rest, rounds)``, without reading edges."""
        rounds = expr(f"max(if(n > {self._max_nodes}, step, 0)) AS rounds")
        return self._played.rows.groupBy(*self._keys, "rest").agg(rounds)

    @cached_property
    def _stretches(self) -> Bounded:
        return self._cutter.cut(self._cutter.whole, wanted="rest = 0")

    @cached_property
    def _ending(self) -> Saved:
        return self._cutter.finish(self._stretches)

    @cached_property
    def _played(self) -> Bounded:
        if self._ending.count == self._vertices.count:
            return self._ending
        segmenter = self._cutter
        save = self._vertices.save_part
        skipped = save(segmenter.unfinished(self._stretches, self._ending).rows)
        earlier = save(segmenter.play(segmenter.cut(skipped)))
        skipped.release()
        return Bounded(
            earlier.rows.union(self._ending.rows), earlier.size + self._ending.size
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Renumber ``step`` consecutively across segments."""
        cumsum = F.sum("rounds").over(
            Window.partitionBy(*self._keys).orderBy(desc("rest"))
        )
        offsets = self.lengths().withColumn("offset", cumsum - col("rounds"))
        with_offsets = lookup_join(
            df, self._played.bounding(offsets), [*self._keys, "rest"]
        )
        return with_offsets.withColumn("step", expr("int(offset + step)"))


def state_sizes(states: Bounded, graph: Adjacency) -> DataFrame:
    """Aggregate ``TrimSegmenter.play`` to ``(*keys, rest, step, n, m, n_isolated, n_removed)``."""
    keys, id_cols = graph.keys, [*graph.keys, "id"]
    arcs = graph.send(states.select(*id_cols, "id AS sender", "n AS sender_n")).where(
        "sender < id"
    )
    edge_states = lookup_join(arcs, states.select(*id_cols, "n"), id_cols).selectExpr(
        *keys, "greatest(n, sender_n) AS n"
    )
    state_counts = (
        states.rows.unionByName(edge_states, allowMissingColumns=True)
        .groupBy(*keys, "n")
        .agg(
            expr("max(rest) AS rest"),
            expr("max(step) AS step"),
            expr("count_if(id IS NULL) AS m"),
            expr("count_if(degree = 0) AS n_isolated"),
            expr("count_if(NOT kept) AS n_removed"),
        )
    )
    return state_counts.withColumn(
        "m", F.sum("m").over(Window.partitionBy(*keys).orderBy("n"))
    )


def cap_subgraphs(
    vertices: DataFrame, edges: DataFrame, max_nodes: int = 15, keys: Sequence[str] = ()
) -> DataFrame:
    """Trim each graph to its best-connected vertices and return ``(*keys, id, degree)``."""
    graph = Adjacency.of(edges, keys)
    return Trimming(save_degrees(graph.degrees(vertices)), graph, max_nodes).kept()
