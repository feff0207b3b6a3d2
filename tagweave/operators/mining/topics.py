"""Extract topics, or dense subgraphs, from a graph iteratively.

For each rank, the residual graph is peeled to its densest subgraph, that subgraph is trimmed towards
a readable size, and the resulting topic is removed. Trimmed vertices remain available to later
ranks. A topic need not be connected, and a later one may be denser than an earlier one.

Edges are stored once. The residual graph is represented only by its vertex degrees, and removing a
topic decrements the degrees of its neighbours.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from tagweave.functions.density import edge_count_agg, peeling_threshold_factor
from tagweave.operators.adjacency import Adjacency
from tagweave.operators.graph import ENDS
from tagweave.operators.joins import join_group_summary, lookup_join
from tagweave.operators.mining.peeling import (
    PeelingResult,
    peel,
    save_degrees,
    drop_isolated,
)
from tagweave.operators.mining.trimming import Trimming
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Bounded, Saved, bounded

# Minimum number of vertices, including isolated ones, for a graph to yield a topic.
MIN_GRAPH_VERTICES = 3


@dataclass(frozen=True)
class MiningSettings:
    """The number of ``topics`` to extract, the peeling tolerance, and the soft cap on topic size.

    A larger ``epsilon`` takes fewer steps and may find a sparser subgraph. ``max_nodes=None``
    disables the cap.
    """

    topics: int = 4
    epsilon: float = 0.1
    max_nodes: int | None = 15

    def __post_init__(self):
        peeling_threshold_factor(self.epsilon)
        if self.topics < 1:
            raise ValueError(f"topics must be at least 1, not {self.topics}")
        if self.max_nodes is not None and self.max_nodes < 1:
            raise ValueError(f"max_nodes must be at least 1, not {self.max_nodes}")


DEFAULT_SETTINGS = MiningSettings()


@dataclass(frozen=True)
class Extraction:
    """One topic per graph, with the peeling and trimming results that produced it."""

    peeling: PeelingResult
    peeled: Saved
    trimming: Trimming | None

    def members(self) -> DataFrame:
        """Return ``(*keys, id, degree)``, with degrees counted within the topic."""
        return self.trimming.kept() if self.trimming else self.peeled.rows

    def taken(self) -> Bounded:
        """Return ``members`` with a size bound that determines whether they can be broadcast."""
        return bounded(self.peeled.bounding(self.members()))

    def effort(self) -> DataFrame:
        """Return several ``(*keys, rounds, m)`` rows per graph, which sum to the step count and
        the initial edge count. These counts were recorded while the steps ran.
        """
        keys = self.peeling.keys
        counts = self.peeling.sizes().selectExpr(
            *keys, "int(n > 1) AS rounds", "if(step = 1, m, 0) AS m"
        )
        if self.trimming:
            counts = counts.union(
                self.trimming.lengths().selectExpr(*keys, "rounds", "0L")
            )
        return counts

    def trace(self) -> DataFrame:
        """Return ``(*keys, step, n, m, n_isolated, n_removed, phase)``; phases start at step 1."""
        steps = self.peeling.trace().withColumn("phase", lit("peel"))
        if self.trimming:
            steps = steps.unionByName(
                self.trimming.trace().withColumn("phase", lit("cap"))
            )
        return steps

    def exits(self) -> DataFrame:
        """Return the outcome for each vertex as ``(*keys, id, fate, step, degree)``.

        ``fate`` is ``peeled``, ``trimmed`` or ``kept``. ``step`` is the step within that phase that
        removed the vertex, and ``degree`` is its final degree.
        """
        vertex_keys = [*self.peeling.keys, "id"]
        removed = (
            self.peeling.history()
            .join(self.peeled.lookup, vertex_keys, "left_anti")
            .groupBy(*vertex_keys)
            .agg(F.max("step").alias("step"), F.min("degree").alias("degree"))
        )
        by_status = {
            "peeled": removed,
            "kept": self.members().selectExpr("*", "int(NULL) AS step"),
        }
        if self.trimming:
            by_status["trimmed"] = self.trimming.exits().where("NOT kept")
        return union_all(
            df.selectExpr(*vertex_keys, f"'{status}' AS fate", "step", "degree")
            for status, df in by_status.items()
        )


@dataclass(frozen=True)
class Topics:
    """The vertex-disjoint topics of one graph, or of one graph for each value of ``keys``."""

    graph: Adjacency
    extractions: Sequence[Extraction]

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify each graph."""
        return self.graph.keys

    def members(self) -> DataFrame:
        """Return ``(*keys, rank, id, degree)``, with degrees counted within the topic."""
        return _union_with_rank(
            [topic.members() for topic in self.extractions], self.keys
        )

    def edges(self) -> DataFrame:
        """Return ``(*keys, rank, src, dst)`` for the edges within each topic."""
        keys = self.keys
        size = sum(topic.peeled.size for topic in self.extractions)
        members = bounded(
            Bounded(self.members().select(*keys, "rank", "id"), size, loose=True)
        )
        arcs = self.graph.send(members.select("*", "id AS src")).where("src < id")
        internal_edges = lookup_join(arcs, members, [*keys, "rank", "id"], "left_semi")
        return internal_edges.selectExpr(*keys, "rank", "src", "id AS dst")

    def graph_edges(self) -> DataFrame:
        """Return ``(*keys, src, dst)`` for all edges of each graph."""
        return self.graph.edges.rows

    def trace(self) -> DataFrame:
        """Return ``(*keys, rank, round, phase, n, m, n_isolated, n_removed)`` for every step.

        ``round`` is numbered consecutively across ``peel`` and ``cap``. Sizes are measured before
        the step, and a rejected removal has ``n_removed`` 0.
        """
        steps = _union_with_rank(
            [topic.trace() for topic in self.extractions], self.keys
        )
        window = Window.partitionBy(*self.keys, "rank").orderBy(
            col("phase") == "cap", "step"
        )
        return steps.withColumn("round", row_number().over(window)).select(
            *self.keys, "rank", "round", "phase", "n", "m", "n_isolated", "n_removed"
        )

    def summary(self) -> DataFrame:
        """Return one row of summary statistics per topic.

        The columns are ``(*keys, rank, n, m, density, rounds, input_density, n_before, n_after)``.
        The last three describe the residual graph, including isolated vertices.
        """
        keys, topic_keys = self.keys, [*self.keys, "rank"]
        all_vertices = self.extractions[0].peeling.states[0].rows
        graph_sizes = all_vertices.groupBy(*keys).agg(count("*").alias("n_all"))
        sizes = (
            self.members()
            .groupBy(*topic_keys)
            .agg(count("*").alias("n"), edge_count_agg().alias("m"))
        )
        run_stats = _union_with_rank(
            [topic.effort() for topic in self.extractions], keys
        )
        run_stats = run_stats.groupBy(*topic_keys).agg(
            expr("int(sum(rounds)) AS rounds"), expr("sum(m) AS m_before")
        )
        n_extracted = F.sum("n").over(Window.partitionBy(*keys).orderBy("rank"))
        return (
            join_group_summary(sizes.join(run_stats, topic_keys), graph_sizes, keys)
            .withColumn("n_after", col("n_all") - n_extracted)
            .selectExpr(
                *topic_keys,
                "n",
                "m",
                "m / n AS density",
                "rounds",
                "m_before / (n_after + n) AS input_density",
                "n_after + n AS n_before",
                "n_after",
            )
        )


@dataclass(frozen=True)
class Remainder:
    """A residual ``graph``: the ``save_degrees`` of its ``vertices``, including isolated ones."""

    graph: Adjacency
    vertices: Saved

    @classmethod
    def of(cls, graph: Adjacency) -> "Remainder":
        """Create a residual graph that contains every vertex."""
        return cls(graph, save_degrees(graph.degrees()))

    def without(self, removed: Bounded) -> "Remainder":
        """Return the residual graph without the ``removed`` vertices, visiting only their edges."""
        remaining = self.vertices.rows.join(
            removed.lookup, [*self.graph.keys, "id"], "left_anti"
        )
        return Remainder(
            self.graph, save_degrees(self.graph.degrees_without(remaining, removed))
        )

    def minable(self) -> Saved:
        """Return the non-isolated vertices of the graphs large enough to yield a topic."""
        keys, vertices = self.graph.keys, self.vertices
        if keys:
            sizes = vertices.rows.groupBy(*keys).count()
            eligible_graphs = vertices.bounding(
                sizes.where(f"count >= {MIN_GRAPH_VERTICES}")
            )
            vertices = save_degrees(
                lookup_join(vertices.rows, eligible_graphs, keys, "left_semi")
            )
        elif vertices.count < MIN_GRAPH_VERTICES:
            vertices = save_degrees(vertices.rows.limit(0))
        return drop_isolated(vertices)


def dense_subgraphs(
    edges: DataFrame,
    settings: MiningSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> Topics:
    """Extract vertex-disjoint topics while at least one edge and three vertices remain."""
    graph = Adjacency.of(edges, keys)
    residual = Remainder.of(graph)
    extractions = [extract_topic(graph, settings, residual.minable())]
    while len(extractions) < settings.topics:
        residual = residual.without(extractions[-1].taken())
        vertices = residual.minable()
        if vertices.count == 0:
            break
        extractions.append(extract_topic(graph, settings, vertices))
    return Topics(graph, extractions)


def overlapping_subgraphs(
    edges: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``(rank, id, degree)`` for edge-disjoint topics, which may share vertices."""
    graph = Adjacency.of(edges)
    members = []
    while True:
        topic = extract_topic(graph, settings)
        members.append(topic.members())
        if len(members) == settings.topics:
            break
        removed = graph.edges.save_part(graph.among(topic.taken()))
        if removed.count == graph.edges.count:
            break
        remaining = graph.edges.save_part(
            graph.edges.rows.join(removed.lookup, ENDS, "left_anti")
        )
        graph.release()
        graph = Adjacency(remaining)
    return _union_with_rank(members, ())


def extract_topic(
    graph: Adjacency,
    settings: MiningSettings = DEFAULT_SETTINGS,
    vertices: Saved | None = None,
) -> Extraction:
    """Peel and then trim each graph, restricted to ``vertices`` from ``save_degrees`` if given."""
    peeling = peel(graph, peeling_threshold_factor(settings.epsilon), vertices)
    peeled = peeling.kept()
    trimming = None
    if settings.max_nodes is not None and peeled.count > settings.max_nodes:
        trimming = Trimming(peeled, graph, settings.max_nodes)
    return Extraction(peeling, peeled, trimming)


def _union_with_rank(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in dfs[0].columns if name not in keys]
    return union_all(
        df.selectExpr(*keys, f"{rank} AS rank", *value_cols)
        for rank, df in enumerate(dfs)
    )
