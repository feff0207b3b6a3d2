"""Approximate densest subgraph using batch peeling.

Each step removes all vertices whose degree is at most ``2 * (1 + epsilon)`` times the density.
The densest intermediate state is within that factor of the optimum, and there are at most
``log(n) / log(1 + epsilon)`` steps (Bahmani, Kumar and Vassilvitskii, "Densest Subgraph in
Streaming and MapReduce", 2012).

Removed vertices send degree decrements to their neighbours, so the stored edges stay in place.
Multiple graphs, identified by ``keys``, are peeled together in the same Spark jobs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, expr, lead, lit

from tagweave.functions.density import (
    compute_density,
    edge_count_agg,
    peeling_threshold_factor,
)
from tagweave.operators.adjacency import Adjacency, ShrinkingEdges
from tagweave.operators.graph import ENDS
from tagweave.operators.joins import lookup_join
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Saved, checkpoint


@dataclass(frozen=True)
class PeelingResult:
    """The successive states of a peeling run, each a ``save_degrees`` checkpoint."""

    states: Sequence[Saved]
    keys: Sequence[str] = ()

    def history(self) -> DataFrame:
        """Return ``(*keys, step, id, degree)`` for the vertices of every state, from step 1."""
        return union_all(
            state.rows.selectExpr(*self.keys, f"{step} AS step", "id", "degree")
            for step, state in enumerate(self.states, start=1)
        )

    def sizes(self) -> DataFrame:
        """Return ``(*keys, step, n, m, n_isolated)`` for every state."""
        if self.keys:
            return (
                self.history()
                .groupBy(*self.keys, "step")
                .agg(
                    expr("count(1) AS n"),
                    edge_count_agg().alias("m"),
                    expr("count_if(degree = 0) AS n_isolated"),
                )
            )
        # For a single graph, reuse the metrics collected at each checkpoint.
        values_sql = ", ".join(
            f"({step}, {state.count}L, {state.measures['m']}L, {state.measures['n_isolated']}L)"
            for step, state in enumerate(self.states, start=1)
        )
        spark = self.states[0].rows.sparkSession
        return spark.sql(f"VALUES {values_sql} AS sizes(step, n, m, n_isolated)").where(
            "n > 0"
        )

    def trace(self) -> DataFrame:
        """Return ``sizes`` plus ``n_removed`` per step, omitting terminal single-vertex states."""
        next_n = lead("n").over(Window.partitionBy(*self.keys).orderBy("step"))
        n_removed = coalesce(col("n") - next_n, lit(0))
        return self.sizes().withColumn("n_removed", n_removed).where("n > 1")

    def best(self) -> DataFrame:
        """Return ``(*keys, step, n, m, is_last)`` for the best state of each graph.

        A later state replaces the current best when its density including isolated vertices is at
        least that of the best excluding them, so this needs a fold rather than a maximum. ``n``
        includes isolated vertices only for the last state.
        """
        # The number of states is logarithmic in the graph size, so their sizes fit in one row.
        steps = (
            self.sizes()
            .groupBy(*self.keys)
            .agg(
                expr(
                    "sort_array(collect_list(struct(step, n, m, n_isolated))) AS steps"
                )
            )
        )
        best_state_sql = """aggregate(
            steps,
            get(steps, 0),
            (best, next) -> if(next.m / next.n >= best.m / (best.n - best.n_isolated), next, best)
        )"""
        best_states = steps.where("size(steps) > 0").selectExpr(
            *self.keys, "size(steps) AS last", f"inline(array({best_state_sql}))"
        )
        return best_states.selectExpr(
            *self.keys,
            "step",
            "if(step = last, n, n - n_isolated) AS n",
            "m",
            "step = last AS is_last",
        )

    def kept(self) -> Saved:
        """Return the best state's saved degrees, dropping isolated vertices unless it is last."""
        if self.keys:
            best = self.states[0].bounding(self.best())
            vertices = lookup_join(self.history(), best, [*self.keys, "step"])
            vertices = vertices.where("degree > 0 OR is_last")
            return save_degrees(vertices.select(*self.keys, "id", "degree"))
        best = self.states[0]
        for state in self.states[1:]:
            n_connected = best.count - best.measures["n_isolated"]
            if state.measures["m"] / state.count >= best.measures["m"] / n_connected:
                best = state
        return best if best is self.states[-1] else drop_isolated(best)


def densest_subgraph(
    edges: DataFrame, epsilon: float = 0.1, weighted: bool = False
) -> DataFrame:
    """Return ``(id, degree)`` for the approximate densest subgraph.

    If ``weighted``, degree and density use each edge's positive integer ``weight``.
    """
    factor = peeling_threshold_factor(epsilon)
    graph = Adjacency.of(edges, weighted=weighted)
    best_state = peel(graph, factor).kept()
    graph.release()
    return best_state.rows


def epsilon_sweep(edges: DataFrame, epsilons: Sequence[float]) -> DataFrame:
    """Peel with all epsilons in one run; return ``(epsilon, rounds, best_round, n, m, density)``."""
    factors = create_map(
        *(lit(x) for e in epsilons for x in (float(e), peeling_threshold_factor(e)))
    )
    replicated_edges = edges.select(explode(factors).alias("epsilon", "factor"), *ENDS)
    result = peel(Adjacency.of(replicated_edges, ["epsilon", "factor"]), col("factor"))
    rounds = (
        result.sizes()
        .where("n > 1")
        .groupBy("epsilon")
        .agg(F.max("step").alias("rounds"))
    )
    return rounds.join(result.best(), "epsilon").selectExpr(
        "epsilon", "rounds", "step AS best_round", "n", "m", "m / n AS density"
    )


def peel(
    graph: Adjacency, factor: float | Column, initial_state: Saved | None = None
) -> PeelingResult:
    """Peel each graph to completion. ``factor`` may be an expression over any key columns."""
    return PeelingResult(list(peeling_states(graph, factor, initial_state)), graph.keys)


def peeling_states(
    graph: Adjacency, factor: float | Column, initial_state: Saved | None = None
) -> Iterator[Saved]:
    """Yield each state's saved degrees, starting from ``initial_state`` or the full graph.

    Each step keeps only vertices whose degree exceeds ``factor`` times the density. Iteration
    stops when a step would remove all vertices or none.
    """
    vertices = initial_state or save_degrees(graph.degrees())
    with ShrinkingEdges(graph) as edges:
        while True:
            yield vertices
            splits = _split(vertices, factor, graph.keys)
            if not splits:
                return
            edges.shrink_to(vertices, vertices.measures["m"])
            retained, removed = splits
            next_state = save_degrees(
                edges.graph.degrees_without(retained, vertices.bounding(removed))
            )
            if next_state.count in (0, vertices.count):
                return
            vertices = next_state


def save_degrees(vertex_degrees: DataFrame) -> Saved:
    """Checkpoint ``(*keys, id, degree)`` and collect the metrics used by peeling and trimming."""
    return checkpoint(
        vertex_degrees,
        m="coalesce(sum(degree), 0) DIV 2",
        n_isolated="count_if(degree = 0)",
        lowest_positive="min(nullif(degree, 0))",
        top="max(degree)",
    )


def drop_isolated(vertices: Saved) -> Saved:
    """Drop isolated vertices from a ``save_degrees`` checkpoint without triggering a Spark job."""
    count = vertices.count - vertices.measures["n_isolated"]
    measures = {**vertices.measures, "n_isolated": 0}
    return replace(
        vertices, rows=vertices.rows.where("degree > 0"), count=count, measures=measures
    )


def _split(
    vertices: Saved, factor: float | Column, keys: Sequence[str]
) -> list[DataFrame]:
    """Split vertices into ``[retained, removed]``; return ``[]`` if either is known to be empty."""
    measures = vertices.measures
    operators = (">", "<=")
    if measures["m"] == 0:
        return []
    if keys:
        threshold = lit(factor) * compute_density(F.count("*"), edge_count_agg())
        thresholds = vertices.rows.groupBy(*keys).agg(threshold.alias("threshold"))
        joined = lookup_join(vertices.rows, vertices.bounding(thresholds), keys)
        return [
            joined.where(f"degree {op} threshold").drop("threshold") for op in operators
        ]
    degree_cutoff = int(factor * (measures["m"] / vertices.count))
    min_degree = 0 if measures["n_isolated"] else measures["lowest_positive"]
    if not min_degree <= degree_cutoff < measures["top"]:
        return []
    return [vertices.rows.where(f"degree {op} {degree_cutoff}") for op in operators]
