"""Queries that mine dense subgraphs from an input graph."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.functions.density import peeling_threshold_factor
from tagweave.jobs.topic_tables import mine_with_checkpoints
from tagweave.operators.adjacency import Adjacency
from tagweave.operators.graph import ENDS
from tagweave.operators.mining import peeling, refinement, topics
from tagweave.plans import inputs
from tagweave.sources.scratch import new_folder

SWEEP_EPSILONS = (0.0, 0.05, 0.1, 0.5, 1.0)


def densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the densest subgraph by batch peeling, without a size cap."""
    return peeling.densest_subgraph(inputs.stored_edges(spark, data_dir))


def best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round selected by batch peeling, with its subgraph size and density."""
    graph = Adjacency.of(inputs.stored_edges(spark, data_dir))
    best = peeling.peel(
        graph, peeling_threshold_factor(topics.DEFAULT_SETTINGS.epsilon)
    ).best()
    return best.selectExpr("step AS round", "n", "m", "m / n AS density")


def epsilon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five epsilon values by peeling step count and resulting density."""
    return peeling.epsilon_sweep(inputs.stored_edges(spark, data_dir), SWEEP_EPSILONS)


def densest_min_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a dense subgraph by peeling only the minimum-degree vertices at each step."""
    return refinement.densest_by_min_degree(inputs.stored_edges(spark, data_dir))


def near_optimal_densest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a subgraph whose density is guaranteed to be within 10% of the optimum."""
    return refinement.near_optimal_densest(inputs.stored_edges(spark, data_dir))


def dense_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges within each of up to four disjoint topics."""
    edges = inputs.stored_edges(spark, data_dir)
    return (
        topics.dense_subgraphs(edges)
        .edges()
        .join(edges, ENDS)
        .select("rank", *ENDS, "weight")
    )


def mine_stored_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of up to four topics, mining rank 0 and resuming from its checkpoint."""
    edges = inputs.stored_edges(spark, data_dir)
    path = new_folder(spark, "ranks")
    mine_with_checkpoints(edges, path, topics.MiningSettings(topics=1))
    return mine_with_checkpoints(edges, path)


def removal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex removal order for the first topic, to explain or animate its extraction."""
    return topics.extract_topic(
        Adjacency.of(inputs.stored_edges(spark, data_dir))
    ).exits()


def mining_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every peeling and trimming step of topic extraction to show how it converged."""
    return topics.dense_subgraphs(inputs.stored_edges(spark, data_dir)).trace()


def subgraph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each topic's size, density, step count and effect on the remaining graph."""
    return topics.dense_subgraphs(inputs.stored_edges(spark, data_dir)).summary()
