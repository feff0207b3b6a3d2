"""Overlapping topics as mixtures of tags, using probabilistic latent semantic analysis (PLSA).

Each user is a document and their tags are the words. Each expectation-maximisation (EM) iteration
distributes every tag use across the topics, then sums the responsibilities by tag and by user. Both
aggregates are partitioned into blocks, so neither the vocabulary nor a high-volume user has to fit
in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, when

from tagweave.functions.vectors import sum_elements
from tagweave.operators.blocks import EdgeBlocks
from tagweave.operators.learning.embeddings import embed_in_blocks
from tagweave.operators.usage import describe_vertices, usage_edges

# Additive smoothing, so that no tag or user has zero probability for a topic.
_SMOOTHING = 0.001
# Bytes per sum (eleven digits of precision), kept small as sums are shuffled dozens of times.
_SUM_BYTES = 6


def soft_topic_model(
    posts: DataFrame, n_topics: int = 8, tolerance: float = 0.002
) -> DataFrame:
    """Fit the model and return ``(kind, name, topic, weight)`` per topic for every tag and user.

    For kind ``tag``, each topic's weights sum to 1 and give its tag distribution. For kind
    ``user``, each user's weights sum to 1 and give their topic distribution. Per-user tag counts
    are log-scaled so that bots do not produce topics of their own.
    Training stops when an iteration improves mean log-likelihood per use by less than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    usage = usage_edges(posts).withColumn("weight", expr("1 + ln(weight)"))
    # Neighbours have similar embeddings, so this converges much faster than random initialisation.
    graph = embed_in_blocks(usage, n_topics, passes=5)
    graph.transform(lambda state: np.exp(state[:n_topics]))
    totals = _compute_topic_totals(graph.measure(lambda mass: mass.sum(1)), n_topics)
    # Ignore the first log-likelihood: it scores the initial values, whose scale is arbitrary.
    log_likelihoods = []
    while (
        len(log_likelihoods) < 3
        or log_likelihoods[-1] - log_likelihoods[-2] >= tolerance
    ):
        totals = _run_em_step(graph, totals)
        log_likelihoods.append(graph.tally / totals.sum())
    vertex_masses = graph.finish().select("id", "vector AS mass")

    user_total = sum_elements(n_topics, lambda k: f"mass[{k}]")
    topic_total = lit(totals.tolist())[col("topic")]
    total = when(col("kind") == "tag", topic_total).otherwise(user_total)
    return (
        describe_vertices(vertex_masses.rows)
        .select("*", posexplode("mass").alias("topic", "topic_mass"))
        .select("kind", "name", "topic", (col("topic_mass") / total).alias("weight"))
    )


def _compute_topic_totals(block_totals: list[np.ndarray], n_topics: int) -> np.ndarray:
    """Sum each topic's mass over blocks, halved as every use counts for both a tag and a user."""
    return sum(block_totals) / 2 if block_totals else np.ones(n_topics)


def _run_em_step(graph: EdgeBlocks, totals: np.ndarray) -> np.ndarray:
    """Run one EM iteration and return the updated topic totals."""

    def e_step(tag, user, weight):
        joint = (tag + _SMOOTHING) * (user + _SMOOTHING) / totals[:, None]
        likelihood = joint.sum(0)
        mass = joint * (weight / likelihood)
        # The tally is the log-likelihood under the previous parameters, up to a constant.
        return mass, mass, (weight * np.log(likelihood)).sum()

    block_totals = graph.step(
        e_step, lambda _, sums: sums, lambda mass: mass.sum(1), _SUM_BYTES
    )
    return _compute_topic_totals(block_totals, len(totals))
