"""PageRank on an undirected, weighted graph.

The iteration matrix of such a graph has only real eigenvalues, so Chebyshev acceleration applies.
Combining each result with the one from two iterations earlier scales the error by 0.56 per
iteration instead of 0.85.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tagweave.operators.blocks import EdgeBlocks

# Vertex state indices: weighted degree, current score, previous score and unaccelerated score.
_DEGREE, _SCORE, _PREVIOUS, _PLAIN = range(4)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute PageRank as ``(id, score)``, with scores that sum to 1.

    The convergence criterion guarantees a relative error of at most ``tolerance`` per score. It
    bounds each vertex's residual by a constant term plus a term proportional to its degree. The
    first shifts each score by a known fraction of itself, and the second by a known multiple of
    the vertex's degree.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"need 0 <= damping < 1 and tolerance > 0, not {damping} and {tolerance}"
        )

    def compute_contributions(src, dst, weight):
        return [[sender[_SCORE] / sender[_DEGREE] * weight] for sender in (dst, src)]

    def update_state(acceleration, state, contributions):
        raw_score = 1 - damping + damping * contributions[0]
        score = state[_PREVIOUS] + acceleration * (raw_score - state[_PREVIOUS])
        return np.stack([state[_DEGREE], score, state[_SCORE], raw_score])

    def measure_convergence(score_ratio, state):
        residuals = abs(state[_PLAIN] - state[_PREVIOUS]) / (
            1 + state[_DEGREE] * score_ratio
        )
        return (state[_SCORE] / state[_DEGREE]).min(), residuals.max()

    # Scores are scaled by the vertex count so that they start at 1, and normalised at the end.
    graph = EdgeBlocks(edges, 4, expr("array(weight, 1D, 1D, 1D)"))
    metrics = graph.measure(partial(measure_convergence, 0))
    for acceleration in _chebyshev_weights(damping):
        min_ratio = max(min((score_ratio for score_ratio, _ in metrics), default=0), 0)
        metrics = graph.step(
            compute_contributions,
            partial(update_state, acceleration),
            partial(measure_convergence, min_ratio),
        )
        if all(
            max_residual <= (1 - damping) * tolerance / (2 + tolerance)
            for _, max_residual in metrics
        ):
            break
    scores = graph.finish()
    return scores.rows.selectExpr(
        "id", f"try_divide(vector[{_PLAIN}], {scores.count}) AS score"
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
