"""Vertex embeddings that place adjacent vertices close together.

Vectors are initialised randomly and repeatedly averaged with those of their neighbours. This is a
random projection of each vertex's multi-hop neighbourhood (Chen et al., "Fast and Accurate Network
Embeddings via Very Sparse Random Projection", 2019). Hubs are down-weighted so that they do not
dominate every embedding.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tagweave.operators.blocks import EdgeBlocks

# Quantisation levels for initial values, which are shuffled as whole numbers to compress well.
_LEVELS = 1_000_000


def embed_vertices(edges: DataFrame, n_dims: int = 32, passes: int = 4) -> DataFrame:
    """Return ``(id, degree, embedding)``, with unit-length embeddings of dimension ``n_dims``."""
    graph = embed_in_blocks(edges.withColumn("weight", lit(1)), n_dims, passes)
    return graph.finish().rows.selectExpr(
        "id", "degree", f"slice(vector, 1, {n_dims}) AS embedding"
    )


def embed_in_blocks(edges: DataFrame, n_dims: int, passes: int) -> EdgeBlocks:
    """Return a graph with vertex state ``[*embedding, degree]``. Weights pass through unused."""

    def scale_by_degree(state):
        return state[:n_dims] * (1 / np.sqrt(state[n_dims]))

    def normalise(state, embedding):
        return np.vstack(
            [embedding / np.sqrt((embedding * embedding).sum(0)), state[n_dims]]
        )

    init_sql = f"transform(sequence(0, {n_dims - 1}), i -> double(pmod(xxhash64(id, i), {_LEVELS})))"
    graph = EdgeBlocks(edges, n_dims, expr(f"array_append({init_sql}, double(degree))"))
    graph.transform(
        lambda state: normalise(state, (state[:n_dims] + 0.5) / _LEVELS - 0.5)
    )
    for _ in range(passes):
        graph.step(
            lambda src, dst, _: (scale_by_degree(dst), scale_by_degree(src)),
            lambda state, sums: normalise(state, sums + scale_by_degree(state)),
        )
    return graph
