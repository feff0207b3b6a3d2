"""Helpers for graph density, defined as edges per vertex."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def compute_density(n_vertices: Column | str, n_edges: Column | str) -> Column:
    """Return the number of edges per vertex, or null if the graph has no vertices."""
    return try_divide(n_edges, n_vertices)


def edge_count_agg() -> Column:
    """Return an aggregate that computes the edge count from the vertex ``degree`` column."""
    return expr("coalesce(sum(degree), 0) DIV 2")


def peeling_threshold_factor(epsilon: float) -> float:
    """Return the peeling factor. Each step removes vertices with ``degree <= factor * density``."""
    if not (math.isfinite(epsilon) and epsilon >= 0):
        raise ValueError(f"epsilon must be zero or a positive number, not {epsilon}")
    return 2.0 * (1.0 + epsilon)
