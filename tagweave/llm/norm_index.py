"""Exact inner-product search within a block of vectors, using threshold joins on a pruned index.

Based on L2AP (Anastasiu and Karypis, 2014). If every query requires a score of at least ``reach``
times its own norm, a vector suffix with a norm below ``reach`` cannot meet that threshold alone, so
the inverted index omits it. Partial scores are accumulated over the indexed prefix, and a pair is
pruned if its partial score plus the product of the two suffix norms is below the threshold. Only
the remaining candidates are scored in full, using integer arithmetic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Number of possible lengths for a vector's indexed prefix.
_NUM_CUTS = 16
_PAIR_BATCH_SIZE = 1 << 21
_VERIFY_BATCH_COMPONENTS = 1 << 20
# Successive ``reach`` values, as fractions of the largest vector norm. The last disables pruning.
_THRESHOLD_RATIOS = (*(0.75**step for step in range(1, 9)), 0.0, -2.0)

EligibilityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Inclusive score ranges. ``owners`` holds the query index for each range."""

    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class _Segment:
    """An index segment for the vectors whose first ``cut`` dimensions are indexed.

    ``postings`` holds one posting list per indexed dimension, followed by a row of suffix norms.
    """

    cut: int
    rows: np.ndarray
    postings: np.ndarray


class NormIndex:
    """An index of integer vectors, valid for thresholds of at least ``reach`` times query norm."""

    def __init__(self, vectors: np.ndarray, reach: float):
        self._vectors = vectors
        self._longest = l2_norms(vectors).max()
        prefix_lengths = np.unique(
            np.linspace(0, vectors.shape[1], _NUM_CUTS + 1).astype(int)
        )
        self._segments = []
        unassigned = np.arange(len(vectors))
        for prefix_len in prefix_lengths.tolist():
            suffix_norms = l2_norms(vectors[unassigned, prefix_len:])
            in_segment = (suffix_norms < reach * (1 - 1e-9)) | (
                prefix_len == prefix_lengths[-1]
            )
            # An empty prefix means the vector's norm is below ``reach``, so it is not indexed.
            if prefix_len and in_segment.any():
                postings = np.vstack(
                    [
                        vectors[unassigned[in_segment], :prefix_len].T,
                        suffix_norms[in_segment],
                    ]
                )
                self._segments.append(
                    _Segment(
                        prefix_len, unassigned[in_segment], postings.astype(np.float32)
                    )
                )
            unassigned = unassigned[~in_segment]

    @property
    def n_postings(self) -> int:
        """Total number of indexed vector components."""
        return sum(segment.cut * len(segment.rows) for segment in self._segments)

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of pairs whose score upper bound meets the threshold."""
        tolerance = (queries.shape[1] + 8) * np.finfo(np.float32).eps
        cutoffs = (thresholds - tolerance * self._longest * l2_norms(queries)).astype(
            np.float32
        )
        pairs = [np.zeros((2, 0), np.int64)]
        for segment in self._segments:
            probes = np.column_stack(
                [queries[:, : segment.cut], l2_norms(queries[:, segment.cut :])]
            )
            upper_bounds = probes.astype(np.float32) @ segment.postings
            query_idx, offsets = divmod(
                np.flatnonzero(upper_bounds >= cutoffs[:, None]), len(segment.rows)
            )
            pairs.append(np.stack([query_idx, segment.rows[offsets]]))
        return tuple(np.concatenate(pairs, axis=1))

    def scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for the given (query, row) pairs."""
        scores = np.empty(len(row_idx), np.int64)
        batch_size = max(_VERIFY_BATCH_COMPONENTS // queries.shape[1], 1)
        for batch_start in range(0, len(row_idx), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[row_idx[batch]]
            )
        return scores


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row of an integer matrix."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def search_score_windows(
    vectors: np.ndarray,
    queries: np.ndarray,
    windows: Windows,
    size: int,
    is_eligible: EligibilityPredicate,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (window index, row indices, scores) for each window's top ``size`` eligible vectors.

    Ties are broken by row index. The threshold is lowered in steps. A query becomes active once its
    threshold is at or below the upper bound of all its windows, and stays active until each window
    has ``size`` matches or has been searched down to its lower bound.
    """
    # Sort dimensions by descending sum of squares to maximize suffix pruning.
    dim_order = np.argsort(
        -np.square(vectors, dtype=np.float32).sum(axis=0), kind="stable"
    )
    vectors = vectors.take(dim_order, axis=1)
    queries = queries.take(dim_order, axis=1)
    # A zero query ties on all vectors, even unindexed ones. Clamp its norm to defer it to reach 0.
    query_norms = np.maximum(l2_norms(queries), 1)
    is_pending = np.ones(len(windows.owners), bool)
    batch_size = max(_PAIR_BATCH_SIZE // len(vectors), 1)
    for reach in np.multiply(_THRESHOLD_RATIOS, max(l2_norms(vectors).max(), 1)):
        pending_queries = windows.owners[is_pending]
        min_scores = _min_by_group(
            windows.lows[is_pending], pending_queries, len(queries)
        )
        thresholds = np.maximum(reach * query_norms, min_scores - 1)
        is_active = thresholds <= _min_by_group(
            windows.highs[is_pending], pending_queries, len(queries)
        )
        active_queries = np.unique(pending_queries[is_active[pending_queries]])
        index = NormIndex(vectors, reach) if len(active_queries) else None
        for batch_start in range(0, len(active_queries), batch_size):
            batch = active_queries[batch_start : batch_start + batch_size]
            query_idx, row_idx = index.candidates(queries[batch], thresholds[batch])
            eligible_mask = is_eligible(batch[query_idx], row_idx)
            query_idx = batch[query_idx[eligible_mask]]
            row_idx = row_idx[eligible_mask]
            scores = index.scores(queries, query_idx, row_idx)
            matches = np.flatnonzero(scores >= thresholds[query_idx])
            matches = matches[
                np.lexsort((row_idx[matches], -scores[matches], query_idx[matches]))
            ]
            query_idx = query_idx[matches]
            row_idx = row_idx[matches]
            scores = scores[matches]
            for window in np.flatnonzero(
                is_pending & np.isin(windows.owners, batch)
            ).tolist():
                query = windows.owners[window]
                low = windows.lows[window]
                start, end = query_idx.searchsorted([query, query + 1])
                query_scores = scores[start:end]
                top_idx = (
                    start
                    + np.flatnonzero(
                        (query_scores >= low) & (query_scores <= windows.highs[window])
                    )[:size]
                )
                if len(top_idx) == size or thresholds[query] <= low or reach < 0:
                    is_pending[window] = False
                    yield window, row_idx[top_idx], scores[top_idx]


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    minima = np.full(n_groups, np.inf)
    np.minimum.at(minima, group_ids, values)
    return minima
