"""Circulant MinHash, which computes a whole signature from two permutations.

The first permutation maps set elements to positions on a ring. The second ranks those positions
and is circularly shifted by one for each coordinate, whose value is the set's minimum rank
(Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022). An element's
ranks for all coordinates are therefore contiguous, and no per-coordinate hashing is needed.
"""

from math import ceil, log

import numpy as np

from tagweave.llm.batches import GOLDEN_RATIO, splitmix64_finalize

PERMUTATION_SIZE = 1 << 20

_ELEMENT_BATCH_SIZE = 2048


class CirculantHasher:
    """Computes MinHash signatures of length ``bands * rows`` for sets of 64-bit hashes."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._shape = (bands, rows)
        length = bands * rows
        self.scatter, self.ranks = (
            rng.permutation(PERMUTATION_SIZE).astype(np.int32) for _ in range(2)
        )
        wrapped_ranks = np.concatenate([self.ranks[-length:], self.ranks[:-1]])
        self._ranks_before = np.lib.stride_tricks.sliding_window_view(
            wrapped_ranks, length
        )
        self._salts = np.arange(length, dtype=np.uint64) * GOLDEN_RATIO

    def signature(self, elements: np.ndarray) -> np.ndarray:
        """Compute the signature: coordinate ``k`` (1-based) is the minimum rank at shift ``k``."""
        positions = self.scatter.take(elements.view(np.int64) & (PERMUTATION_SIZE - 1))
        min_ranks = np.full(len(self._salts), PERMUTATION_SIZE, np.int32)
        for start in range(0, len(positions), _ELEMENT_BATCH_SIZE):
            ranks = self._ranks_before[positions[start : start + _ELEMENT_BATCH_SIZE]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks[::-1]

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a 64-bit LSH bucket key per (set, band), hashing the band and its coordinates."""
        signatures = np.array(
            [self.signature(elements) for elements in sets], np.uint64
        )
        keys = (
            splitmix64_finalize(signatures + self._salts)
            .reshape(len(sets), *self._shape)
            .sum(axis=2)
        )
        return keys.view(np.int64)


def required_band_count(threshold: float, rows: int, false_negative_rate: float) -> int:
    """Return the number of bands needed for ``false_negative_rate`` at similarity ``threshold``."""
    return (
        1
        if threshold == 1
        else ceil(log(false_negative_rate) / log(1 - threshold**rows))
    )
