"""Minimizer sampling of suffixes, such that every long repeat contains a sampled position.

A *window* is any ``length`` consecutive bytes of one text. Its *anchor* is its minimizer: the
position, among the first ``reach``, where the next few bytes have the smallest hash. Identical
windows therefore have their anchor at the same offset and share the *core* of
``length - reach + 1`` bytes that starts there. Consecutive windows usually share an anchor, so the
sampling density is only about ``2 / reach``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tagweave.llm.batches import (
    GOLDEN_RATIO,
    SLICE_BYTES,
    Texts,
    sliding_uint64,
    enumerate_parts,
    hash_ranges,
    mask_low_bytes,
)

_MAX_REACH = 128
_NARROWING_FACTOR = 8
# Hash anchors in batches, because most positions are anchors in a text with a short period.
_ANCHOR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """Anchor positions, each with the start offsets of the first and last window that selected it."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, chosen: np.ndarray | slice) -> "Anchors":
        return Anchors(self.at[chosen], self.first[chosen], self.last[chosen])

    def shifted(self, offset: np.ndarray | int) -> "Anchors":
        """Return a copy with ``offset`` added to all positions."""
        return Anchors(self.at + offset, self.first + offset, self.last + offset)

    def packed(self) -> np.ndarray:
        """Bit-pack each anchor into a single integer."""
        return self.at << 16 | (self.at - self.first) << 8 | (self.at - self.last)

    @classmethod
    def unpack(cls, packed: np.ndarray) -> "Anchors":
        """Decode anchors encoded by ``packed``."""
        positions = packed >> 16
        return cls(
            positions, positions - (packed >> 8 & 255), positions - (packed & 255)
        )


@dataclass(frozen=True)
class Sampling:
    """Anchor sampling scheme for windows of ``length`` bytes. ``reach`` must be a power of two."""

    length: int
    reach: int

    @classmethod
    def sparsest(cls, length: int) -> "Sampling":
        """Return the sparsest sampling whose cores cover at least a third of a window."""
        return cls(
            length, min(1 << max(2 * length // 3, 1).bit_length() - 1, _MAX_REACH)
        )

    @property
    def core(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows contain."""
        return self.length - self.reach + 1

    def denser(self) -> "Sampling":
        """Return a denser sampling with longer cores. At a reach of 1, a core is a whole window."""
        return Sampling(self.length, max(self.reach // _NARROWING_FACTOR, 1))

    def anchors(self, texts: Texts) -> Iterator[Anchors]:
        """Yield the anchors of every window in order, as positions in ``texts.data``."""
        for base in range(0, len(texts.data) - self.length + 1, SLICE_BYTES):
            minimizers = self._choices(
                texts.data[base : base + SLICE_BYTES + self.length - 1]
            )
            # Also break runs of windows wherever windows start or stop crossing a text boundary.
            boundaries = (
                np.concatenate([texts.offsets, texts.offsets - self.length + 1]) - base
            )
            is_run_start = (
                np.diff(minimizers, prepend=np.uint32(SLICE_BYTES + self.length)) != 0
            )
            is_run_start[
                boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]
            ] = True
            first = np.flatnonzero(is_run_start)
            last = np.append(first[1:], len(minimizers)) - 1
            runs = Anchors(minimizers[first].astype(np.int64), first, last).shifted(
                base
            )
            text_ends = texts.offsets[texts.offsets.searchsorted(runs.first, "right")]
            yield from _iter_anchor_batches(runs[runs.last + self.length <= text_ends])

    def split(self, coarse_anchors: Anchors) -> Iterator[Anchors]:
        """Resample the windows of a sparser sampling's anchors, yielding the new anchors in order.

        New anchors precede the old ones by multiples of ``reach``, so identical windows still match.
        """
        for batch in _iter_anchor_batches(coarse_anchors):
            max_steps = (batch.at - batch.first) // self.reach
            parents, steps = enumerate_parts(
                max_steps - (batch.at - batch.last) // self.reach + 1
            )
            positions = batch.at[parents] - (max_steps[parents] - steps) * self.reach
            first = np.maximum(batch.first[parents], positions - self.reach + 1)
            yield from _iter_anchor_batches(
                Anchors(positions, first, np.minimum(batch.last[parents], positions))
            )

    def core_hashes(self, data: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Return a 64-bit hash of each anchor's core."""
        hashes = [np.zeros(0, np.uint64)]
        for batch in _iter_anchor_batches(anchors):
            start = batch.at.min()
            end = batch.at.max() + self.core
            lengths = np.full(len(batch), self.core)
            hashes.append(hash_ranges(data[start:end], batch.at - start, lengths))
        return np.concatenate(hashes).view(np.int64)

    def _choices(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, breaking hash ties by the earliest position."""
        count = len(data) - self.core + 1
        ranks = mask_low_bytes(sliding_uint64(data)[:count], self.core) * GOLDEN_RATIO
        ranks = ranks >> 32 << 32 | np.arange(count, dtype=np.uint64)
        for level in range(self.reach.bit_length() - 1):
            ranks = np.minimum(ranks[: -(1 << level)], ranks[1 << level :])
        return ranks.astype(np.uint32)


def _iter_anchor_batches(anchors: Anchors) -> Iterator[Anchors]:
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        yield anchors[start : start + _ANCHOR_BATCH_SIZE]
