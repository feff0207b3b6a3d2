"""Sets of word shingles as sorted arrays, and bitmap signatures that bound their overlap."""

from collections.abc import Sequence
from math import ceil

import numpy as np

from tagweave.llm.batches import (
    GOLDEN_RATIO,
    Texts,
    enumerate_parts,
    hash_ranges,
    counts_to_offsets,
    splitmix64_finalize,
)

# Capping the bitmap width loosens the overlap bound but keeps it valid.
_MAX_BITMAP_WIDTH = 1 << 17


def build_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit keys.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words yields one
    shingle of all its words, or none if it has no words. Each key is a hash prefixed with a byte
    that decreases with shingle length, so long shingles, which tend to be rare, sort first.
    """
    words, word_counts = texts.lower_ascii().words()
    # Pad each text with empty words so that shingles never cross text boundaries.
    offsets = counts_to_offsets(word_counts + shingle_size - 1)
    text_idx, word_idx = enumerate_parts(word_counts)
    word_hashes, word_lengths = np.zeros((2, offsets[-1] + shingle_size), np.uint64)
    word_hashes[offsets[text_idx] + word_idx] = hash_ranges(
        words.data, words.offsets[:-1], words.lengths
    )
    word_lengths[offsets[text_idx] + word_idx] = words.lengths

    shingle_hashes, shingle_lengths = np.zeros((2, offsets[-1]), np.uint64)
    for step in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * GOLDEN_RATIO + word_hashes[step : step + offsets[-1]]
        )
        shingle_lengths += word_lengths[step : step + offsets[-1]]
    keys = (255 - np.minimum(shingle_lengths, 255)) << 56 | splitmix64_finalize(
        shingle_hashes
    ) >> 8
    ends = offsets[:-1] + np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return [
        _sorted_unique(keys[start:end])
        for start, end in zip(offsets.tolist(), ends.tolist())
    ]


def size_band(size: int) -> int:
    """Return the band for a set size. Band ``b`` has the inclusive upper bound ``2 ** b``."""
    return max(size - 1, 0).bit_length()


def build_bitmap(shingles: np.ndarray, bits_per_shingle: float) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. Its width is a power of two."""
    target_bits = ceil(bits_per_shingle * 2 ** size_band(len(shingles)))
    width = min(max(1 << size_band(target_bits), 64), _MAX_BITMAP_WIDTH)
    flip_counts = np.bincount(
        (shingles & np.uint64(width - 1)).astype(np.int64), minlength=width
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def stack_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """Stack bitmaps as rows of 64-bit words, XOR-folding them to the narrowest width.

    A folded bitmap is identical to one built at that width.
    """
    n_words = min(map(len, bitmaps)) // 8
    rows = (
        np.frombuffer(signature, np.uint64).reshape(-1, n_words)
        for signature in bitmaps
    )
    return np.array([np.bitwise_xor.reduce(row) for row in rows])


def overlap_upper_bounds(
    signature: np.ndarray, size: int, signatures: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the intersection size between one set and each candidate set.

    Each differing signature bit implies a shingle that belongs to only one of the two sets (Sandes,
    Teodoro and Melo, "Bitmap Filter", 2020).
    """
    hamming_distances = np.bitwise_count(signatures ^ signature).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum((size + sizes - hamming_distances) // 2, np.minimum(size, sizes))


def overlap(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Return the intersection size of two sorted sets. ``theirs`` must not be empty."""
    return np.count_nonzero(theirs.take(theirs.searchsorted(ours), mode="clip") == ours)


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first]
