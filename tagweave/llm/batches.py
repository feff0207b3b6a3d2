"""Vectorized text processing on Arrow batches using a contiguous NumPy byte buffer."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Approximate number of text bytes processed at a time, to keep temporary arrays small.
SLICE_BYTES = 1 << 20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from the UTF-8 bytes of a string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lower_ascii(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def words(self) -> tuple["Texts", np.ndarray]:
        """Split on ASCII whitespace and return all words and the word count per text."""
        is_word_byte = (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        is_start = np.append(is_word_byte, False)
        is_start[1:] &= ~is_word_byte
        text_starts = self.offsets[:-1][self.lengths > 0]
        is_start[text_starts] = is_word_byte[text_starts]
        data = self.data[is_word_byte]
        offsets = np.append(np.flatnonzero(is_start[:-1][is_word_byte]), len(data))
        return Texts(data, offsets), np.diff(
            np.flatnonzero(is_start).searchsorted(self.offsets)
        )

    def plain_words(self) -> "Texts":
        """Normalise each text to its ASCII-lowercased ``words``, each followed by one space."""
        words, counts = self.lower_ascii().words()
        first_word_indices = counts_to_offsets(counts)
        data = np.insert(words.data, words.offsets[1:], ord(" "))
        return Texts(data, words.offsets[first_word_indices] + first_word_indices)

    def windows(self, width: int, at_once: int) -> Iterator["Windows"]:
        """Split each text into windows of ``width`` bytes, yielded in batches of ``at_once``.

        A partial last window is shifted back to full width, overlapping the previous one. A text
        shorter than ``width``, including an empty one, produces a single zero-padded window.
        """
        lengths = self.lengths
        text_idx, window_idx = enumerate_parts(np.maximum(-(-lengths // width), 1))
        n_new_bytes = np.minimum(lengths[text_idx] - window_idx * width, width)
        valid_lengths = np.minimum(lengths[text_idx], width)
        starts = (
            self.offsets[text_idx] + window_idx * width + n_new_bytes - valid_lengths
        )
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        window_view = np.lib.stride_tricks.sliding_window_view(padded, width)
        for batch_start in range(0, len(text_idx), at_once):
            batch = slice(batch_start, batch_start + at_once)
            data = window_view[starts[batch]] * (
                np.arange(width) < valid_lengths[batch, None]
            )
            yield Windows(
                data, text_idx[batch], valid_lengths[batch], n_new_bytes[batch]
            )


@dataclass(frozen=True)
class Windows:
    """A batch of byte windows, one per row of ``data``.

    For each window, ``owners`` holds the index of its source text, ``lengths`` its unpadded length
    and ``fresh`` the number of bytes that do not overlap the previous window.
    """

    data: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray
    fresh: np.ndarray


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches on row boundaries into slices with about ``size`` bytes of ``text`` each."""
    for batch in batches:
        byte_offsets = Texts.of(batch["text"]).offsets[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // size, prepend=-1)
        ).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], batch.num_rows]):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, Texts.of(batch_slice["text"])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_parts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its index in the segment."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - counts_to_offsets(counts)[segment_idx],
    )


def sum_segments(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``. Empty segments sum to 0."""
    sums = np.zeros(len(counts), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values`` with lengths ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_low_bytes(values: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Keep only the ``n_bytes`` least significant bytes (at most eight) of each value."""
    return values & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range given by ``starts`` and ``lengths``."""
    n_blocks = (lengths + 7) // 8
    range_idx, block_idx = enumerate_parts(n_blocks)
    remaining = lengths[range_idx] - 8 * block_idx
    blocks = mask_low_bytes(
        sliding_uint64(data)[starts[range_idx] + 8 * block_idx], remaining
    )
    return sum_segments(
        splitmix64_finalize(
            splitmix64_finalize(blocks) + remaining.view(np.uint64) * GOLDEN_RATIO
        ),
        n_blocks,
    )
