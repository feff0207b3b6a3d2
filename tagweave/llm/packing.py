"""Tokenize documents and pack their token ids into fixed-length sequences.

A document longer than the sequence length is split into full sequences and a remainder. These
segments are bin-packed with best-fit decreasing, using a segment tree to find the tightest fit
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). No tokens are dropped, and a
document that fits in one sequence is never split.

Documents are hash-partitioned into shards of a few megabytes, and each shard is packed
independently. This wastes about one sequence per shard and also mixes the sources.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tagweave.llm.batches import (
    Texts,
    enumerate_parts,
    build_list_array,
    counts_to_offsets,
    sum_segments,
)
from tagweave.llm.rows import (
    ROW_KEY,
    expand_copies,
    select_with_row_key,
    split_unique_and_duplicates,
)
from tagweave.llm.vocabulary import ByteVocabulary
from tagweave.sources.scratch import store

SEQUENCE_SCHEMA = (
    "shard long, sequence long, n_tokens long, n_padding long, input_ids binary, "
    "position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_copies array<long>, "
    "doc_offsets array<long>"
)

# Maximum characters per tokenizer call, since encoding a long unbroken run takes quadratic time.
_STRETCH = 50_000
# Matches the last word end followed by whitespace. No token spans such a boundary.
_LAST_WORD_END = regex.compile(r"(?r)\S(?=[ \n])")


@dataclass(frozen=True)
class PackedMatrices:
    """Packed sequences as training-ready arrays.

    ``cu_seqlens`` holds all segment boundaries in the flattened matrices. A row's trailing padding
    counts as a segment and starts at offset ``n_tokens`` within the row.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray
    n_tokens: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    length: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, one ``SEQUENCE_SCHEMA`` row each.

    ``input_ids`` and ``position_ids`` hold ``length`` little-endian unsigned integers, 16-bit if
    the values fit and 32-bit otherwise. Positions reset to 0 in each segment, and ``cu_seqlens``
    holds 0 followed by each segment's end offset. Segment ``i`` contains the tokens of
    ``doc_ids[i]`` starting at ``doc_offsets[i]``. Duplicate rows are all packed and are numbered
    by ``doc_copies``.

    Every document ends with the vocabulary's ``end_id``, which is also the padding token, so null
    or empty text encodes to that single token. Equal-sized segments are placed in order of copy
    number, then row hash. Among bins with equal free space, the most recently updated is used.

    Token ids match those from tokenizing the whole text, with one exception: a run of more than
    50,000 letters, digits, symbols or whitespace characters that the tokenizer's pattern does not
    split is encoded in chunks of that length. The ids may then differ at chunk boundaries, but
    still decode to the same bytes.
    """
    if length < 1:
        raise ValueError("length must be positive")
    # Add a fixed per-row overhead, since even empty text takes up a token and a row.
    estimated_bytes = (coalesce(octet_length("text"), lit(0)) + 32).alias("weight")
    keys = store(
        select_with_row_key(docs, estimated_bytes), weight="coalesce(sum(weight), 0)"
    )
    n_shards = keys.measures["weight"] // shard_bytes + 1
    unique_df, duplicates_df = split_unique_and_duplicates(docs, keys.rows)
    keys.release()
    expanded_df = (
        unique_df.drop("copies")
        .withColumn("copy", lit(0))
        .unionByName(expand_copies(duplicates_df))
    )
    encoder = docs.sparkSession.sparkContext.broadcast(vocabulary.encoder())
    end_id = vocabulary.end_id
    pattern = vocabulary.pattern

    def tokenize_and_pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in ("copy", *ROW_KEY)])
        texts = shard["text"].fill_null("").to_pylist()
        tokens = [_tokenize(text, encoder.value, pattern, end_id) for text in texts]
        return _pack_shard(shard, tokens, length, end_id)

    shard_id = pmod(xxhash64(*ROW_KEY, "copy"), lit(n_shards))
    sharded_df = expanded_df.withColumns(
        {"shard": shard_id, "doc_id": col("doc_id").cast("long")}
    )
    return sharded_df.groupBy("shard").applyInArrow(tokenize_and_pack, SEQUENCE_SCHEMA)


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new Parquet directory and return a DataFrame that reads them back.

    A binary column's values over any range of rows form a matrix; see ``packed_matrices``.
    """
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    sequences.write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def packed_matrices(sequences: pa.Table | pa.RecordBatch) -> PackedMatrices:
    """Decode one or more stored sequences, such as a training batch, into matrices."""
    n_tokens = sequences["n_tokens"].to_numpy()
    shape = len(n_tokens), int(n_tokens[0]) + sequences["n_padding"][0].as_py()

    def decode_matrix(column: str) -> np.ndarray:
        data = Texts.of(sequences[column]).data
        return data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)

    row_bounds = sequences["cu_seqlens"].to_pylist()
    flat_bounds = [
        row * shape[1] + end
        for row, ends in enumerate(row_bounds)
        for end in (*ends, shape[1])
    ]
    return PackedMatrices(
        decode_matrix("input_ids"),
        decode_matrix("position_ids"),
        np.unique(flat_bounds),
        n_tokens,
    )


def best_fit_pack(sizes: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the fullest bin it fits in and return the bin ids."""
    tree = _FreeSpaceTree(capacity)
    n_bins = 0
    assignments = []
    for size in sizes:
        if free_space := tree.smallest_from(size):
            bin_id = tree.take(free_space)
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        if free_space > size:
            tree.put(free_space - size, bin_id)
        assignments.append(bin_id)
    return assignments


class _FreeSpaceTree:
    """A segment tree of open bins keyed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._widest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def smallest_from(self, size: int) -> int:
        """Return the smallest free space that is at least ``size``, or 0 if no bin has enough."""
        if self._widest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._widest[2 * node] < size)
        return node - self._leaves

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._widest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._widest[node] = max(self._widest[2 * node], self._widest[2 * node + 1])


def _pack_shard(
    shard: pa.Table, tokens: list[np.ndarray], length: int, end_id: int
) -> pa.Table:
    doc_lengths = np.array([len(ids) for ids in tokens])
    doc_idx, segment_idx = enumerate_parts(-(-doc_lengths // length))
    offsets = segment_idx * length
    sizes = np.minimum(doc_lengths[doc_idx] - offsets, length)
    size_order = np.argsort(-sizes, kind="stable")
    bin_ids = np.array(best_fit_pack(sizes[size_order].tolist(), length))
    bin_order = size_order[np.argsort(bin_ids, kind="stable")]
    doc_idx = doc_idx[bin_order]
    offsets = offsets[bin_order]
    sizes = sizes[bin_order]
    bin_ids = np.sort(bin_ids)

    segment_counts = np.bincount(bin_ids)
    n_tokens = sum_segments(sizes, segment_counts)
    ends = np.cumsum(sizes) - counts_to_offsets(n_tokens)[bin_ids]
    input_ids = np.full((len(segment_counts), length), end_id, _unsigned_dtype(end_id))
    position_ids = np.zeros(input_ids.shape, _unsigned_dtype(length - 1))
    for row, end, doc, offset, size in zip(bin_ids, ends, doc_idx, offsets, sizes):
        input_ids[row, end - size : end] = tokens[doc][offset : offset + size]
        position_ids[row, end - size : end] = np.arange(size)

    cu_seqlens = np.insert(ends, counts_to_offsets(segment_counts)[:-1], 0).astype(
        np.int32
    )
    return pa.table(
        {
            "shard": np.full(len(segment_counts), shard["shard"][0].as_py()),
            "sequence": np.arange(len(segment_counts)),
            "n_tokens": n_tokens,
            "n_padding": length - n_tokens,
            "input_ids": _to_binary_array(input_ids),
            "position_ids": _to_binary_array(position_ids),
            "cu_seqlens": build_list_array(cu_seqlens, segment_counts + 1),
            "doc_ids": build_list_array(
                shard["doc_id"].take(doc_idx).combine_chunks(), segment_counts
            ),
            "doc_copies": build_list_array(
                shard["copy"].take(doc_idx).combine_chunks(), segment_counts
            ),
            "doc_offsets": build_list_array(offsets, segment_counts),
        }
    )


def _tokenize(
    text: str, encoder: tiktoken.Encoding, pattern: str, end_id: int
) -> np.ndarray:
    chunks = _stretches(text, pattern)
    encoded_chunks = [
        encoder.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks
    ]
    return np.concatenate(
        [*encoded_chunks, [end_id]], dtype=_unsigned_dtype(end_id), casting="unsafe"
    )


def _stretches(text: str, pattern: str) -> Iterator[str]:
    """Split text into bounded chunks at word ends, falling back to ``pattern`` match boundaries."""
    start = 0
    while len(text) - start > _STRETCH:
        limit = start + _STRETCH
        if word_end := _LAST_WORD_END.search(text, start, limit):
            ends = [word_end.end()]
        else:
            matches = regex.finditer(pattern, text, pos=start)
            ends = chain((match.end() for match in matches), [len(text)])
        for end in ends:
            yield from (
                text[pos : min(pos + _STRETCH, end)]
                for pos in range(start, end, _STRETCH)
            )
            start = end
            if end >= limit:
                break
    yield text[start:]


def _unsigned_dtype(max_value: int) -> str:
    return "<u2" if max_value < 1 << 16 else "<u4"


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    return Texts(matrix.view(np.uint8).ravel(), offsets).to_arrow()
