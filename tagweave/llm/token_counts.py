"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is stored as a trie. When no edge matches the next byte, the node's failure link
points to the node for the suffix left after popping the longest matching pieces, and the node
stores the number of pieces popped (Song et al., "Fast WordPiece Tokenization", 2021). Matching
never backtracks over the input.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagweave.llm.batches import Texts, sum_segments, iter_text_slices

_ROOT = 0
_NO_NODE = -1
# Sentinel outside the byte range. It matches no edge, so it pops the rest of the word.
_WORD_END = 256
_ALPHABET_SIZE = 257
# With this many words or fewer left in a batch, a scalar loop is faster than the vectorized one.
_FEW_WORDS = 8
# Words are deduplicated within each slice of this many bytes, so each is tokenized once per slice.
_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie with failure links, whose nodes are numbered in breadth-first order.

    ``edges[node]`` is ``parent * 257 + byte``. The numbering keeps that array sorted, so edges
    can be looked up by binary search.
    """

    edges: np.ndarray
    failures: np.ndarray
    pops: np.ndarray
    word_start: int

    @classmethod
    def of(cls, pieces: Collection[bytes]) -> "PieceAutomaton":
        """Build the automaton from a vocabulary whose word-initial pieces have a leading space."""
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
        paths = sorted(prefixes | {b"", b" "}, key=lambda path: (len(path), path))
        node_ids = {path: node for node, path in enumerate(paths)}
        edges, failures, pops = [-1], [_NO_NODE], [0]
        for path in paths[1:]:
            parent, last_byte = node_ids[path[:-1]], path[-1:]
            edges.append(parent * _ALPHABET_SIZE + path[-1])
            if path in pieces:
                target, n_pops = _ROOT, 1
            else:
                fallback, n_pops = failures[parent], pops[parent]
                while (
                    fallback != _NO_NODE and paths[fallback] + last_byte not in node_ids
                ):
                    fallback, n_pops = failures[fallback], n_pops + pops[fallback]
                target = (
                    _NO_NODE
                    if fallback == _NO_NODE
                    else node_ids[paths[fallback] + last_byte]
                )
            failures.append(target)
            pops.append(n_pops)
        edges.append(len(paths) * _ALPHABET_SIZE)
        return cls(np.array(edges), np.array(failures), np.array(pops), node_ids[b" "])

    def count(self, words: Texts) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if the word cannot be tokenized.

        Vectorized across words: at each step, every active word follows an edge or a failure link.
        """
        symbols = np.insert(words.data.astype(np.int16), words.offsets[1:], _WORD_END)
        counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        cursors = words.offsets[:-1] + active
        nodes = np.full(len(words), self.word_start)
        while len(active) > _FEW_WORDS:
            edge_keys = nodes * _ALPHABET_SIZE + symbols[cursors]
            children = self.edges.searchsorted(edge_keys)
            has_edge = self.edges[children] == edge_keys
            counts[active] += np.where(has_edge, 0, self.pops[nodes])
            nodes = np.where(has_edge, children, self.failures[nodes])
            cursors += has_edge
            counts[active[nodes == _NO_NODE]] = 0
            is_active = (nodes > _ROOT) | (nodes == _ROOT) & (
                symbols[cursors] != _WORD_END
            )
            active = active[is_active]
            cursors = cursors[is_active]
            nodes = nodes[is_active]
        for word_index, cursor, node in zip(active, cursors, nodes):
            counts[word_index] = self._finish(symbols, cursor, node, counts[word_index])
        return counts

    def _finish(self, symbols: np.ndarray, cursor: int, node: int, count: int) -> int:
        while node != _ROOT or symbols[cursor] != _WORD_END:
            edge_key = node * _ALPHABET_SIZE + symbols[cursor]
            child = self.edges.searchsorted(edge_key)
            if self.edges[child] == edge_key:
                node, cursor = child, cursor + 1
            elif self.failures[node] == _NO_NODE:
                return 0
            else:
                node, count = self.failures[node], count + self.pops[node]
        return count


def count_tokens(docs: DataFrame, pieces: Collection[bytes]) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_words, n_tokens, n_unknown)`` using greedy longest matching.

    ``pieces`` comes from ``vocabulary.read_word_pieces``. Words are split on ASCII whitespace and
    have no length limit. A word that cannot be tokenized counts as a single unknown token. All
    counts are 0 for null or empty text. No shuffle is required.
    """
    automaton_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(PieceAutomaton.of(set(pieces)))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = PieceAutomaton(**automaton_broadcast.value)
        for rows, texts in iter_text_slices(batches, _SLICE_BYTES):
            words, n_words = texts.words()
            encoded_words = words.to_arrow().dictionary_encode()
            counts = automaton.count(Texts.of(encoded_words.dictionary))
            counts = counts[encoded_words.indices.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": texts.lengths,
                    "n_words": n_words,
                    "n_tokens": sum_segments(np.maximum(counts, 1), n_words),
                    "n_unknown": sum_segments((counts == 0).astype(np.int64), n_words),
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        count_partition,
        "doc_id long, n_bytes long, n_words long, n_tokens long, n_unknown long",
    )
