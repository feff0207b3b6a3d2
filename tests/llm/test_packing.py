"""Tests for sequence packing: lossless round trips, and best-fit packing against a linear scan."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tagweave.llm import packing
from tagweave.llm.packing import (
    best_fit_pack,
    pack_documents,
    packed_matrices,
    write_packed,
)
from tagweave.llm.vocabulary import ByteVocabulary, read_byte_vocabulary
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def vocabulary():
    return read_byte_vocabulary()


def test_every_token_is_packed_once_and_in_order(spark, any_size, vocabulary, tmp_path):
    rng = random.Random(6)
    rows = [
        (i, random_text(rng, rng.randrange(60))) for i in range(400)
    ] + edge_case_rows(long_words=12_000)
    sequences_df = pack_documents(
        make_docs_df(spark, rows), vocabulary, length=64, shard_bytes=60_000
    )
    write_packed(sequences_df, str(tmp_path / "packed"))
    table = pq.read_table(tmp_path / "packed")
    matrices = packed_matrices(table)
    assert matrices.input_ids.shape == matrices.position_ids.shape == (len(table), 64)

    segments = Counter()
    for row, ids, positions in zip(
        table.to_pylist(), matrices.input_ids, matrices.position_ids
    ):
        assert row["cu_seqlens"][-1] == row["n_tokens"]
        assert (ids[row["n_tokens"] :] == vocabulary.end_id).all()
        spans = pairwise(row["cu_seqlens"])
        for span, doc_id, offset in zip(spans, row["doc_ids"], row["doc_offsets"]):
            assert positions[slice(*span)].tolist() == list(range(span[1] - span[0]))
            segments[doc_id, offset, tuple(ids[slice(*span)].tolist())] += 1

    encoder = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )
    tokenized = [
        (i, (*encoder.encode_ordinary(text or ""), vocabulary.end_id))
        for i, text in rows
    ]
    expected = [
        (i, start, ids[start : start + 64])
        for i, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert segments == Counter(expected)
    assert not matrices.position_ids.ravel()[matrices.cu_seqlens[:-1]].any()
    assert matrices.cu_seqlens[-1] == matrices.input_ids.size
    assert matrices.n_tokens.sum() > 0.98 * matrices.input_ids.size


def test_duplicate_rows_are_distributed_across_shards_and_round_trip(spark):
    byte_vocabulary = ByteVocabulary(
        {bytes([byte]): 70_000 + byte for byte in range(256)}
    )
    rows = [(1, "the same row " * 3)] * 600 + [(2, " " * 120_000)]

    def pack_rows(partitions):
        docs_df = make_docs_df(spark, rows, partitions=partitions)
        return pack_documents(
            docs_df, byte_vocabulary, length=32, shard_bytes=20_000
        ).toArrow()

    table = pack_rows(2)
    assert_rows_equal(pack_rows(5), table)
    assert len(table["shard"].unique()) > 5
    segments = defaultdict(dict)
    for row in table.to_pylist():
        ids = np.frombuffer(row["input_ids"], "<u4") - 70_000
        doc_keys = zip(row["doc_ids"], row["doc_copies"])
        for span, doc_key, offset in zip(
            pairwise(row["cu_seqlens"]), doc_keys, row["doc_offsets"]
        ):
            segments[doc_key][offset] = ids[slice(*span)]
    doc_tokens = {
        key: np.concatenate([parts[start] for start in sorted(parts)])
        for key, parts in segments.items()
    }
    texts = [
        (doc_id, bytes(ids[:-1].tolist()).decode())
        for (doc_id, _), ids in doc_tokens.items()
    ]
    assert Counter(texts) == Counter(rows)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@pytest.mark.parametrize("separator", [",", "\t", "\t\t", "'s", "7"])
def test_long_text_without_spaces_matches_reference_tokenizer(
    vocabulary, encoder, separator
):
    text = random_text(random.Random(7), 20_000).replace(" ", separator)
    ids = packing._tokenize(text, encoder, vocabulary.pattern, vocabulary.end_id)
    assert ids[:-1].tolist() == encoder.encode_ordinary(text)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.text("as'1,é \t\n", min_size=12, max_size=60))
def test_chunks_split_only_at_pretoken_boundaries(vocabulary, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(packing, "_STRETCH", 6)
        chunks = list(packing._stretches(text, vocabulary.pattern))
    assert "".join(chunks) == text and max(map(len, chunks)) <= 6
    pretokens = regex.findall(vocabulary.pattern, text)
    assume(max(map(len, pretokens)) <= 6)
    assert [
        pretoken
        for chunk in chunks
        for pretoken in regex.findall(vocabulary.pattern, chunk)
    ] == pretokens


def test_best_fit_breaks_ties_by_most_recent_bin():
    assert best_fit_pack([6, 6, 6, 4, 4], capacity=10) == [0, 1, 2, 2, 1]


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_byte_vocabulary()


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(make_docs_df(spark, []), vocabulary).count() == 0


@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_each_item_is_assigned_to_best_fit_bin(sizes, capacity):
    free_by_bin = {}
    for size, bin_id in zip(sizes, best_fit_pack(sizes, capacity)):
        min_free = min(
            (free for free in free_by_bin.values() if free >= size), default=capacity
        )
        assert free_by_bin.get(bin_id, capacity) == min_free
        free_by_bin[bin_id] = min_free - size
