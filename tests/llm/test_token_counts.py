"""Tests for the token-counting automaton against naive greedy longest-match tokenization."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tagweave.llm.batches import Texts
from tagweave.llm.token_counts import PieceAutomaton, count_tokens
from tagweave.llm.vocabulary import read_word_pieces
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text, words
from tests.support import assert_rows_equal


def count_greedy_tokens(word, pieces, max_piece_len):
    remaining, count = b" " + word, 0
    while remaining:
        match_len = next(
            (
                n
                for n in range(min(max_piece_len, len(remaining)), 0, -1)
                if remaining[:n] in pieces
            ),
            0,
        )
        if not match_len:
            return 0
        remaining, count = remaining[match_len:], count + 1
    return count


@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}| ", fullmatch=True), max_size=25),
    st.lists(st.from_regex(rb"[abc]{1,12}", fullmatch=True), max_size=30),
)
@settings(deadline=None)
def test_counts_match_greedy_tokenization_for_any_vocabulary(pieces, sample_words):
    counts = PieceAutomaton.of(pieces).count(
        Texts.of(pa.array(sample_words, pa.binary()))
    )
    assert counts.tolist() == [
        count_greedy_tokens(word, pieces, 5) for word in sample_words
    ]


def test_counts_match_wordpiece_tokenizer(tmp_path):
    vocab_path = tmp_path / "vocab.txt"
    vocab_path.write_text(
        "\n".join("[UNK] la mi lami no p ##e ##la ##mi ##mino ##n ##o ##ta".split())
    )
    tokenizer = WordPiece.from_file(str(vocab_path))
    sample = words(random.Random(7), 500)
    counts = PieceAutomaton.of(read_word_pieces(str(vocab_path))).count(
        Texts.of(pa.array(sample))
    )
    known_tokens = [
        [token for token in tokenizer.tokenize(word) if token.id] for word in sample
    ]
    assert counts.tolist() == [len(tokens) for tokens in known_tokens]


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "piece_bpe_32k.model", None])
def test_per_document_counts_match_reference(spark, file):
    path = file and os.path.join(os.environ["TOKENIZER_DIR"], file)
    pieces = read_word_pieces(path) if file else {b" la", b"mi"}
    max_piece_len = max(map(len, pieces))
    rng = random.Random(8)
    rows = [(i, random_text(rng, 40)) for i in range(20)] + edge_case_rows(
        long_words=5000
    )
    expected = []
    for doc_id, text in rows:
        data = (text or "").encode()
        counts = [
            count_greedy_tokens(word, pieces, max_piece_len) for word in data.split()
        ]
        n_unknown = counts.count(0)
        expected.append(
            (doc_id, len(data), len(counts), sum(counts) + n_unknown, n_unknown)
        )
    assert_rows_equal(count_tokens(make_docs_df(spark, rows), pieces), expected)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_docs_df(spark, []), {b" a"}).count() == 0
