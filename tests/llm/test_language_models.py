"""Tests for the context-mixing model on held-out texts and the unigram baseline against reference counts."""

import random
import tracemalloc
from base64 import b64encode
from collections import Counter, deque
from math import exp, log, log2, log10
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest

from tagweave.llm import context_counts, context_mixing
from tagweave.llm.batches import Texts
from tagweave.llm.bit_models import ORDERS, Mixer, OnlineMixer, extract_ngrams
from tagweave.llm.context_mixing import MixingModel, fit_mixing_model, score_texts
from tagweave.llm.rows import ROW_KEY, select_with_row_key
from tagweave.llm.unigrams import compute_unigram_scores
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text
from tests.support import collect_rows, side_by_side


def make_texts(*texts):
    return Texts.of(pa.array(texts, pa.string()))


def training_rows(count):
    rng = random.Random(12)
    return [(i, random_text(rng, 200)) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(make_docs_df(spark, training_rows(300)))


def test_ngram_packs_byte_with_preceding_context():
    ngrams = [
        ngram.to_bytes(6)
        for ngram in extract_ngrams(make_texts("ab", None, "1234567")).tolist()
    ]
    assert [ngram.lstrip(b"\xff") for ngram in ngrams[:5]] == [
        b"a",
        b"ab",
        b"ab\xff",
        b"",
        b"1",
    ]
    assert ngrams[-3:] == [b"123456", b"234567", b"34567\xff"] and len(ngrams) == 12


def test_held_out_bits_per_byte_is_close_to_entropy(model):
    rng = random.Random(13)
    in_domain = make_texts(random_text(rng, 3000))
    out_of_domain = make_texts(random_text(rng, 3000, "north"))
    # An average word is 6 bytes and needs 2 bits for its length plus 3 for each of its 2.5 syllables.
    entropy = (2 + 3 * 2.5) / 6
    assert entropy * 0.98 < model.bits(in_domain) / in_domain.lengths < entropy * 1.06
    assert model.bits(out_of_domain) / out_of_domain.lengths > 4
    assert model.bits(in_domain) < MixingModel(model.counters, Mixer.untrained()).bits(
        in_domain
    )


def test_prediction_uses_five_bytes_of_context(spark):
    # Each synthetic word ends with its first letter, which is outside a four-byte context.
    rng = random.Random(17)
    words = [f"{letter}1234{letter}" for letter in ascii_lowercase]
    rows = [(i, " ".join(rng.choices(words, k=200))) for i in range(50)]
    fitted_model = fit_mixing_model(make_docs_df(spark, rows))
    matched_bits, swapped_bits = fitted_model.bits(
        make_texts("a1234a b1234b", "a1234b b1234a")
    )
    assert matched_bits + 8 < swapped_bits


def test_next_byte_probabilities_sum_to_one_after_online_updates(model):
    mixer = OnlineMixer(1)
    history = model._votes(extract_ngrams(make_texts("skvor dal " * 12)))[None]
    first_log_prob = np.log(mixer.read(history)).sum()
    second_log_prob = np.log(mixer.read(history)).sum()
    assert second_log_prob > first_log_prob
    next_ngrams = np.uint64(int.from_bytes(b"a mi\0")) + np.arange(256, dtype=np.uint64)
    bit_probs = mixer.read(model._votes(next_ngrams)[None]) / 2
    assert bit_probs.prod(axis=2).sum() == pytest.approx(1, rel=1e-4)


def test_scores_depend_only_on_text_and_training_data(spark, model):
    rows = list(
        enumerate(
            text for _, text in edge_case_rows(long_words=500_000) + training_rows(5)
        )
    )
    refitted_model = fit_mixing_model(
        make_docs_df(spark, training_rows(300)[::-1], partitions=7)
    )
    for i, n_bytes, bits, bits_per_byte in collect_rows(
        score_texts(make_docs_df(spark, rows), refitted_model)
    ):
        assert n_bytes == len((rows[i][1] or "").encode())
        assert (
            0 < bits == pytest.approx(model.bits(make_texts(rows[i][1]))[0], rel=1e-6)
        )
        assert bits_per_byte == pytest.approx(bits / (n_bytes + 1))


def test_unseen_contexts_contribute_zero_with_high_cardinality_corpus(spark):
    # The training and test texts are random letters, so nearly every n-gram is unique.
    rng = random.Random(14)
    rows = [(i, "".join(rng.choices(ascii_lowercase, k=1000))) for i in range(150)]
    unseen_ngrams = extract_ngrams(
        make_texts("".join(rng.choices(ascii_uppercase, k=500)))
    )[1:]
    logits = fit_mixing_model(make_docs_df(spark, rows))._votes(unseen_ngrams)
    assert np.count_nonzero(logits.reshape(-1, 8, len(ORDERS) + 1)[:, :, :-1]) == 0


def bit_contexts(text):
    """Return (context bytes, bit prefix including the current bit) for each byte, bit and order."""
    data = b"\xff" * max(ORDERS) + text.encode() + b"\xff"
    return [
        (data[pos - order : pos], f"{data[pos]:08b}"[: bit + 1])
        for pos in range(max(ORDERS), len(data))
        for bit in range(8)
        for order in ORDERS
    ]


@pytest.fixture(scope="module")
def plain_counts():
    counts = Counter(
        event for _, text in training_rows(300) for event in bit_contexts(text)
    )
    return lambda events: [
        [counts[context, bits[:-1] + b] for b in "01"] for context, bits in events
    ]


def test_bit_counts_match_reference(model, plain_counts):
    text = random_text(random.Random(15), 40) + " skvor жира"
    actual = model.counters.common.value.of_bits(extract_ngrams(make_texts(text)))
    assert actual.reshape(-1, 2).tolist() == plain_counts(bit_contexts(text))


def test_score_matches_bit_by_bit_reference(model, plain_counts):
    rng = random.Random(18)
    text = (
        f"{random_text(rng, 60)} {random_text(rng, 50, 'north')} {random_text(rng, 60)}"
    )
    events, expected_bits = bit_contexts(text), 0
    weights = np.ones((8, 5))
    updates = np.zeros((8, 5))
    for i in range(len(events) // 4):
        bit_events, bit = events[4 * i : 4 * i + 4], i % 8
        if i % (8 * context_mixing.BLOCK_BYTES) == 0:
            weights = weights + updates
            updates = np.zeros((8, 5))
        counts = plain_counts(bit_events)
        longest_bucket, second_bucket = (
            min((sum(bit_counts).bit_length() + 1) // 2, 7)
            for bit_counts in counts[:1:-1]
        )
        log_odds = [log((ones + 0.25) / (zeros + 0.25)) for zeros, ones in counts]
        terms = model.mixer.weights[8 * longest_bucket + second_bucket] * log_odds
        correction = model.mixer.corrections[
            24 * bit + int(min(max(sum(terms) + 12, 0), 23))
        ]
        logits = np.append(terms, correction) * (
            1 if bit_events[0][1][-1] == "1" else -1
        )
        prob = 1 / (1 + exp(-logits @ weights[bit]))
        updates[bit] += 0.006 * (1 - prob) * logits
        expected_bits -= log2(0.5 + (prob - 0.5) * (1 - 2**-19))
    assert model.bits(make_texts(text))[0] == pytest.approx(expected_bits, rel=1e-3)


def test_task_memory_is_bounded_for_high_cardinality_texts(model):
    # The texts are generated from random bytes, so nearly every n-gram is unique.
    rng = random.Random(19)
    batch = pa.record_batch(
        {"text": [b64encode(rng.randbytes(1500)) for _ in range(1000)]}
    )
    tracemalloc.start()
    try:
        deque(context_mixing._count_ngrams(False, [batch]), maxlen=0)
        model.bits(Texts.of(batch["text"]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 130 << 20


@pytest.mark.parametrize("broadcast", [0, 400])
def test_joined_and_broadcast_counters_produce_same_scores(
    spark, any_size, monkeypatch, broadcast
):
    rows = training_rows(20) + edge_case_rows(long_words=1000)
    docs_df = make_docs_df(spark, rows)
    train_df = make_docs_df(spark, rows[::2])

    def collect_scores(fitted_model):
        scored_rows = (
            score_texts(docs_df, fitted_model).orderBy("doc_id", "n_bytes").collect()
        )
        return [(row.doc_id, row.n_bytes) for row in scored_rows], [
            row.bits for row in scored_rows
        ]

    broadcast_model = fit_mixing_model(train_df, plain_words=bool(broadcast))
    monkeypatch.setattr(context_counts, "COMMON_COUNTERS", broadcast)
    joined_model = fit_mixing_model(train_df, plain_words=bool(broadcast))
    assert joined_model.counters.rare.count and not broadcast_model.counters.rare
    assert bool(broadcast) <= len(joined_model.counters.common.value.keys) <= broadcast
    assert joined_model.mixer.flat() == pytest.approx(broadcast_model.mixer.flat())
    expected_keys, expected_bits = collect_scores(broadcast_model)
    assert collect_scores(joined_model) == (
        expected_keys,
        pytest.approx(expected_bits, rel=1e-6),
    )
    with pytest.raises(ValueError, match="score_texts"):
        joined_model.bits(make_texts("la mi"))


def test_ngram_cache_does_not_change_scores(model, monkeypatch):
    rng = random.Random(16)
    slices = [
        make_texts(random_text(rng, size), random_text(rng, size, "north"))
        for size in (5, 300, 2, 300)
    ]
    expected = [model.bits(texts) for texts in slices]
    monkeypatch.setattr(context_mixing, "_REMEMBERED_GRAMS", 100)
    monkeypatch.setattr(context_mixing, "_INDEX_BITS", 6)
    monkeypatch.setattr(context_mixing, "_TEXTS_AT_ONCE", 1)
    scorer = context_mixing._TextScorer()
    for texts, bits in zip(slices * 2, expected * 2):
        assert scorer.bits(texts, model._votes) == pytest.approx(bits, rel=1e-6)


def test_model_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_model = fit_mixing_model(make_docs_df(spark, []))
    assert empty_model.bits(make_texts("abc", "")) == pytest.approx([32, 8])
    assert score_texts(make_docs_df(spark, []), empty_model).count() == 0


def test_unigram_scores_match_reference(spark, any_size):
    rows = training_rows(20) + edge_case_rows()

    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    def check(step):
        train_rows = rows[::step] if step else []
        counts = Counter(token for _, text in train_rows for token in tokenize(text))
        total = counts.total()
        docs_df = make_docs_df(spark, rows)
        scores_df = compute_unigram_scores(
            docs_df, make_docs_df(spark, train_rows)
        ).rows
        scored_rows = (
            select_with_row_key(docs_df, "text")
            .join(scores_df, list(ROW_KEY))
            .collect()
        )
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            token_counts = [counts[token] for token in tokenize(row.text)]
            assert (row.n_tokens, row.n_known) == (
                len(token_counts),
                np.count_nonzero(token_counts),
            )
            expected = sum(
                log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
            )
            assert (row.train_tokens, row.base_score) == (
                total,
                pytest.approx(expected, rel=1e-9),
            )

    side_by_side(check, [2, 0])
