"""Tests for closed syncmers against a reference implementation, and for DocumentRing pairing."""

import random
from base64 import b64encode
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tagweave.llm.neighbours import DocumentRing
from tagweave.llm.queries import fingerprint_likeness
from tagweave.llm.syncmers import (
    BLANK,
    SyncmerSettings,
    fingerprint_documents,
    anchor_similarity,
    matching_positions,
)
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text
from tests.support import assert_rows_equal, make_df, collect_rows


@cache
def corpus():
    rng = random.Random(9)
    cjk_row = (-1, "".join(chr(0x4E00 + rng.randrange(50)) for _ in range(90)))
    truncated = [(size, random_text(rng, 80)[:size]) for size in range(120)]
    phrases = [random_text(rng, rng.randint(5, 20)) for _ in range(6)]
    shuffled = [(i, " ".join(rng.choices(phrases, k=8))) for i in range(200, 220)]
    return [*truncated, *shuffled, cjk_row, *edge_case_rows(long_words=1000)]


def reference_anchors(spark, texts, syncmers):
    """Yield each text's anchors as ``(position, k-mer)`` pairs. Spark is used only for hashing."""
    k, s = syncmers.k, syncmers.s
    padded = [
        BLANK * (k - 1) + (text or "").encode() + BLANK * (k - 1) for text in texts
    ]
    smers = {(data[i : i + s],) for data in padded for i in range(len(data) - s + 1)}
    ranks_df = make_df(spark, smers, "run binary").select(
        "run", syncmers.rank(col("run"))
    )
    rank_by_smer = dict(collect_rows(ranks_df))
    for data in padded:
        ranks = [rank_by_smer[data[i : i + s]] for i in range(len(data) - s + 1)]
        windows = [ranks[i : i + k - s + 1] for i in range(len(data) - k + 1)]
        yield [
            (i, data[i : i + k])
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]


def reference_similarity(left, right):
    unmatched = defaultdict(list)
    for right_pos, kmer in right:
        unmatched[kmer].append(right_pos)
    shifts = [
        None,
        *(
            unmatched[kmer].pop(0) - left_pos
            for left_pos, kmer in left
            if unmatched[kmer]
        ),
        None,
    ]
    n_matches = sum(
        shift in (0, a, b) for a, shift, b in zip(shifts, shifts[1:], shifts[2:])
    )
    return n_matches / (len(left) + len(right) - n_matches)


@pytest.mark.parametrize(
    "syncmers", [SyncmerSettings(), SyncmerSettings(12, 4), SyncmerSettings(2, 1)]
)
def test_anchors_match_closed_syncmer_definition(spark, syncmers):
    ids, texts = zip(*corpus())
    positions = [
        [pos for pos, _ in anchors]
        for anchors in reference_anchors(spark, texts, syncmers)
    ]
    for anchors, text in zip(positions, texts):
        assert all(
            next_pos - prev_pos <= syncmers.k - syncmers.s
            for prev_pos, next_pos in pairwise(anchors)
        )
        assert (anchors[0], anchors[-1]) == (
            0,
            len((text or "").encode()) + syncmers.k - 2,
        )
    result_df = fingerprint_documents(make_docs_df(spark, corpus()), syncmers)
    assert_rows_equal(
        result_df.select("doc_id", "anchors.position"), zip(ids, positions)
    )
    assert result_df.select("fingerprint").distinct().count() == len(
        {text or "" for text in texts}
    )


def test_shared_passage_anchors_are_shift_invariant(spark):
    rng = random.Random(10)
    passage = random_text(rng, 200)
    prefix = "x" * 99
    other = random_text(rng, 200, "north")
    rows = [
        (passage, passage),
        (passage, f"{prefix} {passage}"),
        (passage, other),
        (None, ""),
    ]
    left, right = col("ours"), col("theirs")
    anchors_df = make_df(spark, rows, "ours string, theirs string").withColumns(
        {name: SyncmerSettings().anchors(name) for name in ("ours", "theirs")}
    )
    identical, shifted, unrelated, empty = collect_rows(
        anchors_df.select(
            anchor_similarity(left, right), matching_positions(left, right)
        )
    )
    assert (
        identical[0] == empty[0] == 1
        and 0.4 < shifted[0] < 0.8
        and unrelated == (0, ())
    )
    assert shifted[1] == tuple((pos, pos + 100) for pos, _ in identical[1] if pos >= 35)


def test_similarity_scores_match_reference(spark, tmp_path):
    texts = [text or "" for _, text in corpus()]
    next_texts = texts[1:] + texts[:1]
    edited_texts = [
        a[: (len(a) + 1) // 2] + b[: len(a) // 2] for a, b in zip(texts, next_texts)
    ]
    anchors = dict(
        zip(
            texts + edited_texts,
            reference_anchors(spark, texts + edited_texts, SyncmerSettings()),
        )
    )
    expected = [
        (i, *(reference_similarity(anchors[text], anchors[other]) for other in others))
        for i, (text, *others) in enumerate(zip(texts, edited_texts, next_texts))
    ]
    make_docs_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = fingerprint_likeness(spark, str(tmp_path))
    assert_rows_equal(result_df.select("doc_id", "near_edited", "near_next"), expected)
    recomputed_df = fingerprint_documents(
        make_docs_df(spark, list(enumerate(edited_texts)))
    ).drop("anchors")
    assert_rows_equal(result_df.select("doc_id", "edited_fingerprint"), recomputed_df)
    assert all(
        near_edited > 0 for _, near_edited, _ in expected
    ), "however short a text is"


def test_long_unspaced_text_is_more_similar_to_edited_copy_than_next_document(
    spark, tmp_path
):
    # The base64, JSON and URLs are synthetic test data generated from random bytes.
    rng = random.Random(11)
    texts = [b64encode(rng.randbytes(1500)).decode() for _ in range(2)]
    for _ in range(2):
        fields = (
            f'"{rng.randbytes(3).hex()}":{rng.randrange(10**6)}' for _ in range(125)
        )
        texts.append("{" + ",".join(fields) + "}")
    texts += [
        f"see https://example.invalid/{rng.randbytes(1000).hex()} here"
        for _ in range(2)
    ]
    make_docs_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    similarities = collect_rows(
        fingerprint_likeness(spark, str(tmp_path)).select("near_edited", "near_next")
    )
    assert len(similarities) == len(texts)
    for near_edited, near_next in similarities:
        assert near_edited > 0.25 and near_next < 0.05


def test_ring_pairs_each_row_with_next_document(spark, any_size, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = [
        -(2**63),
        -4,
        0,
        1,
        2,
        3,
        17,
        18,
        10**6,
        *range(2**40, 2**40 + 20),
        2**63 - 1,
        None,
    ]
    id_counts = Counter(ids + [3] * 4 + [None])
    ring = DocumentRing(
        make_docs_df(spark, [(i, f"text {i}") for i in id_counts.elements()])
    )
    paired_df = ring.finish(
        ring.rows.withColumn("next", ring.following("text")), "doc_id", "next"
    )
    next_ids = dict(zip(ids, ids[1:] + ids[:1]))
    assert_rows_equal(
        paired_df, [(i, f"text {next_ids[i]}") for i in id_counts.elements()]
    )


@pytest.mark.parametrize("rows", [[], [(1, "alone")]], ids=["empty", "single"])
def test_ring_handles_empty_and_single_row_input(spark, rows):
    ring = DocumentRing(make_docs_df(spark, rows))
    paired_df = ring.finish(
        ring.rows.withColumn("next", ring.following("text")), "doc_id", "next"
    )
    assert_rows_equal(paired_df, rows)
