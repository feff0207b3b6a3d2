"""Tests for hard-negative mining against a brute-force all-pairs search on synthetic vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tagweave.llm import negatives
from tagweave.llm.negatives import NegativeMiningSettings, mine_hard_negatives
from tagweave.llm.norm_index import NormIndex, Windows, search_score_windows, l2_norms
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def mine_negatives(spark, rows, mining=NegativeMiningSettings(), anchor_stride=10):
    df = make_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(
            ["vector", "is_anchor", "windows", "score", "x", "total"], lit("clash")
        )
    )
    return mine_hard_negatives(df, col("vec_id") % anchor_stride == 0, mining)


def brute_force_negatives(rows, mining=NegativeMiningSettings(), anchor_stride=10):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if (
            None in (vec_id, vector, label)
            or None in vector
            or not np.isfinite(vector).all()
        ):
            continue
        scaled = [math.floor(mining.scale * x) for x in vector]
        if sum(x * x for x in scaled) <= 2**62:
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (label, scaled)), (label, scaled)
            )
    for anchor, (anchor_label, query) in valid_by_id.items():
        if anchor % anchor_stride:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), candidate, label)
            for candidate, (label, vector) in valid_by_id.items()
            if candidate != anchor
        )
        positives = [
            (candidate, -cost)
            for cost, candidate, label in ranked
            if label == anchor_label
        ]
        for positive, pos_score in positives[: mining.positives]:
            in_window = [
                (candidate, -cost)
                for cost, candidate, label in ranked
                if label != anchor_label
                and mining.least_percent * pos_score <= -100 * cost <= 100 * pos_score
            ]
            for rank, (negative, neg_score) in enumerate(
                in_window[: mining.negatives], 1
            ):
                yield anchor, positive, rank, negative, pos_score, neg_score


def edge_case_rows():
    rng = random.Random(1)
    rows = [
        (i, [rng.gauss(0, 0.3) for _ in range(6)], rng.randrange(4) % 3)
        for i in range(150)
    ]
    duplicates = [(i, rows[0][1], i % 3) for i in range(200, 280)]
    axis_aligned = [
        (300, [1.0, 0.0], 7),
        (301, [-1.0, 0.0], 7),
        (302, [0.0, 1.0], 7),
        (310, [2.0], 8),
    ]
    edge_cases = [
        (320, [], 1),
        (330, [0.0] * 6, 2),
        (340, [3e6] * 6, 0),
        (341, [2.9e6] * 6, 0),
        (342, [2.8e6] * 6, 1),
        (350, [1e30] * 6, 0),
        (360, [1.0, None], 0),
        (370, [math.nan], 0),
        (380, [-math.inf], 1),
        (390, None, 1),
        (400, [1.0], None),
        (None, [1.0], 1),
        (-10, [0.5] * 9, 2),
    ]
    return [
        *rows,
        *duplicates,
        *axis_aligned,
        *edge_cases,
        rows[10],
        rows[11],
        (20, [0.1] * 6, 5),
    ]


@pytest.mark.parametrize(
    "components, mining",
    [
        (400, NegativeMiningSettings()),
        (1 << 21, NegativeMiningSettings(2, 7, least_percent=0, scale=4)),
    ],
)
def test_mining_matches_brute_force(spark, monkeypatch, components, mining):
    monkeypatch.setattr(negatives, "TASK_COMPONENTS", components)
    assert_rows_equal(
        mine_negatives(spark, edge_case_rows(), mining, 2),
        brute_force_negatives(edge_case_rows(), mining, 2),
    )


def test_mining_without_broadcasts(spark, as_if_large):
    assert_rows_equal(
        mine_negatives(spark, edge_case_rows()), brute_force_negatives(edge_case_rows())
    )


def test_window_bounds_are_inclusive_and_ties_break_by_id(spark):
    scores = {
        1: (100, 0),
        2: (101, 1),
        4: (100, 1),
        3: (100, 2),
        5: (80, 1),
        6: (79, 1),
    }
    rows = [
        (0, [1.0], 0),
        *((i, [float(score)], label) for i, (score, label) in scores.items()),
    ]
    expected = [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 100), (0, 1, 3, 5, 100, 80)]
    assert_rows_equal(
        mine_negatives(spark, rows, NegativeMiningSettings(scale=1)), expected
    )


def test_empty_input_returns_no_negatives(spark):
    assert_rows_equal(mine_negatives(spark, []), [])


@pytest.mark.parametrize(
    "bad", [{"positives": 0}, {"scale": 0}, {"least_percent": 101}]
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        NegativeMiningSettings(**bad)


@pytest.mark.parametrize("seed", range(20))
def test_score_window_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_dims = rng.integers(1, 40)
    max_abs = rng.choice([2, 50, 10**7])
    vectors, queries = (
        rng.integers(-max_abs, max_abs, (n, n_dims))
        * (rng.random((n, n_dims)) < rng.random())
        for n in (300, 12)
    )
    scores = queries @ vectors.T
    query_ids = rng.integers(0, 12, 40)
    lows, highs = np.sort(
        [scores[query_ids, rng.integers(0, 300, 40)] for _ in range(2)], axis=0
    )
    windows = Windows(query_ids, lows, highs)
    results = search_score_windows(
        vectors, queries, windows, 4, lambda query_idx, rows: rows % 3 != query_idx
    )
    actual = {
        window: list(zip(top_scores, top_rows))
        for window, top_rows, top_scores in results
    }
    for window, (query_id, low, high) in enumerate(zip(query_ids, lows, highs)):
        eligible = [
            (score, row)
            for row, score in enumerate(scores[query_id])
            if row % 3 != query_id
        ]
        in_window = [pair for pair in eligible if low <= pair[0] <= high]
        assert (
            actual[window]
            == sorted(in_window, key=lambda pair: (-pair[0], pair[1]))[:4]
        )


def test_norm_index_skips_dimensions_and_prunes_candidates():
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(2000, 64)) * 0.93 ** np.arange(64)
    vectors = np.int64(
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    index = NormIndex(vectors, reach=600)
    queries = vectors[:50]
    thresholds = 600 * l2_norms(queries)
    candidates = set(zip(*index.candidates(queries, thresholds)))
    assert (
        set(zip(*np.nonzero(queries @ vectors.T >= thresholds[:, None]))) <= candidates
    )
    assert index.n_postings < vectors.size / 4 and len(candidates) < 50 * 2000 / 5
