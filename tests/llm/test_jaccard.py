"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagweave.llm import jaccard
from tagweave.llm.jaccard import JaccardJoin, SimilaritySettings
from tagweave.llm.shingles import (
    build_bitmap,
    overlap,
    overlap_upper_bounds,
    stack_bitmaps,
)
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows_equal, make_df, collect_rows, side_by_side


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_pairs(rows, similarity):
    """Return each row's shingle set, the similar row pairs, and each row's connected component."""
    shingle_sets = [make_shingles(text, similarity.shingle) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (num_shared := len(left & right))
        and num_shared >= similarity.fraction * (len(left) + len(right) - num_shared)
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    return shingle_sets, edges, components


def expected_groups(rows, similarity):
    shingle_sets, _, components = brute_force_pairs(rows, similarity)
    member_ids = [
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    ]
    labels = [min(ids, default=None) for ids in member_ids]
    return [
        (doc_id, len(shingles), label)
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def make_near_duplicate_docs():
    """Generate near-duplicate clusters and chains on both sides of the threshold, with boilerplate."""
    rng = random.Random(1)
    boilerplate, texts = random_text(rng, 40), []
    for size in (12, 30, 66, 130, 258):
        base = random_text(rng, size)
        texts += [base, base.upper(), f"{boilerplate} {base}"]
        texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(14)]
        texts += [
            " ".join(base.split()[: size - num_dropped])
            for num_dropped in range(1, size // 2, size // 12)
        ]
    texts += [f"{boilerplate} {random_text(rng, rng.randint(1, 9))}" for _ in range(25)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark, any_size):
    rows = make_near_duplicate_docs() + edge_case_rows(long_words=3000)

    def check(similarity):
        groups_df = JaccardJoin(make_docs_df(spark, rows), similarity).groups()
        assert_rows_equal(groups_df, expected_groups(rows, similarity))

    side_by_side(
        check,
        [SimilaritySettings(3, 0.9), SimilaritySettings(), SimilaritySettings(2, 0.3)],
    )


def test_links_between_classes_are_complete(spark):
    rows = make_near_duplicate_docs()
    similarity = SimilaritySettings(3, 0.8)
    sets, edges, _ = brute_force_pairs(rows, similarity)
    join = JaccardJoin(make_docs_df(spark, rows), similarity)
    assert_rows_equal(
        join.classes(),
        [(i, len(shingles), sets.index(shingles)) for i, shingles in enumerate(sets)],
    )
    class_edges = [
        (i, j) for i, j in edges if (sets.index(sets[i]), sets.index(sets[j])) == (i, j)
    ]
    scores = [len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in class_edges]
    assert_rows_equal(
        join.links(), [(*pair, score) for pair, score in zip(class_edges, scores)]
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_docs() + edge_case_rows(long_words=3000)
    similarity = SimilaritySettings(3, 0.8)
    degrees = Counter(
        node for edge in brute_force_pairs(rows, similarity)[1] for node in edge
    )
    counts_df = JaccardJoin(make_docs_df(spark, rows), similarity).link_counts()
    assert_rows_equal(
        counts_df, [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    )


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (7, ten_words),
        (3, ten_words[:-2]),
        (3, ten_words[:-2]),
        (None, ten_words),
        (8, "k " + ten_words[2:-2]),
    ]
    blank_rows = [(4, ""), (4, ""), (5, None)]
    docs_df = make_docs_df(spark, rows + blank_rows)
    deduplicated_df = JaccardJoin(docs_df, SimilaritySettings(1, 0.9)).deduplicated()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[4], *blank_rows]
    )


def test_groups_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    base = random_text(rng, 300)
    rows = [(i, replace_random_words(rng, base, 1)) for i in range(1000)]
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def spy_verified(join, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(join, candidates_df)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    groups = collect_rows(JaccardJoin(make_docs_df(spark, rows)).groups())
    assert {component for _, _, component in groups} == {0}
    assert sum(candidate_counts) < 40 * len(rows)


def test_boilerplate_misclassified_as_rare_does_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(3)
    # Long words sort first, so tiles come from the boilerplate unless it is detected as frequent.
    boilerplate = " ".join(f"boilerplate{i}" for i in range(20))
    dissimilar = [
        " ".join([boilerplate, *(f"{i}-{j}" for j in range(12))]) for i in range(3000)
    ]
    similar = [
        boilerplate,
        f"{boilerplate} more",
        dissimilar[0],
        dissimilar[0][:-5],
        replace_random_words(rng, dissimilar[0], 1),
    ]
    similar += [
        boilerplate.partition(" ")[2],
        *(text for _, text in make_near_duplicate_docs()),
    ]
    rows = list(enumerate(similar + dissimilar[1:]))
    pair_counts = []
    original_across = JaccardJoin._across

    def spy_across(join, members_df):
        pair_counts.extend(
            collect_rows(members_df.selectExpr("sum(tile_size - 1) / 2"))[0]
        )
        return original_across(join, members_df)

    monkeypatch.setattr(jaccard, "_COUNTERS", 1)
    monkeypatch.setattr(JaccardJoin, "_across", spy_across)
    # Disable the initial candidate pairs so that every link must come from the reselected tiles.
    monkeypatch.setattr(
        JaccardJoin, "_likeliest", lambda _: make_df(spark, [], "src long, dst long")
    )
    join = JaccardJoin(make_docs_df(spark, rows))
    singletons = [(i, 28, i) for i, _ in rows[len(similar) :]]
    assert_rows_equal(
        join.groups(),
        expected_groups(rows[: len(similar)], SimilaritySettings()) + singletons,
    )
    assert join._members.where("tile_size >= 3000").count() and pair_counts[
        0
    ] < 5 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "blank"])
def test_handles_empty_or_blank_corpus(spark, rows):
    join = JaccardJoin(make_docs_df(spark, rows))
    assert_rows_equal(join.groups(), [(doc_id, 0, doc_id) for doc_id, _ in rows])


@given(*[st.sets(st.integers(0, 400), min_size=1, max_size=200)] * 2)
@settings(deadline=None)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    arrays = [np.array(sorted(shingles), np.uint64) for shingles in (left, right)]
    signatures = stack_bitmaps([build_bitmap(shingles, 1) for shingles in arrays])
    (bound,) = overlap_upper_bounds(
        signatures[0], len(left), signatures[1:], np.array([len(right)])
    )
    assert bound >= overlap(*arrays) == len(left & right)
