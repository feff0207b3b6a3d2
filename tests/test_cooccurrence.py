"""Tests for co-occurrence counts: edge-case correctness and shuffle volume."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from tagweave.operators import joins
from tagweave.operators.cooccurrence import compute_cooccurrence
from tests.support import assert_rows_equal, make_posts_df, get_shuffle_metrics


def edge_case_posts():
    """Generate synthetic posts with null ids, edits, duplicates and empty to very long tag lists."""
    rng = random.Random(4)
    rows = [
        (
            rng.choice([None, 0, post_id, post_id, post_id, rng.randrange(20)]),
            rng.choice([None, 0, rng.randrange(30)]),
            rng.choices(["A", "a", "", *"bcdefghijk"], k=rng.randrange(6)),
        )
        for post_id in range(300)
    ]
    many_tags = [f"t{i:03}" for i in range(140)]
    rows += [
        (900, 1, many_tags),
        (901, 1, many_tags),
        (901, 2, many_tags[-3:]),
        (902, None, ["a", "b"] * 100),
    ]
    rows += [
        (903, 1, ["x", "y"]),
        (903, 2, ["x", "y"]),
        (None, None, ["only", "anonymous"]),
    ]
    return rows + rows[::7]


def reference_pair_counts(rows):
    weights = Counter()
    posts = defaultdict(set)
    users = defaultdict(set)
    for raw_tags in {tuple(tags) for _, _, tags in rows}:
        tag_counts = Counter(tag.lower() for tag in raw_tags)
        weights.update(
            {
                (a, b): tag_counts[a] * tag_counts[b]
                for a, b in permutations(tag_counts, 2)
            }
        )
    for post_id, user_id, tags in rows:
        for pair in permutations({tag.lower() for tag in tags}, 2):
            posts[pair] |= {post_id} - {None}
            users[pair] |= {user_id} - {None}
    return [
        (*pair, weight, len(posts[pair]), len(users[pair]))
        for pair, weight in weights.items()
    ]


def test_counts_are_exact_on_edge_cases(spark):
    assert_rows_equal(
        compute_cooccurrence(make_posts_df(spark, edge_case_posts())),
        reference_pair_counts(edge_case_posts()),
    )


def test_counts_are_exact_with_skewed_post_ids(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 3)
    assert_rows_equal(
        compute_cooccurrence(make_posts_df(spark, edge_case_posts())),
        reference_pair_counts(edge_case_posts()),
    )


def test_unedited_posts_do_not_shuffle_one_row_per_pair(spark):
    posts = spark.range(0, 2000, numPartitions=2).selectExpr(
        "id AS post_id", "id % 3 AS user_id", "array('a', 'b', 'c', 'd', 'e') AS tags"
    )
    assert (
        sum(get_shuffle_metrics(compute_cooccurrence(posts), "shuffleRecordsWritten"))
        < 2500
    )


def test_tag_lists_of_hot_post_id_are_not_collected_into_one_row(spark):
    posts = spark.range(0, 8000, numPartitions=2).selectExpr(
        "0L AS post_id", "0L AS user_id", "array('hub', string(id)) AS tags"
    )
    *_, merge_shuffle_rows = get_shuffle_metrics(
        compute_cooccurrence(posts), "shuffleRecordsWritten"
    )
    assert merge_shuffle_rows > 15_000


def test_tag_list_and_post_share_one_shuffle_row_per_pair(spark):
    posts = spark.range(0, 500, numPartitions=2).selectExpr(
        "id AS post_id",
        "id AS user_id",
        "transform(sequence(1, 5), i -> concat(id, '-', i)) tags",
    )
    count_shuffle_rows, pair_shuffle_rows, _ = get_shuffle_metrics(
        compute_cooccurrence(posts), "shuffleRecordsWritten"
    )
    assert count_shuffle_rows == pair_shuffle_rows == 500 * 10


def test_posts_of_hot_tag_list_are_not_collected_into_one_row(spark):
    posts = spark.range(0, 8000, numPartitions=2).selectExpr(
        "id AS post_id", "id % 7 AS user_id", "array('a', 'b', 'A') AS tags"
    )
    *_, merge_shuffle_rows = get_shuffle_metrics(
        compute_cooccurrence(posts), "shuffleRecordsWritten"
    )
    assert merge_shuffle_rows > 15_000
    assert_rows_equal(
        compute_cooccurrence(posts), [("a", "b", 2, 8000, 7), ("b", "a", 2, 8000, 7)]
    )
