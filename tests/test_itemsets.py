"""Tests for frequent tag itemsets: edge-case correctness and shuffle volume."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tagweave.operators import itemsets
from tests.support import (
    assert_rows_equal,
    record_calls,
    make_posts_df,
    get_shuffle_metrics,
)


def edge_case_posts():
    """Generate synthetic posts with null ids, edits, duplicates, a hot user and empty tag lists."""
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, post_id, post_id, rng.randrange(20)]),
            rng.choice([None, 0, 0, rng.randrange(30)]),
            rng.choices(["A", "a", "", *"bcdefghijk"], k=rng.randrange(8)),
        )
        for post_id in range(150)
    ]
    return rows + rows[:30]


def reference_itemsets(rows, min_users, min_size, max_size):
    users, posts = defaultdict(set), defaultdict(set)
    for post_id, user_id, tags in rows:
        for size in range(min_size, max_size + 1):
            for itemset in combinations(sorted({tag.lower() for tag in tags}), size):
                users[itemset] |= {user_id} - {None}
                posts[itemset] |= {post_id} - {None}
    frequent = [itemset for itemset in users if len(users[itemset]) >= min_users]
    return [
        (itemset, len(itemset), len(users[itemset]), len(posts[itemset]))
        for itemset in frequent
    ]


@pytest.mark.parametrize("limits", [(3, 3, 4), (2, 1, 1), (1, 2, 3)])
def test_counts_are_exact_on_edge_cases(spark, limits):
    actual = itemsets.frequent_tag_sets(
        make_posts_df(spark, edge_case_posts()), *limits
    )
    assert_rows_equal(actual, reference_itemsets(edge_case_posts(), *limits))


def test_hash_collisions_do_not_merge_itemsets(spark, monkeypatch):
    xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: xxhash64(*columns) % 2)
    actual = itemsets.frequent_tag_sets(make_posts_df(spark, edge_case_posts()))
    assert_rows_equal(actual, reference_itemsets(edge_case_posts(), 3, 3, 4))


def test_itemsets_are_pruned_and_counted_by_integer_keys(spark, monkeypatch):
    join_calls = record_calls(monkeypatch, itemsets, "lookup_join")
    count_calls = record_calls(monkeypatch, itemsets, "_count_holders")
    itemsets.frequent_tag_sets(make_posts_df(spark, edge_case_posts()))
    semi_join_dtypes = [
        lookup_df.dtypes
        for _, lookup_df, *join_args in join_calls
        if "left_semi" in join_args
    ]
    assert semi_join_dtypes == [[("key", "bigint")]] * 3
    [(_, family_baskets)] = count_calls
    assert family_baskets.rows.dtypes == [("basket", "bigint"), ("family", "bigint")]


def test_counts_are_exact_with_skewed_tag_lists(spark, as_if_large):
    # Synthetic skew: many posts share one tag list, some with null ids and some duplicated.
    rows = edge_case_posts() + [
        (n % 40 or None, n % 9 or None, ["a", "B", "c", "d"]) for n in range(400)
    ]
    assert_rows_equal(
        itemsets.frequent_tag_sets(make_posts_df(spark, rows)),
        reference_itemsets(rows, 3, 3, 4),
    )


def test_baskets_and_holders_need_no_extra_shuffle(spark, monkeypatch):
    store_bucketed_calls = record_calls(monkeypatch, itemsets, "store_bucketed")
    _, holders = itemsets._build_baskets(
        itemsets.store(make_posts_df(spark, edge_case_posts())), 3
    )
    [_, (baskets, *_)] = store_bucketed_calls
    assert get_shuffle_metrics(baskets, "shuffleRecordsWritten") == []
    assert get_shuffle_metrics(holders, "shuffleRecordsWritten") == []
