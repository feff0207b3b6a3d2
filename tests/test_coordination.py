"""Tests for coordinated account detection. All posts are synthetic."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import permutations

import pytest

from tagweave.functions.times import HOUR
from tagweave.operators import coordination
from tagweave.operators.coordination import find_coordinated_accounts
from tests import brute_force as brute
from tests.made_up_tables import START_TIME
from tests.support import assert_rows_equal, make_df, side_by_side

FIRST = ["a", "b", "c"]
SECOND = ["d", "e", "f"]
THIRD = ["a", "b", "c", "d"]


def make_timed_posts_df(spark, rows):
    """Build a DataFrame from ``(user_id, seconds since START_TIME, tags)`` tuples."""
    timestamped_rows = [
        (u, s if s is None else START_TIME + timedelta(seconds=s), tags)
        for u, s, tags in rows
    ]
    return make_df(
        spark,
        timestamped_rows,
        "user_id bigint, created_at timestamp, tags array<string>",
    )


def brute_force_groups(rows):
    tag_sets_by_pair = defaultdict(set)
    tag_sets_by_user = defaultdict(set)
    for (a, a_time, a_tags), (b, b_time, b_tags) in permutations(rows, 2):
        if a != b and a_tags == b_tags and abs(a_time - b_time) <= 3600:
            tag_sets_by_pair[a, b].add(tuple(a_tags))
            tag_sets_by_user[a].add(tuple(a_tags))
    links = brute.graph_of(
        pair for pair, matched in tag_sets_by_pair.items() if len(matched) > 1
    )
    graph = {user: {} for user in tag_sets_by_user} | links
    return [
        (user, len(tag_sets_by_user[user]), len(graph[user]), min(group), len(group))
        for group in brute.components(graph)
        for user in group
    ]


def random_posts(seed):
    rng = random.Random(seed)
    return [
        (
            rng.randrange(40),
            600 * rng.randrange(30 + 40 * seed),
            ["a", "b", f"c{rng.randrange(5)}"],
        )
        for _ in range(220)
    ]


def test_matches_links_and_groups_equal_hand_computed_values(spark):
    rows = [
        (1, 0, FIRST),
        (2, 3600, ["C", "b", "a", "A"]),
        (3, 7200, FIRST),
        (4, 10801, FIRST),
        *((user, 50, SECOND) for user in (1, 2, 3, 5, 5)),
        (6, 3599, THIRD),
        (6, 3601, THIRD),
        (None, 3600, THIRD),
        (7, None, THIRD),
        *((user, 0, ["x", "X", "y"]) for user in (8, 9)),
    ]
    expected = [(1, 2, 1, 1, 3), (2, 2, 2, 1, 3), (3, 2, 1, 1, 3), (5, 1, 0, 5, 1)]
    assert_rows_equal(
        find_coordinated_accounts(make_timed_posts_df(spark, rows)), expected
    )


def test_matches_brute_force_on_random_posts(spark):
    def check(seed):
        rows = random_posts(seed)
        assert_rows_equal(
            find_coordinated_accounts(make_timed_posts_df(spark, rows)),
            brute_force_groups(rows),
        )

    side_by_side(check, range(4))


def test_matches_brute_force_without_broadcast_joins(spark, as_if_large):
    rows = random_posts(1)
    assert_rows_equal(
        find_coordinated_accounts(make_timed_posts_df(spark, rows)),
        brute_force_groups(rows),
    )


def test_matches_brute_force_with_deferred_links(spark, monkeypatch):
    monkeypatch.setattr(coordination, "CROWD_SPANS", 4)
    monkeypatch.setattr(coordination, "_CROWD_GROWTH", 3)
    depths, original_levels = [], coordination._levels

    def spy_levels(spans):
        levels = list(original_levels(spans))
        depths.append(len(levels))
        return levels

    def check(seed):
        rng = random.Random(seed)
        tag_set_ids = rng.choices(range(14), [12, 12, 4, 4, *[1] * 10], k=260)
        rows = [
            (rng.randrange(60), 1500 * rng.randrange(9), ["a", "b", f"c{n}"])
            for n in tag_set_ids
        ]
        rows += [(100 + user, time, tags) for user, time, tags in rows if user < 10]
        assert_rows_equal(
            find_coordinated_accounts(make_timed_posts_df(spark, rows)),
            brute_force_groups(rows),
        )

    monkeypatch.setattr(coordination, "_levels", spy_levels)
    side_by_side(check, range(3))
    assert max(depths) == 3


@pytest.fixture
def stored_counts(monkeypatch):
    """Record the row count of each materialized intermediate DataFrame."""
    counts, original_store = [], coordination.store

    def spy_store(df, **metrics):
        stored = original_store(df, **metrics)
        counts.append(stored.count)
        return stored

    monkeypatch.setattr(coordination, "store", spy_store)
    return counts


def test_bot_farm_and_viral_tag_set_avoid_pair_explosion(spark, stored_counts):
    bots, users = range(5000), range(5000, 10_000)
    # The bots' bursts straddle the boundary between two time buckets.
    rows = [(bot, 3000 + bot % 1200, tags) for bot in bots for tags in (FIRST, SECOND)]
    rows += [(user, user % 3000, THIRD) for user in users]
    rows += [(user, 0, ["a", "b", f"couple{user // 2}"]) for user in users]
    expected = [(bot, 2, 4999, 0, 5000) for bot in bots]
    expected += [(user, 2, 1, user - user % 2, 2) for user in users]
    assert_rows_equal(
        find_coordinated_accounts(make_timed_posts_df(spark, rows)), expected
    )
    assert max(stored_counts) <= len(rows)


def test_dissimilar_accounts_sharing_two_viral_tag_sets_avoid_pair_explosion(
    spark, stored_counts
):
    users = range(6000)
    rows = [
        (user, 3000 + user % 1200, tags) for user in users for tags in (FIRST, SECOND)
    ]
    rows += [(user, 0, ["a", "b", f"couple{user // 2}"]) for user in users]
    expected = [(user, 3, 5999, 0, 6000) for user in users]
    assert_rows_equal(
        find_coordinated_accounts(make_timed_posts_df(spark, rows)), expected
    )
    assert max(stored_counts) <= len(rows)


def test_window_must_be_positive(spark):
    with pytest.raises(ValueError, match="window"):
        find_coordinated_accounts(make_timed_posts_df(spark, []), window=0 * HOUR)
