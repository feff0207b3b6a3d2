"""Tests for repost tracing and cascade metrics. All posts and names are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tagweave.jobs.repost_tables import write_repost_links
from tagweave.operators.reposts import cascade_sizes, trace_reposts
from tests.support import assert_rows_equal, make_df

SCHEMA = "post_id bigint, user_id bigint, created_at timestamp, screen_name string, text string"
TRACED_SCHEMA = "post_id bigint, user_id bigint, created_at timestamp, source_id bigint"


def at(minutes):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def reference_traced_reposts(rows):
    def is_repost(text):
        return text.startswith("RT @") and ": " in text

    valid_rows = {row for row in rows if None not in (row[0], row[2], row[4])}
    traced = set()
    for post_id, user_id, created_at, _, text in valid_rows:
        if is_repost(text):
            sources = [
                (created_at - source_created_at, source_id)
                for source_id, _, source_created_at, *message in valid_rows
                if message == text[4:].split(": ", 1) and not is_repost(message[1])
                if source_id != post_id and source_created_at <= created_at
            ]
            traced.add(
                (post_id, user_id, created_at, min(sources)[1] if sources else None)
            )
    return traced


def reference_cascade_sizes(traced):
    reposts_by_source = defaultdict(list)
    for *repost, source_id in traced:
        reposts_by_source[source_id].append(repost)
    reposts_by_source.pop(None, None)
    for source_id, reposts in reposts_by_source.items():
        ids, users, times = map(set, zip(*reposts))
        ids_per_window = (
            {
                post_id
                for post_id, _, time in reposts
                if start <= time < start + timedelta(hours=1)
            }
            for start in times
        )
        yield source_id, len(ids), len(users - {None}), min(times), max(times), max(
            map(len, ids_per_window)
        )


def test_cascades_match_hand_computed_values(spark, tmp_path):
    rows = [
        (1, 10, at(0), "ann", "hi: there\nall"),
        (3, 10, at(200), "ann", "hi: there\nall"),
        (2, 10, at(200), "ann", "hi: there\nall"),
        (20, 11, at(0), "bob", "RT @ann: hi: there\nall"),
        (20, 11, at(0), "bob", "RT @ann: hi: there\nall"),
        (21, None, at(59), None, "RT @ann: hi: there\nall"),
        (22, 11, at(60), "bob", "RT @ann: hi: there\nall"),
        (23, 12, at(500), "cy", "RT @ann: hi: there\nall"),
        (2, 10, at(500), "ann", "RT @ann: hi: there\nall"),
        (30, 11, at(-1), "bob", "RT @ann: hi: there\nall"),
        (31, 11, at(5), "bob", "RT @Ann: hi: there\nall"),
        (32, 12, at(5), "cy", "RT @bob: RT @ann: hi: there\nall"),
        (33, 12, at(5), "cy", "RT @ann:hi"),
        (None, 12, at(5), "cy", "RT @ann: hi: there\nall"),
    ]
    cascades = write_repost_links(make_df(spark, rows, SCHEMA), str(tmp_path))
    late_repost_stats = (1, 1, at(500), at(500), 1)
    assert_rows_equal(
        cascades,
        [(1, 3, 1, at(0), at(60), 2), (2, *late_repost_stats), (3, *late_repost_stats)],
    )
    links = [
        (20, 1),
        (21, 1),
        (22, 1),
        (23, 2),
        (2, 3),
        (30, None),
        (31, None),
        (32, None),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("repost_id", "source_id"), links
    )


def test_tracing_matches_reference_with_duplicate_ids_ties_and_nulls(
    spark, as_if_large
):
    rng = random.Random(5)
    names = ["ann", "", "a: b", "a", None]
    bodies = ["x", "", "b: x", "RT @ann: x", "RT @", "é\n"]

    def make_random_post():
        prefix = rng.choice(["", f"RT @{rng.choice(names)}: "])
        ids = (rng.randrange(5), rng.randrange(9))
        created_at = at(20 * rng.randrange(-9, 30))
        row = (*ids, created_at, rng.choice(names), prefix + rng.choice(bodies))
        return tuple(None if rng.random() < 0.03 else value for value in row)

    rows = [make_random_post() for _ in range(900)]
    traced = trace_reposts(make_df(spark, rows + rows[:50], SCHEMA)).rows
    expected = reference_traced_reposts(rows)
    assert_rows_equal(traced, expected)
    assert_rows_equal(cascade_sizes(traced), reference_cascade_sizes(expected))


def test_peaks_count_distinct_ids_across_hour_boundaries(spark):
    rng = random.Random(6)
    traced = {
        (
            rng.randrange(25),
            rng.randrange(9),
            at(5 * rng.randrange(70)),
            rng.randrange(20),
        )
        for _ in range(600)
    }
    traced_df = make_df(spark, traced, TRACED_SCHEMA)
    assert_rows_equal(cascade_sizes(traced_df), reference_cascade_sizes(traced))
    with pytest.raises(ValueError, match="peak"):
        cascade_sizes(traced_df, timedelta(0))
