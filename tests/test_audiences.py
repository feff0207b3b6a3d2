"""Tests that candidate generation for similar audiences scales at most linearly."""

import random

from tagweave.operators import audiences
from tests.support import (
    assert_rows_equal,
    record_calls,
    make_posts_df,
    collect_rows,
    get_shuffle_metrics,
)


def test_users_are_shuffled_once_not_per_band(spark, monkeypatch):
    users = spark.range(0, 4000, numPartitions=8).selectExpr(
        "string(id % 500) AS tag", "id AS user_id", "8L AS size"
    )
    store_calls = record_calls(monkeypatch, audiences, "store")
    audiences.find_audience_candidates(users, threshold=0.5, recall=0.995)
    assert sum(get_shuffle_metrics(store_calls[0][0], "shuffleRecordsWritten")) == 4000


def test_user_in_every_audience_yields_few_candidate_pairs(spark):
    users = spark.range(50_000).selectExpr(
        "string(id DIV 5) AS tag", "if(id % 5 = 0, 0, id) AS user_id", "5L AS size"
    )
    assert (
        audiences.find_audience_candidates(users, threshold=0.5, recall=0.995).count()
        < 10_000
    )


def test_chunking_and_skew_splitting_preserve_pairs(spark, monkeypatch):
    rng = random.Random(4)
    rows = [
        (None, u, [f"t{i}"])
        for i in range(60)
        for u in rng.sample(range(14), 5 + i % 6)
    ]
    expected = collect_rows(
        audiences.find_similar_audience_tags(make_posts_df(spark, rows))
    )
    monkeypatch.setattr(audiences, "CROWD_TAGS", 1)
    monkeypatch.setattr(audiences, "PIECE_USERS", 8)
    assert_rows_equal(
        audiences.find_similar_audience_tags(make_posts_df(spark, rows)), expected
    )
    assert len(expected) > 100
