"""Tests for shuffle volume and skew when merging candidate tag lists for many subjects."""

from tagweave.operators.learning import associations
from tests.support import (
    assert_rows_equal,
    record_calls,
    make_df,
    collect_rows,
    get_shuffle_metrics,
)


def make_shared_list_inputs(spark, n_known):
    """Build the model and known-tag DataFrames for 200 subjects.

    The model has ten identical candidate lists and one low-strength list. Every subject
    matches all the lists and already has the top ``n_known`` tags of the identical ones.
    """
    model = [(f"v{via}", f"t{i}", 1 / (i + 1)) for via in range(10) for i in range(300)]
    model += [("v10", f"weak{i}", 1 / 15) for i in range(3)]
    known_tags = [
        (subject, f"v{via}", 1.0) for subject in range(200) for via in range(11)
    ]
    known_tags += [
        (subject, f"t{i}", None) for subject in range(200) for i in range(n_known)
    ]
    return (
        make_df(spark, model, "via string, tag string, strength double"),
        make_df(
            spark, known_tags, "subject int, tag string, affinity double"
        ).repartition(8),
    )


def test_candidates_that_cannot_reach_top_k_are_not_shuffled(spark, monkeypatch):
    checkpoint_calls = record_calls(monkeypatch, associations, "checkpoint")
    result = associations.suggest_tags(
        *make_shared_list_inputs(spark, n_known=8), limit=3
    )
    assert_rows_equal(
        result,
        [(s, i, f"t{7 + i}", 1 / (8 + i)) for s in range(200) for i in (1, 2, 3)],
    )
    first_pass, second_pass = (
        df for (df,) in checkpoint_calls if "position" in df.columns
    )
    assert max(get_shuffle_metrics(first_pass, "shuffleRecordsWritten")) < 2000
    assert max(get_shuffle_metrics(second_pass, "shuffleRecordsWritten")) < 25_000


def test_partitions_scale_with_candidates_and_split_skewed_subject(spark, monkeypatch):
    model, known_tags = make_shared_list_inputs(spark, n_known=0)
    hot_subject_tags = spark.range(200).selectExpr("0", "concat('t', id + 50)", "1D")
    expected = collect_rows(
        associations.suggest_tags(model, known_tags.union(hot_subject_tags), limit=3)
    )
    monkeypatch.setattr(associations, "TASK_OFFERS", 1000)
    top_k_calls = record_calls(monkeypatch, associations, "_best")
    assert_rows_equal(
        associations.suggest_tags(model, known_tags.union(hot_subject_tags), limit=3),
        expected,
    )
    for (candidates, *_), max_rows in zip(top_k_calls, (2000, 100), strict=True):
        partition_sizes = (
            candidates.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in collect_rows(partition_sizes)) <= max_rows
