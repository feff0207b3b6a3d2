"""Tests for label propagation, which starts on the full graph and then follows a small frontier."""

from tagweave.operators.learning import themes
from tests.support import (
    chain,
    clique,
    record_calls,
    make_edges_df,
    make_df,
    collect_rows,
)


def test_only_small_frontiers_are_joined_to_edges(spark, monkeypatch):
    edges = make_edges_df(spark, clique(12) + chain(7) + [("a1", "c1")])
    labels = [("a1", "red", 0), ("a2", "blue", 1), ("a3", "blue", 2)]
    join_calls = record_calls(monkeypatch, themes, "to_neighbours")
    result = themes.classify_tags(
        edges, make_df(spark, labels, "tag string, theme string, fold int")
    )
    predicted = dict(collect_rows(result.drop("given_theme")))
    assert {predicted[f"c{i}"] for i in range(1, 8)} == {"red"}
    assert {predicted[f"a{i}"] for i in (1, *range(4, 13))} == {"blue"}
    assert max(frontier.count for _, frontier in join_calls) <= len(labels)
