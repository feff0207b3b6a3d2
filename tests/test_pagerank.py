"""Tests for data movement across PageRank iterations."""

import pytest

from tagweave.operators import graph
from tagweave.operators.network.pagerank import pagerank
from tests.support import record_calls, make_edges_df, collect_rows, star


def test_pagerank_joins_edges_once_regardless_of_iteration_count(spark, monkeypatch):
    join_calls = record_calls(monkeypatch, graph, "lookup_join")
    edges = make_edges_df(spark, star(1500)).selectExpr("*", "2 AS weight")
    scores = dict(collect_rows(pagerank(edges, damping=0.5)))
    hub_score = (1 + 0.5 * 1500) / 1.5 / 1501
    assert scores.pop("hub") == pytest.approx(hub_score, rel=0.005)
    assert list(scores.values()) == pytest.approx(
        [(1 - hub_score) / 1500] * 1500, rel=0.005
    )
    assert len(join_calls) == 2
