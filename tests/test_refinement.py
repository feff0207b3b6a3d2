"""Tests for broadcast sizes during minimum-degree peeling of large graphs."""

from pyspark.sql import functions as F

from tagweave.operators.mining import refinement, stretches
from tagweave.operators.mining.trimming import cap_subgraphs
from tagweave.sources import scratch
from tests.support import (
    assert_rows_equal,
    chain,
    clique,
    record_calls,
    make_edges_df,
    star,
)


def test_low_degree_vertices_are_pruned_before_peeling_is_partitioned(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "TASK_LOAD", 2000)
    monkeypatch.setattr(refinement, "_PROBED_VERTICES", 50)
    sparse_edges = [edge for i in range(200) for edge in clique(5, f"k{i}-")]
    edges = make_edges_df(spark, clique(20) + sparse_edges + chain(4) + [("a1", "c1")])
    broadcast_calls = record_calls(monkeypatch, F, "broadcast")
    assert_rows_equal(
        refinement.densest_by_min_degree(edges), [(f"a{i}", 19) for i in range(1, 21)]
    )
    assert max(df.count() for (df,) in broadcast_calls) < 100


def test_trimming_passes_do_not_broadcast_large_vertex_lists(spark, monkeypatch):
    monkeypatch.setattr(stretches, "TASK_LOAD", 500)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100_000)
    row_counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: row_counts.append(df.count()) or broadcast(df)
    )
    edges = make_edges_df(spark, clique(6) + star(600, "a1"))
    result = cap_subgraphs(edges.selectExpr("src AS id"), edges, max_nodes=5)
    assert_rows_equal(result, [(f"a{i}", 5) for i in range(1, 7)])
    assert max(row_counts) < 100
