"""Tests for triangle counting: correctness on dirty edge lists and shuffled column types."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tagweave.operators.edge_lists import to_simple_edges
from tagweave.operators.network import triangles
from tests.support import (
    assert_rows_equal,
    clique,
    record_calls,
    make_edges_df,
    make_df,
    random_edges,
    star,
)


@pytest.mark.parametrize("large", [False, True])
def test_counts_are_exact_with_nulls_self_loops_and_duplicates(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    edges = (
        random_edges(random.Random(2), 30, 150)
        + clique(6)
        + star(9)
        + [("", "a1"), ("", "a2")]
    )
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    expected = []
    for vertex, neighbours in adjacency.items():
        is_triangle = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        clustering = sum(is_triangle) / len(is_triangle) if is_triangle else None
        expected.append((vertex, len(neighbours), sum(is_triangle), clustering))

    dirty_edges = [
        (None, "a1"),
        ("a1", None),
        ("a1", "a1"),
        *edges[:20],
        *(e[::-1] for e in edges[::2]),
    ]
    edges_df = make_df(
        spark,
        [(*e, None) for e in edges + dirty_edges],
        "src string, dst string, weight bigint",
    )
    assert_rows_equal(triangles.triangle_counts(to_simple_edges(edges_df)), expected)


def test_successor_join_uses_only_integer_ids(spark, monkeypatch):
    join_calls = record_calls(monkeypatch, triangles, "lookup_join")
    triangles.triangle_counts(make_edges_df(spark, clique(4)))
    [(arcs, successors, _)] = join_calls
    assert {dtype for _, dtype in arcs.dtypes + successors.rows.dtypes} == {
        "bigint",
        "array<bigint>",
    }
