"""Tests for components, k-cores, triangles, paths, centrality and communities."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tagweave.operators.graph import build_graph
from tagweave.operators.network import cores
from tagweave.operators.network.communities import communities
from tagweave.operators.network.components import connected_components
from tagweave.operators.network.cores import core_numbers
from tagweave.operators.network.pagerank import pagerank
from tagweave.operators.network.triangles import truss_edges
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    chain,
    clique,
    record_calls,
    make_edges_df,
    make_df,
    random_edges,
    collect_rows,
    star,
)

MIXED_GRAPH_EDGES = (
    random_edges(random.Random(5), 40, 260) + star(30) + chain(6) + [("c1", "v9")]
)


def reference_component_rows(graph):
    components = (
        (c, min(c), brute.size(brute.induced_subgraph(graph, c)))
        for c in brute.components(graph)
    )
    return [
        (vertex, label, len(members), m)
        for members, label, m in components
        for vertex in members
    ]


def reference_core_rows(graph):
    return [(v, len(graph[v]), core) for v, core in brute.core_numbers(graph).items()]


def assert_is_pagerank(result, graph):
    index = {vertex: i for i, vertex in enumerate(graph)}
    weighted_degrees = brute.degrees(graph)
    coefficients = np.eye(len(graph))
    for src, neighbours in graph.items():
        for dst, weight in neighbours.items():
            coefficients[index[dst], index[src]] -= (
                0.85 * weight / weighted_degrees[src]
            )
    exact_scores = np.linalg.solve(coefficients, np.full(len(graph), 0.15 / len(graph)))
    scores = dict(collect_rows(result))
    assert scores == pytest.approx(dict(zip(graph, exact_scores)), rel=0.005)
    assert sum(scores.values()) == pytest.approx(1)


def validate_and_compute_modularity(result, graph):
    """Assert that the communities are connected and partition the graph; return the modularity."""
    rows = collect_rows(result)
    groups = defaultdict(set)
    assert sorted(vertex for vertex, _ in rows) == sorted(graph)
    for vertex, label in rows:
        groups[label].add(vertex)
    for label, members in groups.items():
        assert label == min(members)
        assert list(brute.components(brute.induced_subgraph(graph, members))) == [
            members
        ]
    modularity = brute.modularity(graph, groups.values())
    assert modularity >= brute.modularity(graph, brute.components(graph)) - 1e-12
    return modularity


def test_components_of_a_long_chain(spark, as_if_large):
    edges = chain(3000) + star(500) + clique(2)
    result = connected_components(build_graph(make_edges_df(spark, edges)))
    assert_rows_equal(result, reference_component_rows(brute.graph_of(edges)))


def test_core_numbers_without_broadcasts(spark, as_if_large):
    result = core_numbers(build_graph(make_edges_df(spark, MIXED_GRAPH_EDGES)))
    assert_rows_equal(result, reference_core_rows(brute.graph_of(MIXED_GRAPH_EDGES)))


def test_core_numbers_when_degree_far_exceeds_coreness(spark):
    edges = random_edges(random.Random(2), 300, 9000)
    result = core_numbers(build_graph(make_edges_df(spark, edges)))
    assert_rows_equal(result, reference_core_rows(brute.graph_of(edges)))


def test_core_numbers_converge_quickly_on_long_chains(spark, monkeypatch):
    edges = (
        clique(4)
        + clique(3, "b")
        + [edge for prefix in "pqrs" for edge in chain(200, prefix)]
    )
    edges += [
        ("a1", "p1"),
        ("p90", "twig"),
        ("a2", "q1"),
        ("b1", "q200"),
        ("r1", "r200"),
    ]
    h_index_calls = record_calls(monkeypatch, cores, "_h_index_bounds")
    result = core_numbers(build_graph(make_edges_df(spark, edges)))
    assert_rows_equal(result, reference_core_rows(brute.graph_of(edges)))
    assert len(h_index_calls) <= cores.CHAIN_PASSES + 2


@pytest.mark.parametrize("min_support", [1, 4, 30])
def test_truss_edges_with_custom_min_support(spark, as_if_large, min_support):
    result = truss_edges(make_edges_df(spark, MIXED_GRAPH_EDGES), min_support)
    assert_rows_equal(
        result, brute.truss(brute.graph_of(MIXED_GRAPH_EDGES), min_support)
    )


def test_pagerank_converges_on_bipartite_graph(spark):
    weights = {edge: 1 + 1000 * (i % 2) for i, edge in enumerate(star(40) + chain(9))}
    rows = [(*sorted(edge), weight) for edge, weight in weights.items()]
    edges = make_df(spark, rows, "src string, dst string, weight bigint")
    assert_is_pagerank(pagerank(edges), brute.graph_of(weights, weights))


def test_communities_match_cliques_in_ring_of_cliques(spark):
    ring = [(f"{a}1", f"{b}2") for a, b in zip("abcde", "bcdea")]
    edges = ring + [edge for prefix in "abcde" for edge in clique(6, prefix)]
    expected = [
        (f"{prefix}{i}", f"{prefix}1") for prefix in "abcde" for i in range(1, 7)
    ]
    assert_rows_equal(communities(make_edges_df(spark, edges)), expected)


def test_community_modularity_is_at_least_component_modularity(spark):
    edges = (
        [(f"x{i}", f"y{j}") for i in range(5) for j in range(5)] + clique(6) + chain(9)
    )
    early_stop_result = communities(make_edges_df(spark, edges), sweeps=1, min_gain=2)
    validate_and_compute_modularity(early_stop_result, brute.graph_of(edges))


def test_communities_do_not_depend_on_partitioning(spark, request):
    expected = collect_rows(communities(make_edges_df(spark, MIXED_GRAPH_EDGES)))
    request.getfixturevalue("as_if_large")
    assert_rows_equal(
        communities(make_edges_df(spark, MIXED_GRAPH_EDGES[::-1]).repartition(5)),
        expected,
    )
