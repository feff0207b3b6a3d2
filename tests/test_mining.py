"""Tests for peeling, trimming and topic extraction on small graphs."""

import random
from functools import partial
from itertools import product

import pytest

from tagweave.operators.graph import explode_endpoints
from tagweave.operators.mining import trimming
from tagweave.operators.mining.peeling import densest_subgraph, epsilon_sweep
from tagweave.operators.mining.refinement import (
    densest_by_min_degree,
    near_optimal_densest,
)
from tagweave.operators.mining.topics import (
    MiningSettings,
    dense_subgraphs,
    overlapping_subgraphs,
)
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    chain,
    clique,
    make_edges_df,
    make_df,
    make_keyed_edges_df,
    random_edges,
    collect_rows,
    side_by_side,
    star,
)


def joined(extra_vertices, n):
    return [(vertex, f"a{i}") for vertex in extra_vertices for i in range(1, n + 1)]


# Each case holds an edge list and the hand-computed (vertex count, edge count) of each topic.
GRAPH_CASES = {
    "one_edge": (clique(2), []),
    "triangle": (clique(3), [(3, 3)]),
    "lollipop": (clique(5) + [("a1", "c1")] + chain(3), [(5, 10), (3, 2)]),
    "three_cliques": (
        clique(8) + clique(5, "b") + clique(3, "c"),
        [(8, 28), (5, 10), (3, 3)],
    ),
    "twins": (clique(4) + clique(4, "b"), [(8, 12)]),
    "earlier_state_wins": (clique(5) + joined("t", 2), [(6, 12)]),
    "later_state_wins_a_tie": (
        clique(5)
        + [(f"t{i}", f"a{(i + d) % 5 + 1}") for i in range(5) for d in (0, 1)],
        [(5, 10)],
    ),
    "isolated_hub_in_last_state": (clique(11) + star(30), [(12, 55)]),
    "only_an_edge_remains": (clique(6) + clique(2, "b"), [(6, 15)]),
    "an_edge_and_a_loner_remain": (
        clique(6) + joined("t", 1) + clique(2, "b"),
        [(6, 15), (2, 1)],
    ),
    "cap_met": (clique(15) + joined("x", 13), [(15, 105)]),
    "cap_undershot": (clique(14) + joined("xy", 12), [(14, 91)]),
    "cap_refused": (clique(13) + joined("xyz", 11), [(16, 111)]),
    "all_degrees_tie": (clique(20), [(20, 190)]),
}
# The second peeling state beats the third only because its isolated vertex is not counted.
ASYMMETRIC_EDGES = [
    tuple(edge) for edge in "01 02 03 06 07 13 15 25 26 56".split()
] + star(4)


def random_graphs(count, max_vertices, seed):
    rng = random.Random(seed)
    sizes = (rng.randint(4, max_vertices) for _ in range(count))
    return {
        f"g{i}": random_edges(rng, n, n * rng.randint(1, 7))
        for i, n in enumerate(sizes)
    }


def reference_rows_per_graph(graphs, build_rows):
    return [
        (name, *row)
        for name, edges in graphs.items()
        for row in build_rows(brute.graph_of(edges))
    ]


@pytest.fixture(scope="module")
def graphs():
    case_graphs = {name: edges for name, (edges, _) in GRAPH_CASES.items()}
    return {
        **case_graphs,
        "asymmetric": ASYMMETRIC_EDGES,
        "star": star(9),
        **random_graphs(150, 70, seed=1),
    }


@pytest.fixture(scope="module")
def topics(spark, graphs):
    return dense_subgraphs(make_keyed_edges_df(spark, graphs), keys=["graph"])


def test_topic_sizes_match_hand_computed_values(topics):
    sizes = topics.summary().select("graph", "rank", "n", "m")
    expected = [
        (name, i, *size)
        for name in GRAPH_CASES
        for i, size in enumerate(GRAPH_CASES[name][1])
    ]
    assert_rows_equal(
        [row for row in collect_rows(sizes) if row[0] in GRAPH_CASES], expected
    )


def test_best_state_uses_sequential_comparison_not_global_maximum(topics):
    first_topic = topics.members().where("graph = 'asymmetric' AND rank = 0")
    assert {row.id for row in first_topic.collect()} == set("01256")


def test_members_match_reference(topics, graphs):
    assert_rows_equal(
        topics.members(),
        reference_rows_per_graph(graphs, lambda g: brute.member_rows(brute.mine(g))),
    )


def test_edges_match_reference(topics, graphs):
    def build_edge_rows(graph):
        return [
            (i, *e)
            for i, t in enumerate(brute.mine(graph))
            for e in brute.sorted_edges(t.graph)
        ]

    assert_rows_equal(topics.edges(), reference_rows_per_graph(graphs, build_edge_rows))


def test_trace_matches_reference(topics, graphs):
    assert_rows_equal(
        topics.trace(),
        reference_rows_per_graph(graphs, lambda g: brute.trace_rows(brute.mine(g))),
    )


def test_exits_match_reference(topics, graphs):
    eligible_graphs = {name: edges for name, edges in graphs.items() if len(edges) > 1}
    assert_rows_equal(
        topics.extractions[0].exits(),
        reference_rows_per_graph(eligible_graphs, brute.exit_rows),
    )


def test_summary_matches_reference(topics, graphs):
    assert_rows_equal(
        topics.summary(),
        reference_rows_per_graph(graphs, lambda g: brute.summary_rows(brute.mine(g))),
    )


def test_summary_does_not_scan_edge_files(topics):
    edge_files = set(topics.graph_edges().inputFiles())
    assert edge_files <= set(topics.trace().inputFiles())
    assert edge_files.isdisjoint(topics.summary().inputFiles())


def test_unkeyed_graphs_match_reference(spark, graphs):
    def check(name):
        members = dense_subgraphs(make_edges_df(spark, graphs[name])).members()
        assert_rows_equal(
            members, brute.member_rows(brute.mine(brute.graph_of(graphs[name])))
        )

    side_by_side(check, [*GRAPH_CASES, "asymmetric", "star"])


def test_empty_graph_has_no_topics(spark):
    topics = dense_subgraphs(make_edges_df(spark, []))
    for result in (topics.members(), topics.edges(), topics.trace(), topics.summary()):
        assert_rows_equal(result, [])


def test_custom_settings_match_reference(spark, graphs):
    def check(settings):
        edges = make_keyed_edges_df(spark, graphs)
        members = dense_subgraphs(edges, MiningSettings(*settings), ["graph"]).members()
        expected = reference_rows_per_graph(
            graphs, lambda graph: brute.member_rows(brute.mine(graph, *settings))
        )
        assert_rows_equal(members, expected)

    side_by_side(check, [(2, 0.0, 1), (2, 0.7, None)])


@pytest.mark.parametrize(
    "bad",
    [{"epsilon": -0.1}, {"epsilon": float("nan")}, {"topics": 0}, {"max_nodes": 0}],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        MiningSettings(**bad)


def test_large_graph_code_path_matches_reference(spark, as_if_large):
    graphs = {"ties": clique(20), **random_graphs(12, 30, seed=2)}
    topics = dense_subgraphs(
        make_keyed_edges_df(spark, graphs), MiningSettings(1, 0.1, 8), ["graph"]
    )
    mine = partial(brute.mine, topics=1, max_nodes=8)
    assert_rows_equal(
        topics.members(),
        reference_rows_per_graph(graphs, lambda graph: brute.member_rows(mine(graph))),
    )
    assert_rows_equal(
        topics.trace(),
        reference_rows_per_graph(graphs, lambda graph: brute.trace_rows(mine(graph))),
    )
    assert_rows_equal(
        topics.summary(),
        reference_rows_per_graph(graphs, lambda graph: brute.summary_rows(mine(graph))),
    )
    assert topics.extractions[0].trimming.passes


def test_cap_counts_and_removes_isolated_vertices(spark):
    edges = make_keyed_edges_df(spark, {"roomy": clique(3), "full": clique(4)})
    isolated = make_df(
        spark, [("roomy", "x"), ("full", "x"), ("bare", "x")], "graph string, id string"
    )
    vertices = explode_endpoints(edges, ["graph"]).distinct().union(isolated)
    result = trimming.cap_subgraphs(vertices, edges, 4, ["graph"]).where("id = 'x'")
    assert_rows_equal(result, [("roomy", "x", 0), ("bare", "x", 0)])


def test_overlapping_topics_share_a_vertex_but_no_edge(spark):
    edges = clique(9) + clique(3, "b") + [("a1", f"b{i}") for i in (1, 2, 3)] + star(1)
    members = collect_rows(overlapping_subgraphs(make_edges_df(spark, edges)))
    assert {(rank, degree) for rank, tag, degree in members if tag == "a1"} == {
        (0, 8),
        (1, 3),
    }
    assert {tag for rank, tag, _ in members if rank == 2} == {"hub", "hub-leaf0"}


def test_weights_change_the_densest_subgraph(spark):
    rows = [(*edge, 1) for edge in clique(5)] + [("x", "y", 50)]
    edges = make_df(spark, rows, "src string, dst string, weight bigint")
    assert_rows_equal(densest_subgraph(edges, weighted=True), [("x", 50), ("y", 50)])
    assert_rows_equal(densest_subgraph(edges), [(f"a{i}", 4) for i in range(1, 6)])


def test_many_iterations_do_not_stall_query_planning(spark):
    sweep = epsilon_sweep(make_edges_df(spark, chain(60)), [0, 1])
    assert_rows_equal(
        sweep, [(0.0, 30, 1, 60, 59, 59 / 60), (1.0, 1, 1, 60, 59, 59 / 60)]
    )


def test_approximation_guarantees_hold_against_exact_optimum(spark):
    def check(case):
        (algorithm, ratio), seed = case
        edges = random_edges(random.Random(seed), 13, 16 + 8 * seed)
        graph = brute.graph_of(edges)
        members = dict(collect_rows(algorithm(make_edges_df(spark, edges))))
        assert members == brute.degrees(brute.induced_subgraph(graph, members))
        assert brute.density(
            brute.induced_subgraph(graph, members)
        ) >= ratio * brute.optimal_density(graph)

    guarantees = [
        (partial(near_optimal_densest, ratio=0.97), 0.97),
        (densest_by_min_degree, 1 / 2),
        (densest_subgraph, 1 / 2.2),
    ]
    side_by_side(check, product(guarantees, range(4)))


def test_pruning_does_not_change_min_degree_peeling(spark, graphs):
    def check(name):
        _, expected = brute.best_state(
            brute.min_degree_states(brute.graph_of(graphs[name]))
        )
        result = densest_by_min_degree(make_edges_df(spark, graphs[name]))
        assert_rows_equal(result, brute.degrees(expected).items())

    side_by_side(
        check, ["one_edge", "star", "later_state_wins_a_tie", "g0", "g1", "g2"]
    )


def test_near_optimal_finds_subgraph_missed_by_degree_peeling(spark):
    bipartite_edges = [(f"h{i}", f"leaf{j}") for i in range(3) for j in range(60)]
    clique_edges = [edge for i in range(40) for edge in clique(5, f"k{i}-")]
    degrees = dict(
        collect_rows(
            near_optimal_densest(make_edges_df(spark, bipartite_edges + clique_edges))
        )
    )
    assert sum(degrees.values()) / 2 / len(degrees) >= 0.9 * 180 / 63
