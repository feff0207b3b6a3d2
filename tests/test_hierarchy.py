"""Tests for the k-core hierarchy against a connected components search at each level."""

import random

from tagweave.jobs.topic_tables import write_hierarchy
from tagweave.operators.network.hierarchy import core_hierarchy
from tests import brute_force as brute
from tests.support import assert_rows_equal, chain, clique, make_edges_df, side_by_side


def reference_nested_cores(graph):
    """Return the expected group rows and member rows of the k-core hierarchy."""
    core_numbers, groups, innermost_group = brute.core_numbers(graph), [], {}
    for level in sorted(set(core_numbers.values())):
        core = brute.induced_subgraph(
            graph, (vertex for vertex in graph if core_numbers[vertex] >= level)
        )
        for component in brute.components(core):
            if n_at_level := sum(core_numbers[vertex] == level for vertex in component):
                group_id = min(component)
                n = len(component)
                m = brute.size(brute.induced_subgraph(core, component))
                groups.append(
                    (
                        level,
                        group_id,
                        n,
                        m,
                        m / n,
                        n_at_level,
                        *innermost_group.get(group_id, (None, None)),
                    )
                )
                innermost_group |= dict.fromkeys(component, (level, group_id))
    return groups, [(vertex, *group) for vertex, group in innermost_group.items()]


def assert_nested_cores(spark, seed):
    """Check the hierarchy of mixed-size cliques and a chain, sparsely linked by random edges."""
    rng = random.Random(seed)
    edges = [
        edge for i in range(14) for edge in clique(rng.randrange(2, 9), f"q{i}-")
    ] + chain(9)
    vertices = sorted(brute.graph_of(edges))
    graph = brute.graph_of(
        edges + [rng.sample(vertices, 2) for _ in range(10 + 12 * seed)]
    )
    hierarchy = core_hierarchy(make_edges_df(spark, brute.sorted_edges(graph)))
    groups, members = reference_nested_cores(graph)
    assert_rows_equal(hierarchy.groups, groups)
    assert_rows_equal(hierarchy.members, members)


def test_linked_cliques_share_parent_group(spark, tmp_path, as_if_large):
    edges = [
        *clique(4),
        *clique(5, "b"),
        ("a1", "link"),
        ("b1", "link"),
        ("a2", "z"),
        ("x", "y"),
    ]
    hierarchy = write_hierarchy(make_edges_df(spark, edges), str(tmp_path))
    groups = [
        (1, "x", 2, 1, 1 / 2, 2, None, None),
        (1, "a1", 11, 19, 19 / 11, 1, None, None),
        (2, "a1", 10, 18, 18 / 10, 1, 1, "a1"),
        (3, "a1", 4, 6, 6 / 4, 4, 2, "a1"),
        (4, "b1", 5, 10, 10 / 5, 5, 2, "a1"),
    ]
    assert_rows_equal(hierarchy.groups, groups)
    members = spark.read.parquet(f"{tmp_path}/members").where(
        "id IN ('a4', 'b2', 'link', 'z')"
    )
    assert_rows_equal(
        members, [("a4", 3, "a1"), ("b2", 4, "b1"), ("link", 2, "a1"), ("z", 1, "a1")]
    )


def test_matches_reference_on_random_graphs(spark):
    side_by_side(lambda seed: assert_nested_cores(spark, seed), range(4))
