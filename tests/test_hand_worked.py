"""Hand-computed cases with ties and nulls for operators that are tested against SQL elsewhere."""

from datetime import UTC, date, datetime

from tagweave.operators import backbone, edge_lists, graph_stats, watchlists
from tagweave.operators.graph import build_graph, degrees
from tagweave.operators.network.triangles import triangle_counts
from tagweave.operators.tag_stats import tag_spellings
from tagweave.operators.trends import trending_tags
from tests.support import (
    assert_rows_equal,
    clique,
    make_edges_df,
    make_df,
    make_posts_df,
)

WEIGHTED_EDGE_SCHEMA = "src string, dst string, weight bigint"
TIMED_POST_SCHEMA = (
    "created_at timestamp, post_id bigint, user_id bigint, tags array<string>"
)


def at(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def make_kite_graph(spark):
    """Build a 4-clique with one pendant vertex and two isolated vertices (7 vertices, 7 edges)."""
    isolated_vertices = make_df(
        spark, [("x", None), ("y", "Y")], "id string, label string"
    )
    return build_graph(
        make_edges_df(spark, [*clique(4), ("a1", "tail")]), isolated_vertices
    )


def make_watchlist_members(spark):
    rows = [(1, "A"), (1, "a"), (1, "b"), (1, None), (2, "unused")]
    return watchlists.watchlist_members(
        make_df(spark, rows, "list_id bigint, tag string")
    )


def test_low_and_minimum_degrees(spark):
    graph = make_kite_graph(spark)
    vertices = degrees(graph.edges, graph.vertices)
    low_degree_rows = [("x", 0, True), ("y", 0, True), ("tail", 1, False)]
    assert_rows_equal(graph_stats.low_degree_vertices(vertices), low_degree_rows)
    threshold_rows = [(f"a{i}", 3, False) for i in (2, 3, 4)]
    assert_rows_equal(
        graph_stats.low_degree_vertices(vertices, 0.5), low_degree_rows + threshold_rows
    )
    assert_rows_equal(graph_stats.min_degree_vertices(vertices), [("x", 0), ("y", 0)])


def test_degree_distribution(spark):
    expected = [
        (0, 2, 1.0, None),
        (1, 1, 5 / 7, 4.0),
        (3, 3, 4 / 7, 10 / 3),
        (4, 1, 1 / 7, 2.5),
    ]
    assert_rows_equal(graph_stats.degree_distribution(make_kite_graph(spark)), expected)


def test_triangles_and_clustering(spark):
    clique_rows = [(f"a{i}", 3, 3, 1.0) for i in (2, 3, 4)]
    expected = [("a1", 4, 3, 0.5), *clique_rows, ("tail", 1, 0, None)]
    assert_rows_equal(triangle_counts(make_kite_graph(spark).edges), expected)


def test_edge_difference_and_intersection(spark):
    stored_edges = [
        ("b", "a", 2),
        ("a", "b", 7),
        ("a", "c", None),
        ("c", "d", 1),
        ("e", "e", 1),
    ]
    new_edges = [
        ("a", "b", 3),
        ("c", "a", 4),
        ("C", "d", 1),
        ("e", "e", 1),
        (None, "d", 1),
    ]
    edge_dfs = [
        edge_lists.to_simple_edges(make_df(spark, rows, WEIGHTED_EDGE_SCHEMA))
        for rows in (stored_edges, new_edges)
    ]
    assert_rows_equal(edge_lists.edge_difference(*edge_dfs), [("c", "d", 1)])
    shared_edges = [("a", "b", 7, 3, -4), ("a", "c", None, 4, None)]
    assert_rows_equal(edge_lists.edge_intersection(*edge_dfs), shared_edges)


def test_spellings_rank_by_user_count_then_code_point(spark):
    rows = [
        (1, 1, ["ml", "ml"]),
        (2, 1, ["ml"]),
        (3, 2, ["ML"]),
        (4, None, ["Ml", "anon"]),
    ]
    expected = [("ml", "ML", 1, 3), ("anon", "anon", 0, 1)]
    assert_rows_equal(tag_spellings(make_posts_df(spark, rows)), expected)


def test_trends_compare_with_previous_calendar_day(spark):
    rows = [
        (at(1, 23, 59), 0, 1, ["up", "gap"]),
        (None, 9, 1, ["up"]),
        (at(2), None, 1, ["b"]),
    ]
    rows += [(at(2), i, 1, ["up", "b", "A", "a"]) for i in (1, 2, 3, 3)]
    rows += [(at(3), i, 1, ["up", "gap"]) for i in (4, 5, 6)]
    day2, day3 = date(2024, 3, 2), date(2024, 3, 3)
    expected = [(day2, 1, "a", 3, 0, 4.0), (day2, 2, "b", 3, 0, 4.0)]
    expected += [(day2, 3, "up", 3, 1, 2.0), (day3, 1, "gap", 3, 0, 4.0)]
    assert_rows_equal(trending_tags(make_df(spark, rows, TIMED_POST_SCHEMA)), expected)


def test_watchlist_top_users(spark):
    rows = [
        (1, 9, ["a", "B"]),
        (1, 9, ["a"]),
        (2, 9, ["a"]),
        (3, 8, ["b"]),
        (4, 7, ["a", "z"]),
    ]
    posts = make_posts_df(spark, [*rows, (None, 8, ["a"]), (5, None, ["a"])])
    top_users = watchlists.watchlist_top_users(
        make_watchlist_members(spark), posts, limit=2
    )
    assert_rows_equal(top_users, [(1, 1, 9, 2, 2, 0.5), (1, 2, 7, 1, 1, 0.25)])


def test_watchlist_timeline(spark):
    rows = [
        (at(1, 0, 59), 1, 9, ["a", "b"]),
        (at(1, 1), 2, 9, ["A"]),
        (at(1, 1), None, 8, ["b"]),
    ]
    posts = make_df(
        spark,
        [*rows, (at(1, 5), 3, None, ["a"]), (None, 4, 7, ["a"])],
        TIMED_POST_SCHEMA,
    )
    expected = [
        (1, at(1, 0), 1, 1, 1, 1),
        (1, at(1, 1), 1, 2, 1, 2),
        (1, at(1, 5), 1, 0, 0, 2),
    ]
    assert_rows_equal(
        watchlists.watchlist_timeline(make_watchlist_members(spark), posts), expected
    )


def test_edge_significance_uses_more_significant_endpoint(spark):
    rows = [("a", "hub", 8), ("b", "hub", 1), ("c", "hub", 1), ("x", "y", 900)]
    assert_rows_equal(
        backbone.significant_edges(make_df(spark, rows, WEIGHTED_EDGE_SCHEMA)),
        [("a", "hub", 8, 0.04)],
    )


def test_single_author_edge_stats_ignore_null_users(spark):
    rows = [
        (1, 1, list("abc")),
        (2, 1, list("CB")),
        (3, 2, list("abd")),
        (4, None, list("ac")),
    ]
    expected = [(1, 2, 3, 2 / 3), (2, 2, 3, 2 / 3)]
    assert_rows_equal(
        backbone.single_author_edge_stats(make_posts_df(spark, rows)), expected
    )
