"""Tests that sketch-based estimates stay within their documented error bounds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import rand

from tagweave.operators import sketches
from tagweave.plans import estimates
from tests import brute_force as brute
from tests.support import parametrize_query, make_posts_df, collect_rows


def assert_close_counts(estimated, exact):
    """Assert that all estimates are within max(15%, 2), and 95% of them within max(5%, 1)."""
    assert estimated.keys() == exact.keys()
    errors = [
        (abs(estimated[key] - true_count), true_count)
        for key, true_count in exact.items()
    ]
    assert all(
        error <= max(0.15 * true_count, 2) if true_count else error == 0
        for error, true_count in errors
    )
    assert sum(
        error <= max(0.05 * true_count, 1) for error, true_count in errors
    ) >= 0.95 * len(errors)


def assert_heavy_pairs(result, tag_sets):
    exact = Counter(pair for tags in tag_sets for pair in combinations(sorted(tags), 2))
    total = exact.total()
    reported = {(src, dst): n for src, dst, n in collect_rows(result)}
    assert (
        reported.keys()
        >= {pair for pair, n in exact.items() if n >= 0.0005 * total}
        != set()
    )
    for pair, frequency in reported.items():
        assert exact[pair] >= 0.0003 * total
        assert abs(frequency - exact[pair]) <= 0.0001 * total


@parametrize_query(estimates.approx_tag_stats)
def test_approx_tag_stats(result, data_dir):
    posts = brute.read_posts(data_dir)
    rows = collect_rows(result)
    for column_index, field in [(1, "post_id"), (2, "user_id")]:
        exact = {tag: len(ids) for tag, ids in brute.ids_by_tag(posts, field).items()}
        assert_close_counts({row[0]: row[column_index] for row in rows}, exact)


def test_approx_tag_stats_at_high_cardinality(spark):
    posts = spark.range(400_000).selectExpr(
        "id AS post_id", "id DIV 40 AS user_id", "array(string(id % 20)) AS tags"
    )
    rows = collect_rows(sketches.approx_tag_stats(posts))
    assert_close_counts(
        {tag: n for tag, n, _ in rows}, {str(i): 20_000 for i in range(20)}
    )
    assert_close_counts(
        {tag: n for tag, _, n in rows}, {str(i): 10_000 for i in range(20)}
    )


@parametrize_query(estimates.approx_watchlist_reach)
def test_approx_watchlist_reach(result, data_dir):
    watchlists = brute.read_watchlists(data_dir)
    daily_users = defaultdict(set)
    for post in brute.read_posts(data_dir):
        if post.user_id is not None and post.row["created_at"]:
            for list_id in (
                watchlist_id
                for watchlist_id, tags in watchlists.items()
                if tags & post.tags
            ):
                daily_users[list_id, post.row["created_at"].date()].add(post.user_id)
    seen_users = defaultdict(set)
    cumulative_reach = {}
    for list_id, day in sorted(daily_users):
        seen_users[list_id] |= daily_users[list_id, day]
        cumulative_reach[list_id, day] = len(seen_users[list_id])
    rows = collect_rows(result)
    assert_close_counts(
        {row[:2]: row[2] for row in rows}, {k: len(v) for k, v in daily_users.items()}
    )
    assert_close_counts({row[:2]: row[3] for row in rows}, cumulative_reach)


@parametrize_query(estimates.approx_two_hop_reach)
def test_approx_two_hop_reach(result, data_dir):
    graph = brute.read_stored_graph(data_dir)
    exact = {
        v: len(set(graph[v]).union(*(graph[u] for u in graph[v]))) - 1 for v in graph
    }
    rows = collect_rows(result)
    assert all(reach >= degree == len(graph[vertex]) for vertex, degree, reach in rows)
    assert_close_counts({vertex: reach for vertex, _, reach in rows}, exact)


@parametrize_query(estimates.approx_heavy_pairs)
def test_approx_heavy_pairs(result, data_dir):
    tag_sets = [post.tags for post in brute.read_posts(data_dir)]
    assert_heavy_pairs(result, tag_sets)


def test_approx_heavy_pairs_beyond_sketch_capacity(spark):
    rng = random.Random(4)
    tag_lists = [
        [f"rare{rng.randrange(10**6)}" for _ in range(20)] for _ in range(2000)
    ]
    tag_lists += [["often", f"with{i}"] for i in range(40) for _ in range(10 * i)]
    posts = make_posts_df(spark, [(None, None, tags) for tags in tag_lists]).orderBy(
        rand(1)
    )
    assert_heavy_pairs(
        sketches.approx_heavy_pairs(posts.repartition(3)), map(set, tag_lists)
    )


@parametrize_query(estimates.approx_graph_quantiles)
def test_approx_graph_quantiles(result, data_dir):
    graph = brute.weighted_tag_graph(brute.read_posts(data_dir))
    measures = {
        "degree": [len(neighbours) for neighbours in graph.values()],
        "weight": [graph[src][dst] for src, dst in brute.sorted_edges(graph)],
    }
    rows = collect_rows(result)
    assert {row[:2] for row in rows} == {
        (m, p) for m in measures for p in (500, 900, 990, 999)
    }
    for measure, permille, n_values, estimate in rows:
        values = measures[measure]
        assert n_values == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (permille + 0.5) / 1000 * n_values
        )
        assert (
            sum(value <= estimate for value in values)
            >= (permille - 0.5) / 1000 * n_values
        )
