"""Tests for tag, pair and basic graph operators against hand-computed results."""

import random
from itertools import combinations

import pytest

from tagweave.operators import graph_stats, related
from tagweave.operators.audiences import find_similar_audience_tags
from tagweave.operators.cooccurrence import (
    compute_cooccurrence,
    generate_tag_pairs,
    top_pairs,
    weighted_tag_edges,
)
from tagweave.operators.graph import (
    build_graph,
    degrees,
    drop_isolated,
    label_edges,
    remove_vertices,
)
from tagweave.operators.itemsets import frequent_tag_sets
from tagweave.operators.posts import distinct_posts, tag_occurrences, tagged_posts
from tagweave.operators.related import related_tags
from tagweave.operators.tag_stats import tag_list_stats, tag_stats
from tagweave.plans import posts as queries
from tests.support import (
    SMALL_POSTS,
    assert_rows_equal,
    parametrize_query,
    clique,
    make_edges_df,
    make_df,
    make_posts_df,
    collect_rows,
    run_sql,
    star,
)


@pytest.fixture
def posts(spark):
    return make_posts_df(spark, SMALL_POSTS)


def test_duplicates_and_empty_lists_are_dropped_at_expected_steps(posts):
    steps = (tagged_posts, tag_list_stats, distinct_posts, tag_occurrences)
    assert [step(posts).count() for step in steps] == [8, 6, 8, 16]


def test_tag_stats(posts):
    expected = [
        ("data", 4, 3),
        ("echo", 1, 1),
        ("ml", 3, 3),
        ("solo", 1, 1),
        ("spark", 5, 3),
    ]
    assert_rows_equal(tag_stats(posts), expected)


def test_null_id_is_excluded_only_from_its_own_count(spark):
    posts = make_posts_df(spark, [(21, None, ["x", "y"]), (None, 10, ["x"])])
    assert_rows_equal(tag_stats(posts), [("x", 1, 1), ("y", 1, 0)])
    assert_rows_equal(
        compute_cooccurrence(posts), [("x", "y", 1, 1, 0), ("y", "x", 1, 1, 0)]
    )


def test_weights_count_distinct_lists_and_multiply_tag_frequencies(posts):
    edges = weighted_tag_edges(posts)
    assert_rows_equal(
        edges, [("data", "ml", 1), ("data", "spark", 3), ("ml", "spark", 3)]
    )
    expected_top_pairs = [
        (1, "data", "spark", 3),
        (2, "ml", "spark", 3),
        (3, "spark", "data", 3),
    ]
    assert_rows_equal(top_pairs(edges, 3), expected_top_pairs)


def test_edge_weight_with_many_duplicate_tags(spark):
    posts = make_posts_df(spark, [(1, 1, ["a", "B"] * 50_000 + ["b"])])
    assert_rows_equal(weighted_tag_edges(posts), [("a", "b", 50_000 * 50_001)])


@pytest.mark.parametrize("length", [128, 129, 300])
def test_long_tag_list_generates_each_pair_once(spark, length):
    tags = sorted(f"t{i}" for i in range(length))
    assert_rows_equal(
        generate_tag_pairs(make_posts_df(spark, [(1, 1, tags[::-1])] * 2)),
        combinations(tags, 2),
    )


def test_edges_with_colliding_labels_are_not_merged(spark):
    edges = weighted_tag_edges(
        make_posts_df(spark, [(1, 1, ["ab", "c"]), (2, 1, ["a", "bc"])])
    )
    assert_rows_equal(
        label_edges(edges), [("abc", "ab", "c", 1), ("abc", "a", "bc", 1)]
    )


def test_archive_is_queryable_with_spark_sql(spark, table_folders):
    counts = queries.tag_stats(spark, table_folders["awkward"])
    statement = """SELECT lower(typed), count(DISTINCT id), count(DISTINCT tweets.user.id)
        FROM tweets LATERAL VIEW explode(entities.hashtags.text) AS typed
        WHERE typed IS NOT NULL GROUP BY 1"""
    assert_rows_equal(counts, spark.sql(statement))


def test_removing_vertices_keeps_their_neighbours(spark):
    graph = build_graph(make_edges_df(spark, star(21)))
    leaves = make_df(
        spark, [(f"hub-leaf{i}",) for i in range(15)] * 2 + [(None,)], "id string"
    )
    assert_rows_equal(
        degrees(remove_vertices(graph, leaves).edges).where("id = 'hub'"), [("hub", 6)]
    )

    edgeless_graph = remove_vertices(graph, make_df(spark, [("hub",)], "id string"))
    summary = graph_stats.graph_density(
        degrees(edgeless_graph.edges, edgeless_graph.vertices)
    )
    assert_rows_equal(summary, [(21, 0, 0.0, 21, 0, 0)])
    assert_rows_equal(drop_isolated(edgeless_graph).vertices, [])


def test_peeling_step_never_empties_the_graph(spark):
    peeled = graph_stats.remove_low_degree_vertices(
        build_graph(make_edges_df(spark, clique(4)))
    )
    assert_rows_equal(peeled.edges, clique(4))


def test_related_tags_when_one_post_id_has_many_tags(spark):
    posts = spark.range(100_000).selectExpr(
        "explode(array(id, -1L)) AS post_id",
        "array(concat('a', id), concat('b', id)) AS tags",
    )
    result = related_tags(posts).groupBy("position", "n_shared", "jaccard").count()
    assert_rows_equal(result, [(1, 2, 1.0, 200_000)])


def test_related_tags_when_two_post_ids_share_many_tags(spark):
    posts = spark.range(30_000).selectExpr(
        "explode(array(1L, 2L)) AS post_id", "array(format_string('t%05d', id)) AS tags"
    )
    result = (
        related_tags(posts, limit=2).groupBy("related", "n_shared", "jaccard").count()
    )
    expected_counts = {"t00000": 29_999, "t00001": 29_999, "t00002": 2}
    assert_rows_equal(
        result, [(tag, 2, 1.0, count) for tag, count in expected_counts.items()]
    )


def test_top_related_tags_are_exact_with_wide_posts(spark, monkeypatch):
    monkeypatch.setattr(related, "WIDE_POST_TAGS", 4)
    rng = random.Random(3)
    tags = [f"t{i}" for i in range(90)]
    tag_lists = [
        rng.sample(tags, size) for size in [70, 60, 50, *rng.choices([1, 2, 3], k=70)]
    ]
    post_ids_by_tag = {
        tag: {n for n, post_tags in enumerate(tag_lists) if tag in post_tags}
        for tag in tags
    }
    expected = []
    for tag, ids in post_ids_by_tag.items():
        candidates = sorted(
            (-len(ids & other_ids) / len(ids | other_ids), -len(ids & other_ids), other)
            for other, other_ids in post_ids_by_tag.items()
            if other != tag and len(ids & other_ids) > 1
        )
        expected += [
            (tag, n, other, -s, -j) for n, (j, s, other) in enumerate(candidates[:3], 1)
        ]
    result = related_tags(
        make_posts_df(
            spark, [(n, 1, post_tags) for n, post_tags in enumerate(tag_lists)]
        ),
        limit=3,
    )
    assert_rows_equal(
        result.select("tag", "position", "related", "n_shared", "jaccard"), expected
    )


def test_frequent_sets_count_users_and_all_posts(spark):
    rows = [(i, i, ["a", "B", "c", "d", f"own{i}"]) for i in (1, 2)]
    rows += [
        (3, 3, ["c", "b", "a"]),
        (4, None, ["a", "b", "c"]),
        (None, 3, ["a", "b", "c"]),
    ]
    rows += [(1, 1, ["a", "b", "c", *(f"spam{i}" for i in range(400))])]
    rows += [(5, None, ["a", "b", "c", "only in an anonymous post"])]
    assert_rows_equal(
        frequent_tag_sets(make_posts_df(spark, rows)), [(["a", "b", "c"], 3, 3, 5)]
    )


def test_similar_audiences_at_the_threshold(spark):
    audiences = {
        "a": range(5),
        "twin": range(5),
        "double": range(10),
        "more": range(-6, 5),
    }
    rows = [(None, user, [tag]) for tag, users in audiences.items() for user in users]
    rows += [(None, user, ["few", "few too"]) for user in (0, 1, 2, 3, None)]
    expected = [("a", "twin", 1.0), ("a", "double", 0.5), ("double", "twin", 0.5)]
    assert_rows_equal(find_similar_audience_tags(make_posts_df(spark, rows)), expected)


@parametrize_query(queries.similar_audience_tags)
def test_similar_audiences_against_all_pairs(result, data_dir):
    _, all_pairs = run_sql(queries.ALL_SIMILAR_AUDIENCES_SQL, data_dir)
    actual = set(collect_rows(result))
    expected = set(all_pairs)
    assert {pair for pair in expected if pair[2] == 1} <= actual <= expected
    assert len(result) == len(actual) >= 0.97 * len(expected)
