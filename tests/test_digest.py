"""Tests for topic digests against a sequential greedy set cover. Inline posts are synthetic."""

import random
from collections import defaultdict

from tagweave.operators.digest import select_covering_posts, build_topic_digest
from tagweave.plans import topics
from tests import brute_force as brute
from tests.support import (
    POST_SCHEMA,
    assert_rows_equal,
    parametrize_query,
    make_df,
    make_posts_df,
)

MEMBER_SCHEMA = "rank int, tag string"


def reference_greedy_selection(tag_sets, posts):
    """Yield ``(rank, position, post_id, n_new)`` for a greedy set cover of each topic.

    ``tag_sets`` holds each topic's tags, and ``posts`` holds ``(post_id, tags)`` tuples.
    """
    tags_by_post = defaultdict(set)
    for post_id, tags in posts:
        if post_id is not None:
            tags_by_post[post_id].update(tags)
    for rank, tags in enumerate(tag_sets):
        uncovered, position = set(tags), 1
        while candidates := [
            (-len(s & uncovered), i) for i, s in tags_by_post.items() if s & uncovered
        ]:
            neg_gain, best_post_id = min(candidates)
            yield rank, position, best_post_id, -neg_gain
            uncovered, position = uncovered - tags_by_post[best_post_id], position + 1


@parametrize_query(topics.topic_digest)
def test_topic_digest(result, data_dir):
    posts = brute.read_posts(data_dir)
    texts = defaultdict(set)
    for post in posts:
        texts[post.post_id] |= {post.row["text"]} - {None}
    topic_graphs = [topic.graph for topic in brute.mine(brute.tag_graph(posts))]
    selected = reference_greedy_selection(
        topic_graphs, [(post.post_id, post.tags) for post in posts]
    )
    assert_rows_equal(
        result, [(*row, min(texts[row[2]], default=None)) for row in selected]
    )


def test_digest_handles_post_versions_ties_and_null_text(spark):
    members = make_df(
        spark, [*((0, tag) for tag in "abcde"), (1, "x"), (1, "unused")], MEMBER_SCHEMA
    )
    posts = [
        (None, 1, list("abcde"), "no id"),
        (7, 1, ["A", "b"], "second"),
        (7, 1, ["c", "x"], "first"),
        (7, 1, [], None),
        (3, 1, ["a", "d"], None),
        (4, 1, ["d"], "loses the tie"),
        (9, 1, ["e", "e", "b"], "last"),
    ]
    digest = build_topic_digest(
        members, make_df(spark, posts, f"{POST_SCHEMA}, text string")
    )
    first_topic_rows = [(0, 1, 7, 3, "first"), (0, 2, 3, 1, None), (0, 3, 9, 1, "last")]
    assert_rows_equal(digest, [*first_topic_rows, (1, 1, 7, 1, "first")])


def test_large_topics_are_covered_in_greedy_order(spark, as_if_large):
    rng = random.Random(1)
    all_tags = [f"t{i}" for i in range(600)]
    tag_sets = [all_tags[:500], all_tags[500:]]
    posts = [
        (rng.randrange(700), 1, rng.sample(all_tags, rng.randrange(6)))
        for _ in range(900)
    ]
    members = [(rank, tag) for rank, tags in enumerate(tag_sets) for tag in tags]
    selected = select_covering_posts(
        make_df(spark, members, MEMBER_SCHEMA), make_posts_df(spark, posts)
    )
    assert_rows_equal(
        selected,
        reference_greedy_selection(
            tag_sets, [(post_id, tags) for post_id, _, tags in posts]
        ),
    )
