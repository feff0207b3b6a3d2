"""Tests for learned models: output shape, exact results where applicable, and held-out accuracy."""

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from tagweave.operators.learning import associations
from tagweave.operators.learning.associations import ANY_TAG, suggest_tags
from tagweave.operators.learning.soft_topics import soft_topic_model
from tagweave.operators.learning.themes import classify_tags
from tagweave.plans import learning
from tests import brute_force as brute
from tests.support import (
    assert_rows_equal,
    chain,
    parametrize_query,
    clique,
    make_edges_df,
    make_df,
    make_posts_df,
    collect_rows,
)

LABEL_SCHEMA = "tag string, theme string, fold int"


def count_hits(rows, known, outcomes, popularity, limit):
    """Validate ``(subject, position, tag, score, hit)`` rows and count model and baseline hits.

    The baseline recommends the most popular tags that a subject does not already have.
    """
    suggestions = defaultdict(list)
    for subject, position, tag, score, hit in sorted(rows):
        suggestions[subject].append((tag, score))
        assert position == len(suggestions[subject]) and np.isfinite(score)
        assert tag in popularity and tag not in known[subject]
        assert hit == (tag in outcomes.get(subject, ()))
    ranked_tags = sorted(popularity, key=lambda tag: (-popularity[tag], tag))
    baseline_hits = 0
    for subject, tags in known.items():
        baseline = list(islice((tag for tag in ranked_tags if tag not in tags), limit))
        scores = list(dict(suggestions[subject]).values())
        assert len(scores) == len(baseline) and scores == sorted(scores, reverse=True)
        baseline_hits += sum(tag in outcomes.get(subject, ()) for tag in baseline)
    return sum(row[-1] for row in rows), baseline_hits


def tags_by_user(posts):
    tags = defaultdict(set)
    for post in posts:
        tags[post.user_id] |= post.tags
    return {user: user_tags for user, user_tags in tags.items() if user is not None}


def test_suggestions_are_exact_for_any_number_of_excluded_tags(spark):
    rng = random.Random(6)
    tags = [f"t{i:03d}" for i in range(300)]
    model = [(ANY_TAG, tag, -1 / rng.randint(1, 9)) for tag in tags]
    model += [
        (via, t, rng.randint(1, 9) / 8)
        for via in tags[:9]
        for t in rng.sample(tags, 250)
    ]
    known = [
        (size, tag, rng.choice([None, 1.0, 2.0]))
        for size in (1, 5, 40, 200, 290, 299, 300)
        for tag in tags[:size]
    ]
    expected = []
    for subject in {row[0] for row in known}:
        affinity = {ANY_TAG: 1.0} | {
            tag: value for key, tag, value in known if key == subject
        }
        scores = defaultdict(list)
        for via, tag, strength in model:
            if affinity.get(via) and tag not in affinity:
                scores[tag].append(affinity[via] * strength)
        top_tags = sorted((-max(values), tag) for tag, values in scores.items())[:2]
        expected += [
            (subject, i, tag, -score) for i, (score, tag) in enumerate(top_tags, 1)
        ]

    result = suggest_tags(
        make_df(spark, model, "via string, tag string, strength double"),
        make_df(spark, known, "subject int, tag string, affinity double"),
        limit=2,
    )
    assert_rows_equal(result, expected)


@parametrize_query(learning.predict_new_edges)
def test_predict_new_edges(result, data_dir):
    graph = brute.tag_graph(brute.read_posts(data_dir))
    hits, baseline_hits = count_hits(
        collect_rows(result),
        known={
            tag: {tag, *neighbours}
            for tag, neighbours in graph.items()
            if len(neighbours) >= 5
        },
        outcomes=brute.tag_graph(brute.read_posts(data_dir, "post_arrivals")),
        popularity=brute.degrees(graph),
        limit=10,
    )
    assert baseline_hits < 50 or hits >= 2 * baseline_hits


@parametrize_query(learning.recommend_user_tags)
def test_recommend_user_tags(result, data_dir):
    posts = brute.read_posts(data_dir)
    hits, baseline_hits = count_hits(
        collect_rows(result),
        known={
            user: tags for user, tags in tags_by_user(posts).items() if len(tags) >= 3
        },
        outcomes=tags_by_user(brute.read_posts(data_dir, "post_arrivals")),
        popularity={
            tag: len(users) for tag, users in brute.ids_by_tag(posts, "user_id").items()
        },
        limit=5,
    )
    assert baseline_hits < 50 or hits >= 1.5 * baseline_hits


@parametrize_query(learning.complete_tag_lists)
def test_complete_tag_lists(result, data_dir):
    arrivals = [
        p for p in brute.read_posts(data_dir, "post_arrivals") if len(p.tags) > 1
    ]
    held_out = {post.row["arrival_id"]: {post.typed[-1].lower()} for post in arrivals}
    rows = collect_rows(result)
    assert all({row[2]} == held_out[row[0]] for row in rows)
    hits, baseline_hits = count_hits(
        [row[:2] + row[3:] for row in rows],
        known={
            p.row["arrival_id"]: p.tags - held_out[p.row["arrival_id"]]
            for p in arrivals
        },
        outcomes=held_out,
        popularity=Counter(
            tag for post in brute.read_posts(data_dir) for tag in post.tags
        ),
        limit=5,
    )
    assert hits >= (3 * baseline_hits if len(arrivals) > 500 else baseline_hits)


@parametrize_query(learning.tag_embeddings)
def test_tag_embeddings(result, data_dir):
    graph = brute.tag_graph(brute.read_posts(data_dir))
    tags, degrees, vectors = zip(*collect_rows(result))
    assert_rows_equal(
        zip(tags, degrees), [row for row in brute.degrees(graph).items() if row[1] >= 5]
    )
    vectors = np.array(vectors)
    assert vectors.shape[1] == 32 and np.allclose(np.linalg.norm(vectors, axis=1), 1)

    cosines = vectors @ vectors.T
    adjacency = np.array([[other in graph[tag] for other in tags] for tag in tags])
    non_edge_cosines = np.sort(cosines[~adjacency & ~np.eye(len(tags), dtype=bool)])
    assert (
        np.searchsorted(non_edge_cosines, cosines[adjacency]).mean()
        / len(non_edge_cosines)
        >= 0.85
    )


@parametrize_query(learning.classify_tags, on=["sample"])
def test_classify_tags(result, data_dir):
    graph = brute.tag_graph(brute.read_posts(data_dir))
    themes = {row["tag"]: row["theme"] for row in brute.read(data_dir, "tag_labels")}
    rows = collect_rows(result)
    assert_rows_equal(
        [row[:2] for row in rows], [(tag, themes.get(tag)) for tag in graph]
    )
    assert {predicted for _, _, predicted in rows} <= set(themes.values())
    assert np.mean([label == predicted for _, label, predicted in rows if label]) >= 0.8


def test_predictions_use_only_out_of_fold_labels(spark):
    edges = make_edges_df(spark, clique(4) + clique(2, "b") + clique(2, "c"))
    labels = [("a1", "red", 0), ("a2", "red", 0), ("a3", "red", 0), ("b1", "blue", 1)]
    labels += [(f"absent{i}", "green", 2) for i in range(9)]
    result = classify_tags(edges, make_df(spark, labels, LABEL_SCHEMA)).drop(
        "given_theme"
    )
    blue = {"a1", "a2", "a3", "b2"}
    red = {"a4", "b1", "c1", "c2"}
    assert_rows_equal(
        result, [(tag, "blue") for tag in blue] + [(tag, "red") for tag in red]
    )


def test_labels_propagate_without_a_hop_limit(spark):
    labels = make_df(
        spark, [("c1", "rare", 0), ("a1", "usual", 1), ("a2", "usual", 2)], LABEL_SCHEMA
    )
    result = classify_tags(
        make_edges_df(spark, chain(21) + clique(3) + clique(2, "b")), labels
    )
    predicted = dict(collect_rows(result.drop("given_theme")))
    assert {predicted[f"c{i}"] for i in range(2, 22)} == {"rare"}
    assert predicted["c1"] == predicted["b1"] == "usual"


def test_prediction_is_null_without_usable_labels(spark):
    labels = make_df(spark, [("a1", "red", 0)], LABEL_SCHEMA)
    result = classify_tags(make_edges_df(spark, clique(2)), labels)
    assert_rows_equal(result, [("a1", "red", None), ("a2", None, "red")])


def test_soft_topics_separate_two_audiences(spark):
    rng = random.Random(8)
    rows = [
        (i, user, [f"{'ab'[user % 2]}{rng.randrange(8)}" for _ in range(3)])
        for i, user in enumerate(list(range(30)) * 3)
    ]
    rows += [
        (None, 99, ["A1", "a2", "b1", "b2"]),
        (500, None, ["nobody"]),
        (501, 98, []),
    ]
    weights = defaultdict(dict)
    for kind, name, topic, weight in collect_rows(
        soft_topic_model(make_posts_df(spark, rows), 2)
    ):
        weights[kind, topic][name] = weight
    for topic in (0, 1):
        tag_weights, user_weights = weights["tag", topic], weights["user", topic]
        assert sum(tag_weights.values()) == pytest.approx(1)
        mass_of_a = sum(
            weight for tag, weight in tag_weights.items() if tag.startswith("a")
        )
        assert max(mass_of_a, 1 - mass_of_a) > 0.95
        assert user_weights["0"] == pytest.approx(mass_of_a, abs=0.05)
        assert user_weights["99"] == pytest.approx(0.5, abs=0.1)


@parametrize_query(learning.soft_topic_model, on=["sample"])
def test_soft_topics_beat_popularity_baseline_on_held_out_posts(result, data_dir):
    vectors = defaultdict(lambda: np.zeros(8))
    for kind, name, topic, weight in collect_rows(result):
        vectors[kind, name][topic] = weight
    audiences = brute.ids_by_tag(brute.read_posts(data_dir), "user_id")
    n_interactions = sum(map(len, audiences.values()))
    held_out_audiences = brute.ids_by_tag(
        brute.read_posts(data_dir, "post_arrivals"), "user_id"
    )
    likelihood_ratios = [
        vectors["tag", tag]
        @ vectors["user", str(user)]
        / (len(audiences[tag]) / n_interactions)
        for tag, users in held_out_audiences.items()
        for user in users
        if ("tag", tag) in vectors and ("user", str(user)) in vectors
    ]
    # Smooth with a 50/50 popularity mix, since the model gives some interactions zero probability.
    assert (
        len(likelihood_ratios) > 500
        and np.mean(np.log((1 + np.array(likelihood_ratios)) / 2)) > 0.1
    )


def test_suggestions_are_unchanged_without_map_side_top_k(spark, monkeypatch):
    rng = random.Random(10)
    rows = [
        (via, f"t{i}", rng.randint(1, 30) / 4)
        for via in ("t0", "t1")
        for i in range(2, 60)
    ]
    rows += [(ANY_TAG, f"t{i}", -1 / rng.randint(1, 9)) for i in range(70)]
    model = make_df(spark, rows, "via string, tag string, strength double")
    interactions = [
        (size, f"t{i}", 1.0 + i) for size in (1, 30, 59) for i in range(size)
    ]
    known = make_df(spark, interactions, "subject int, tag string, affinity double")
    expected = collect_rows(suggest_tags(model, known, 2))
    monkeypatch.setattr(associations, "MAP_SIDE_TOP_LIMIT", 0)
    assert_rows_equal(suggest_tags(model, known, 2), expected)
