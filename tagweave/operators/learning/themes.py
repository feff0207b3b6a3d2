"""Tag theme classification by propagating a few seed labels through the graph.

This is label spreading (Zhou et al., "Learning with Local and Global Consistency", 2004). It is
linear, so all folds propagate independently in a single run, and a labelled tag ignores the scores
from its own fold. Comparing the given and predicted themes is therefore a cross-validation.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    dense_rank,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from tagweave.operators.blocks import EdgeBlocks
from tagweave.operators.graph import ENDS, degrees, to_neighbours, with_endpoint_values
from tagweave.operators.joins import join_group_summary, lookup_join
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Saved, checkpoint, store

# A frontier is narrow if the number of scores sent to it is at most this fraction of the edge count.
_NARROW_SHARE = 0.25


def classify_tags(
    edges: DataFrame, labels: DataFrame, passes: int = 3, decay: float = 0.8
) -> DataFrame:
    """Return ``(tag, given_theme, predicted_theme)`` per vertex from ``(tag, theme, fold)`` labels.

    For the first ``passes`` iterations, scores propagate along all edges, so every short path
    contributes. They then propagate only to unvisited vertices until all reachable ones are scored.
    A tag falls back to the most common out-of-fold theme only if no out-of-fold label can reach it.
    """
    stored_edges = store(edges.select(*ENDS)).rows
    vertex_labels = labels.selectExpr(
        "tag AS id", "theme AS given_theme", "fold AS own_fold"
    )
    vertices = checkpoint(degrees(stored_edges).join(vertex_labels, "id", "left"))
    weighted_edges = with_endpoint_values(stored_edges, vertices, "degree").selectExpr(
        *ENDS, f"{decay}D / sqrt(src_degree) / sqrt(dst_degree) AS conductance"
    )
    weighted_edges = store(weighted_edges).rows
    labelled = vertices.rows.where("given_theme IS NOT NULL")
    seeds = checkpoint(
        labelled.selectExpr(
            "id", "own_fold AS fold", "given_theme AS theme", "1D AS score"
        )
    )

    scores = (
        _propagate_labels(weighted_edges, seeds, passes) if seeds.count else seeds.rows
    )
    own_folds = seeds.select("id", "fold AS own_fold")
    predictions = _select_best_theme(scores.join(own_folds.lookup, "id", "left"), "id")
    fallback = _most_common_themes(vertices.rows, seeds.rows)
    return (
        vertices.rows.join(predictions, "id", "left")
        .join(fallback, expr("own_fold <=> held_out"), "left")
        .selectExpr(
            "id AS tag", "given_theme", "coalesce(theme, commonest) AS predicted_theme"
        )
    )


def _propagate_labels(
    weighted_edges: DataFrame, seeds: Saved, passes: int
) -> DataFrame:
    """Return ``(id, fold, theme, score)`` for every label that reaches each vertex.

    Once the frontier is narrow, e.g. along a chain, joining only it is cheaper than a full pass.
    """
    scores, last_step = _propagate_wide_frontier(weighted_edges, seeds, passes)
    previous = (
        scores.where(f"arrival = {last_step - 1}").select("id", "fold").distinct()
    )
    frontiers = [
        checkpoint(previous),
        checkpoint(scores.where(f"arrival = {last_step}").drop("arrival")),
    ]
    while frontiers[-1].count:
        next_frontier = _propagate_to_neighbours(weighted_edges, frontiers[-1])
        for visited in frontiers[-2:]:
            next_frontier = lookup_join(
                next_frontier, visited, ["id", "fold"], "left_anti"
            )
        frontiers.append(checkpoint(_sum_scores(next_frontier)))
    return union_all(
        [scores.drop("arrival"), *(frontier.rows for frontier in frontiers[2:])]
    )


def _propagate_wide_frontier(
    weighted_edges: DataFrame, seeds: Saved, passes: int
) -> tuple[DataFrame, int]:
    """Propagate labels with full passes until the frontier is narrow.

    Returns the scores, each with the expansion step of its ``arrival``, and the last step number.

    The vertex state holds one score per ``(fold, theme)`` label, then the 1-based index of the
    vertex's seed label set (0 if unlabelled), then the arrival step of each fold.
    """
    seed_labels = seeds.rows.selectExpr("id", "struct(fold, theme) AS label")
    index_cols = {
        "place": row_number().over(Window.orderBy("label")) - 1,
        "fold_place": dense_rank().over(Window.orderBy("label.fold")) - 1,
    }
    labels = checkpoint(seed_labels.select("label").distinct().withColumns(index_cols))
    label_indices = expr("sort_array(collect_list(place)) AS places")
    vertex_labels = checkpoint(
        seed_labels.join(labels.lookup, "label").groupBy("id").agg(label_indices)
    )
    label_sets = [
        row.places for row in vertex_labels.rows.select("places").distinct().collect()
    ]
    folds = sorted(
        labels.rows.groupBy("fold_place").agg(F.min("place"), F.count("*")).collect()
    )
    n_labels = labels.count
    fold_slices = [slice(start, start + count) for _, start, count in folds]

    def add_seed_scores(state, scores):
        for vertex in np.flatnonzero(state[n_labels]):
            np.add.at(
                scores[:, vertex], label_sets[int(state[n_labels, vertex]) - 1], 1
            )
        return np.vstack([scores, state[n_labels:]])

    def send_scores(src, dst, weight):
        # Clamp positive scores so that they never underflow to zero.
        min_score = np.finfo(float).tiny
        sender_scores = dst[:n_labels], src[:n_labels]
        return [
            np.maximum(scores * weight, min_score * (scores > 0))
            for scores in sender_scores
        ]

    def send_to_unvisited(src, dst, weight):
        messages = send_scores(src, dst, weight)
        for message, receiver in zip(messages, (src, dst)):
            for fold in fold_slices:
                message[fold] *= ~receiver[fold].any(0)
        return *messages, sum(map(np.count_nonzero, messages))

    def record_arrivals(step, state, scores):
        state[:n_labels] += scores
        state[n_labels + 1 :] += [step * scores[fold].any(0) for fold in fold_slices]
        return state

    label_set_id = coalesce(
        array_position(lit(label_sets), col("places")), lit(0)
    ).cast("double")
    initial_state = array_insert(
        array_repeat(lit(0.0), n_labels + len(folds)), n_labels + 1, label_set_id
    )
    graph = EdgeBlocks(
        weighted_edges.withColumnRenamed("conductance", "weight"),
        n_labels,
        initial_state,
        vertex_labels,
    )
    graph.transform(lambda state: add_seed_scores(state, state[:n_labels]))
    for _ in range(passes):
        graph.step(send_scores, add_seed_scores)
    last_step = 0
    while last_step == 0 or graph.tally > _NARROW_SHARE * graph.n_edges:
        last_step += 1
        graph.step(send_to_unvisited, partial(record_arrivals, last_step))
    arrivals_sql = f"slice(vector, {n_labels + 2}, {len(folds)}) AS arrivals"
    scores = graph.finish().rows.selectExpr(
        "id", arrivals_sql, "posexplode(vector) AS (place, score)"
    )
    labelled = scores.where("score > 0").join(labels.lookup, "place")
    return (
        labelled.selectExpr(
            "id", "label.*", "score", "arrivals[fold_place] AS arrival"
        ),
        last_step,
    )


def _propagate_to_neighbours(weighted_edges: DataFrame, frontier: Saved) -> DataFrame:
    return to_neighbours(weighted_edges, frontier).selectExpr(
        "id", "fold", "theme", "score * conductance AS score"
    )


def _sum_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("id", "fold", "theme").agg(F.sum("score").alias("score"))


def _select_best_theme(scores: DataFrame, key: str) -> DataFrame:
    """Return each key's top-scoring ``(KEY, theme)``, excluding scores from its ``own_fold``."""
    out_of_fold = scores.where("NOT fold <=> own_fold")
    # The float cast masks summation-order noise; the log keeps tiny scores from underflowing to 0.
    totals = out_of_fold.groupBy(key, "theme").agg(
        expr("float(ln(sum(score) + 1e-300)) AS score")
    )
    return totals.groupBy(key).agg(
        expr("min_by(theme, struct(-score, theme)) AS theme")
    )


def _most_common_themes(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the most common theme outside each fold as ``(held_out, commonest)``.

    A null fold holds nothing out.
    """
    counts = seeds.groupBy("fold", "theme").agg(F.sum("score").alias("score"))
    summary = counts.agg(collect_list(struct("fold", "theme", "score")).alias("tally"))
    folds = join_group_summary(vertices.select("own_fold").distinct(), summary)
    best_themes = _select_best_theme(
        folds.select("own_fold", inline("tally")), "own_fold"
    )
    return checkpoint(best_themes.toDF("held_out", "commonest")).lookup
