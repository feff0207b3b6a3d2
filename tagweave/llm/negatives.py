"""Mine hard negatives: rows with a different label that score just below an anchor's positive.

Both the positive and the negative search are exact. Anchors are hash-partitioned into blocks and
rows into shards, both of bounded size. Each task runs the ``norm_index`` threshold joins for one
block against one shard and emits only the top-k matches per score window. The positive search is
also partitioned by label, so a frequent label spans many shards and a rare one is never compared
with other labels.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tagweave.llm.batches import enumerate_parts
from tagweave.llm.norm_index import Windows, search_score_windows
from tagweave.operators.joins import lookup_join
from tagweave.operators.relational import top_per_group
from tagweave.sources.scratch import Saved, checkpoint, store

# Approximate limit on vector components per task, applied separately to rows and anchors.
TASK_COMPONENTS = 1 << 21

# Squared norm limit that keeps inner products from overflowing int64.
_LARGEST_SCORE = 1 << 62
_MATCH_SCHEMA = "anchor_id long, window_id long, high long, vec_id long, score long"


@dataclass(frozen=True)
class NegativeMiningSettings:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative scores between ``least_percent`` and 100 percent of its positive's score. Each
    component ``x`` is quantized to ``floor(scale * x)`` so that scores are exact integers.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be positive")
        if not 0 <= self.least_percent <= 100:
            raise ValueError(
                f"least_percent must be from 0 to 100, not {self.least_percent}"
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: NegativeMiningSettings = NegativeMiningSettings(),
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` needs integer ``vec_id`` and ``label`` columns and an ``embedding`` array; other
    columns are ignored. ``is_anchor`` is a predicate on ``vec_id`` and ``label``. Rows are scored
    by inner product with the anchor and ranked by descending score, then ascending id. Positives
    are the top rows with the anchor's label, excluding the anchor itself. A positive that scores
    below 0 has no negatives.

    A row is dropped if its id, label or vector is null, if a component is null or non-finite, or if
    its squared norm exceeds 2^62 after scaling. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated by id, keeping the smallest ``(label, vector)``. Empty input
    produces an empty result.
    """
    rows = _prepare_embeddings(embeddings, is_anchor, settings.scale)
    anchors = rows.rows.where("is_anchor")
    full_range = array(_score_window(lit(0), lit(-_LARGEST_SCORE), lit(_LARGEST_SCORE)))
    positives_df = _search_top_k(
        anchors.withColumn("windows", full_range), rows, settings.positives, True
    )

    min_score = expr(
        f"(CAST(score AS decimal(30)) * {settings.least_percent} + 99) DIV 100"
    )
    windows_df = (
        positives_df.where("score >= 0")
        .groupBy("anchor_id")
        .agg(
            collect_list(_score_window(col("vec_id"), min_score, col("score"))).alias(
                "windows"
            )
        )
    )
    queries_df = anchors.join(
        store(windows_df.withColumnRenamed("anchor_id", "vec_id")).lookup, "vec_id"
    )
    return _search_top_k(queries_df, rows, settings.negatives, False).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "high AS positive_score",
        "score AS negative_score",
    )


def _prepare_embeddings(embeddings: DataFrame, is_anchor: Column, scale: int) -> Saved:
    """Filter, quantize and deduplicate by id, returning ``(vec_id, label, vector, is_anchor)``."""
    # A null component makes the norm null, and NaN or infinity compares above any finite limit,
    # so the norm filter drops those rows too.
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow(double(x) * {scale}, 2))"
    )
    valid_df = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL").where(
        f"{squared_norm} <= {_LARGEST_SCORE}"
    )
    quantized_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        f"transform(embedding, x -> floor(double(x) * {scale})) AS vector",
    )
    deduped_df = quantized_df.groupBy("vec_id").agg(
        F.min(struct("label", "vector")).alias("first")
    )
    return store(
        deduped_df.select("vec_id", "first.*").withColumn("is_anchor", is_anchor),
        n_anchors="count_if(is_anchor)",
        width="greatest(max(size(vector)), 1)",
    )


def _score_window(name: Column, low: Column, high: Column) -> Column:
    fields = {"window_id": name, "low": low, "high": high}
    return struct(*(value.cast("long").alias(field) for field, value in fields.items()))


def _search_top_k(
    anchors: DataFrame, rows: Saved, size: int, same_label: bool
) -> DataFrame:
    """Return the top ``size`` matches per score window, as ``_MATCH_SCHEMA`` plus ``position``."""
    rows_per_task = max(TASK_COMPONENTS // rows.measures["width"], 1)
    if same_label:
        partition_counts = rows.rows.groupBy("label").agg(
            ceil(count("*") / rows_per_task).alias("shards"),
            ceil(count_if("is_anchor") / rows_per_task).alias("blocks"),
        )
        grid = checkpoint(partition_counts.where("blocks > 0"))
        group_keys = ["label", "block", "shard"]
        anchors, candidates = (
            lookup_join(df, grid, ["label"]) for df in (anchors, rows.rows)
        )
    else:
        parallelism = anchors.sparkSession.sparkContext.defaultParallelism
        grid = {
            "shards": lit(max(rows.count // rows_per_task + 1, parallelism)),
            "blocks": lit(rows.measures["n_anchors"] // rows_per_task + 1),
        }
        group_keys = ["block", "shard"]
        anchors, candidates = (df.withColumns(grid) for df in (anchors, rows.rows))
    combined_df = _partition_and_replicate(anchors, "block", "shard").unionByName(
        _partition_and_replicate(candidates, "shard", "block"), allowMissingColumns=True
    )
    cells = combined_df.select(
        "block", "shard", "vec_id", "label", "vector", "windows"
    ).groupBy(*group_keys)
    matches_df = cells.applyInArrow(
        _make_cell_searcher(size, same_label), _MATCH_SCHEMA
    )
    return top_per_group(
        matches_df, ["anchor_id", "window_id"], [desc("score"), "vec_id"], size
    )


def _partition_and_replicate(df: DataFrame, own: str, other: str) -> DataFrame:
    """Hash each row to one ``own`` partition and replicate it across all ``other`` partitions."""
    other_partition_ids = sequence(lit(0).cast("long"), col(f"{other}s") - 1)
    partitioned_df = df.withColumn(own, pmod(xxhash64("vec_id"), col(f"{own}s")))
    return partitioned_df.withColumn(other, explode(other_partition_ids))


def _make_cell_searcher(size: int, same_label: bool) -> Callable[[pa.Table], pa.Table]:
    def search_cell(cell: pa.Table) -> pa.Table:
        anchors = cell.filter(cell["windows"].is_valid())
        rows = cell.filter(cell["windows"].is_null()).sort_by("vec_id")
        matches = [np.zeros((5, 0), np.int64)]
        if anchors.num_rows and rows.num_rows:
            matches += _find_matches(anchors, rows, size, same_label)
        column_names = [field.split()[0] for field in _MATCH_SCHEMA.split(",")]
        return pa.table(list(np.concatenate(matches, axis=1)), column_names)

    return search_cell


def _find_matches(
    anchors: pa.Table, rows: pa.Table, size: int, same_label: bool
) -> list[np.ndarray]:
    """Return a matrix of matches per score window, with one row per ``_MATCH_SCHEMA`` column."""
    anchor_ids = anchors["vec_id"].to_numpy()
    anchor_labels = anchors["label"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    row_labels = rows["label"].to_numpy()

    def is_eligible(anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        if same_label:
            return anchor_ids[anchor_idx] != row_ids[row_idx]
        return anchor_labels[anchor_idx] != row_labels[row_idx]

    window_lists = anchors["windows"].combine_chunks()
    query_idx, _ = enumerate_parts(window_lists.value_lengths().to_numpy())
    window_ids, lows, highs = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    all_vectors = _to_matrix(
        pa.chunked_array([*rows["vector"].chunks, *anchors["vector"].chunks])
    )
    vectors, queries = np.split(all_vectors, [rows.num_rows])
    results = search_score_windows(
        vectors, queries, Windows(query_idx, lows, highs), size, is_eligible
    )
    return [
        np.stack(
            np.broadcast_arrays(
                anchor_ids[query_idx[i]],
                window_ids[i],
                highs[i],
                row_ids[top_idx],
                scores,
            )
        )
        for i, top_idx, scores in results
    ]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix
