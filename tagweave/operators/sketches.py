"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
)

from tagweave.functions.times import utc_day
from tagweave.operators.cooccurrence import generate_pairs_per_row
from tagweave.operators.graph import ENDS, symmetrize_edges, degrees
from tagweave.operators.joins import lookup_join
from tagweave.operators.posts import explode_tags
from tagweave.sources.scratch import Saved, checkpoint, store

# A HyperLogLog sketch of 2 ** 13 registers takes at most 4 KB, has a standard error of 1.2%, and
# is practically exact for small sets.
_REGISTER_BITS = 13
# Frequency sketches are merged in this many groups first, so that no task receives them all.
_MERGE_GROUPS = 64
# Target bytes of sketches and edges per task when distributing sketches to neighbours.
BLOCK_BYTES = 64 << 20
# Target number of sketches merged per row. Higher-degree vertices are split across several rows.
_SKETCHES_PER_CHUNK = 256


def approx_tag_stats(posts: DataFrame) -> DataFrame:
    """Approximate ``tag_stats``, shuffling one sketch per tag and task instead of every id."""
    return (
        explode_tags(posts)
        .groupBy("tag")
        .agg(
            hll_sketch_estimate(_hll_sketch("post_id")).alias("n_posts"),
            hll_sketch_estimate(_hll_sketch("user_id")).alias("n_users"),
        )
    )


def daily_audiences(posts: DataFrame) -> DataFrame:
    """Return ``(tag, day, audience)``: a sketch of users per tag and UTC day of ``created_at``."""
    post_tags = explode_tags(
        posts.where("created_at IS NOT NULL AND user_id IS NOT NULL")
    )
    daily_groups = post_tags.groupBy("tag", utc_day("created_at").alias("day"))
    return daily_groups.agg(_hll_sketch("user_id").alias("audience"))


def approx_watchlist_reach(members: DataFrame, audiences: DataFrame) -> DataFrame:
    """Estimate ``(list_id, day, day_users, users_so_far)`` using only ``daily_audiences``."""
    daily_groups = audiences.join(members, "tag").groupBy("list_id", "day")
    cumulative_sketch = hll_union_agg("audience").over(
        Window.partitionBy("list_id").orderBy("day")
    )
    return daily_groups.agg(hll_union_agg("audience").alias("audience")).select(
        "list_id",
        "day",
        hll_sketch_estimate("audience").alias("day_users"),
        hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
    )


def approx_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Estimate the number of other vertices within two hops, as ``(id, degree, reach)``.

    Each vertex sends a sketch of its neighbourhood to its neighbours. A sketch is shuffled only
    once to each task that needs it, and received sketches are merged and counted within that task.
    """
    stored_edges = store(edges.select(*ENDS)).rows
    # Ids are hashed because the sketch would ignore the empty string, which is a valid tag.
    neighbourhoods = symmetrize_edges(stored_edges).selectExpr(
        "src AS id", "explode(array(xxhash64(src), xxhash64(dst))) AS member"
    )
    sketches = neighbourhoods.groupBy("id").agg(
        _hll_sketch("member").alias("circle"), expr("count(1) DIV 2 AS degree")
    )
    merge_expr = "aggregate(slice(circles, 2, size(circles)), circles[0], (a, b) -> hll_union(a, b))"
    partial_aggregates = _collect_neighbour_sketches(
        stored_edges, checkpoint(sketches)
    ).selectExpr(
        "id",
        "size(circles) AS degree",
        f"if(piece IS NULL, hll_sketch_estimate({merge_expr}), NULL) AS counted",
        f"if(piece IS NULL, NULL, {merge_expr}) AS circle",
    )
    estimated_reach = (
        coalesce(F.max("counted"), hll_sketch_estimate(hll_union_agg("circle"))) - 1
    )
    return partial_aggregates.groupBy("id").agg(
        F.sum("degree").alias("degree"),
        greatest(estimated_reach, F.sum("degree")).alias("reach"),
    )


def _collect_neighbour_sketches(edges: DataFrame, sketches: Saved) -> DataFrame:
    """Collect each vertex's neighbour sketches, smallest first, as ``(id, piece, circles)``.

    ``piece`` is a salt that splits high-degree vertices across rows. It is null for all others.
    """
    n_blocks = edges.sparkSession.sparkContext.defaultParallelism
    size_template = "coalesce(sum(length(circle) * least(degree, {}) + 32 * degree), 0)"
    while (
        sketches.rows.selectExpr(size_template.format(n_blocks)).first()[0]
        > n_blocks * BLOCK_BYTES
    ):
        n_blocks *= 2

    def distribute_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        columns = pa.Table.from_batches(batches).sort_by("degree").columns
        sender_sketches, recipients = (
            column.combine_chunks() for column in columns[:2]
        )
        routes = pa.Table.from_struct_array(recipients.flatten())
        routes = routes.append_column("sender", recipients.value_parent_indices())
        grouped_senders = routes.group_by(["id", "piece"], use_threads=False).aggregate(
            [("sender", "list")]
        )
        for batch in grouped_senders.to_batches():
            end_offsets = np.cumsum(batch["sender_list"].value_lengths().to_numpy())
            boundaries = [
                0,
                *(
                    np.flatnonzero(np.diff(end_offsets // (8 * _SKETCHES_PER_CHUNK)))
                    + 1
                ),
                len(end_offsets),
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                rows = batch.slice(start, stop - start)
                senders = rows["sender_list"]
                offsets = senders.offsets.to_numpy() - senders.offsets[0].as_py()
                neighbour_sketches = pa.ListArray.from_arrays(
                    offsets, sender_sketches.take(senders.flatten())
                )
                yield rows.select(["id", "piece"]).append_column(
                    "circles", neighbour_sketches
                )

    hubs = sketches.where(f"degree > {_SKETCHES_PER_CHUNK}").select(
        "id AS dst", "degree"
    )
    return (
        lookup_join(symmetrize_edges(edges), hubs, ["dst"], "left")
        .withColumn(
            "piece", expr(f"pmod(hash(src), ceil(degree / {_SKETCHES_PER_CHUNK}))")
        )
        .withColumn("block", expr(f"pmod(hash(dst, piece), {n_blocks})"))
        .groupBy(col("src").alias("id"), "block")
        .agg(expr("collect_list(struct(dst AS id, piece)) AS takers"))
        .join(sketches.rows, "id")
        .repartitionById(n_blocks, "block")
        .select("circle", "takers", "degree")
        .mapInArrow(
            distribute_sketches,
            f"id {edges.dtypes[0][1]}, piece bigint, circles array<binary>",
        )
    )


def approx_heavy_pairs(
    posts: DataFrame, min_share: float = 0.0004, error: float = 0.0001
) -> DataFrame:
    """Return ``(src, dst, frequency)`` for pairs estimated at ``min_share`` or more of all pairs.

    A pair's frequency is the number of rows that contain it. Estimates are within ``error`` times
    the sum of all frequencies. Only one frequent-items sketch per task is shuffled, not the pairs.
    """
    pairs = generate_pairs_per_row(posts)
    # The sketch stores strings, and its error is at most 3.5 * total / capacity.
    pair_key = "concat(length(src), ':', src, dst)"
    capacity = math.ceil(4 / error)
    sketches = pairs.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate({pair_key}, {capacity}) AS sketch"),
        expr("count(1) AS n"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"), expr("sum(n) AS n")
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(1 / (min_share - error))})"
    return (
        merged.selectExpr("n", f"inline({top_k_expr}) AS (item, frequency)")
        .where(col("frequency") >= col("n") * min_share)
        .withColumn("parts", split("item", ":", 2))
        .selectExpr(
            "left(parts[1], int(parts[0])) AS src",
            "substring(parts[1], int(parts[0]) + 1) AS dst",
            "frequency",
        )
    )


def approx_graph_quantiles(
    edges: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of vertex ``degree`` and edge ``weight``.

    Returns ``(measure, permille, n_values, estimate)``. The rank error of each estimate is at most
    ``n_values / accuracy``.
    """
    stored_edges = store(edges).rows
    values = stored_edges.selectExpr("'weight' AS measure", "weight AS value").union(
        degrees(stored_edges).selectExpr("'degree'", "degree")
    )
    summaries = values.groupBy("measure").agg(
        count("*").alias("n_values"),
        lit(list(permilles)).alias("permille"),
        percentile_approx("value", [p / 1000 for p in permilles], accuracy).alias(
            "estimate"
        ),
    )
    quantiles = summaries.select(
        "measure", "n_values", inline(arrays_zip("permille", "estimate"))
    )
    return quantiles.select("measure", "permille", "n_values", "estimate")


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _REGISTER_BITS)
