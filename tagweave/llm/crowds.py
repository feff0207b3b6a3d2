"""Exact Jaccard verification for candidate clusters, without enumerating their pairs.

A node's *deviations* are the symmetric difference between its shingles and its leader's. They
determine whether the two link. They can also replace the node's full set, because two sets have the
same symmetric difference as their deviations. That keeps a cluster cheap to verify:

* near-duplicates link to the leader and are not compared with each other;
* dissimilar texts that only share a passage have too many unique deviations and are pruned
  without any pairwise comparison;
* the rest are compared with the cluster in blocks of bounded size, on shared deviations only.

Sets of sizes ``a`` and ``b`` that differ in ``d`` shingles meet the threshold ``t`` if and only if
``d * (1 + t) <= (a + b) * (1 - t)``.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, explode, expr

from tagweave.llm.batches import enumerate_parts, build_list_array
from tagweave.operators.joins import lookup_join, salted_join
from tagweave.sources.scratch import Saved, store

# Target load per block. Each node contributes its shared deviation count plus ``_NODE_LOAD``.
BLOCK_LOAD = 1 << 18

_NODE_LOAD = 256
_SHINGLES_AT_ONCE = 2048
_PAIRS_AT_ONCE = 256
_COMPARED_SCHEMA = (
    "leader long, node long, size long, linked boolean, deviations array<long>"
)


def link_candidate_clusters(
    clusters: Saved, shingle_sets: Saved, threshold: Fraction
) -> Saved:
    """Return links ``(src, dst)`` with the same connected components as all intra-cluster links.

    ``clusters`` has columns ``(leader, node)``. ``shingle_sets`` holds the sorted 64-bit
    ``shingles`` of each ``node`` and leader, packed as bytes.
    """
    member_sets = salted_join(clusters.rows, shingle_sets.rows, ["node"])
    leader_sets = shingle_sets.rows.selectExpr("node AS leader", "shingles AS leading")
    pairs = salted_join(member_sets, leader_sets, ["leader"], keyed_like=clusters.rows)
    compared = store(
        pairs.mapInArrow(partial(_compare_with_leaders, threshold), _COMPARED_SCHEMA)
    )
    unresolved = find_unresolved_nodes(compared.rows, threshold)
    block_pairs = _replicate_to_block_pairs(unresolved).groupBy("leader", "cell")
    links = store(
        compared.rows.where("linked")
        .selectExpr("leader AS src", "node AS dst")
        .union(
            block_pairs.applyInArrow(
                _make_block_pair_linker(threshold), "src long, dst long"
            )
        )
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )
    compared.release()
    unresolved.release()
    return links


def find_unresolved_nodes(compared: DataFrame, threshold: Fraction) -> Saved:
    """Return the nodes that could still merge two connected components.

    The columns are ``(leader, node, size, linked, n_deviations, shared)``. ``shared`` holds the
    deviations that also occur in another node of the cluster. The remaining, unique deviations
    give a lower bound on the symmetric difference between two nodes.
    """
    status = compared.groupBy("leader").agg(
        expr("count(1) > 1 AND NOT every(linked) AS is_open")
    )
    nodes = lookup_join(compared, status.where("is_open"), ["leader"], "left_semi")
    exploded = nodes.select("leader", "node", explode("deviations").alias("shingle"))
    common = store(
        exploded.groupBy("leader", "shingle").count().where("count > 1").drop("count")
    )
    shared = lookup_join(exploded, common, ["leader", "shingle"], "left_semi")
    shared_by_node = shared.groupBy("leader", "node").agg(
        collect_list("shingle").alias("shared")
    )
    node_stats = store(
        nodes.selectExpr(
            "leader", "node", "size", "linked", "size(deviations) AS n_deviations"
        )
        .join(shared_by_node, ["leader", "node"], "left")
        .withColumn("shared", coalesce("shared", array()))
    )
    n_unique = (col("n_deviations") - F.size("shared")).cast("long")
    scored = node_stats.rows.withColumn(
        "slack", _jaccard_margin(col("size"), n_unique, threshold)
    )
    max_slack = scored.groupBy("leader").agg(
        expr("max(slack) AS of_all"),
        expr("max(if(linked, NULL, slack)) AS of_unlinked"),
    )
    candidates = lookup_join(scored, node_stats.bounding(max_slack), ["leader"]).where(
        "slack + if(linked, of_unlinked, of_all) >= 0"
    )
    unresolved = store(candidates.select(*node_stats.rows.columns))
    common.release()
    node_stats.release()
    return unresolved


def _jaccard_margin(
    size: Column | np.ndarray, diff_size: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Return a margin that is non-negative if and only if two sets meet the Jaccard threshold.

    ``size`` is the sum of their sizes, and ``diff_size`` is the size of their symmetric difference.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    return size * (denominator - numerator) - diff_size * (denominator + numerator)


def _compare_with_leaders(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _PAIRS_AT_ONCE):
            pairs = batch.slice(offset, _PAIRS_AT_ONCE)
            node_sets, leader_sets = (
                [
                    np.frombuffer(packed.as_buffer(), np.int64)
                    for packed in pairs[column]
                ]
                for column in ("shingles", "leading")
            )
            deviations = [
                np.setxor1d(a, b, assume_unique=True)
                for a, b in zip(node_sets, leader_sets)
            ]
            node_sizes, leader_sizes, diff_sizes = (
                np.array([len(s) for s in sets])
                for sets in (node_sets, leader_sets, deviations)
            )
            yield pa.record_batch(
                {
                    "leader": pairs["leader"],
                    "node": pairs["node"],
                    "size": node_sizes,
                    "linked": _jaccard_margin(
                        node_sizes + leader_sizes, diff_sizes, threshold
                    )
                    >= 0,
                    "deviations": build_list_array(
                        np.concatenate(deviations), diff_sizes
                    ),
                }
            )


def _replicate_to_block_pairs(unresolved: Saved) -> DataFrame:
    """Replicate each node to every block pair (``cell``) that includes its block.

    Nodes linked to the leader go in the last blocks, which are not paired with each other.
    """
    load_sql = f"(size(shared) + {_NODE_LOAD}) / {BLOCK_LOAD}"
    counts = unresolved.rows.groupBy("leader").agg(
        expr(f"ceil(sum(if(linked, 0, {load_sql}))) AS n_open"),
        expr(f"ceil(sum(if(linked, {load_sql}, 0))) AS n_linked"),
        expr(f"sum({load_sql}) <= 1 AS is_whole"),
        expr("count(1) AS n"),
    )
    counts = unresolved.bounding(counts.where("n > 1 AND n_open > 0"))
    block_sql = """CASE WHEN is_whole THEN 0
        WHEN linked THEN n_open + pmod(xxhash64(node), n_linked)
        ELSE pmod(xxhash64(node), n_open) END"""
    n_partners_sql = (
        "CASE WHEN is_whole THEN 1 WHEN linked THEN n_open ELSE n_open + n_linked END"
    )
    return (
        lookup_join(unresolved.rows, counts, ["leader"])
        .selectExpr(
            "*",
            f"{block_sql} AS block",
            f"explode(sequence(0, {n_partners_sql} - 1)) AS partner",
        )
        .selectExpr(
            *unresolved.rows.columns,
            "block",
            "sort_array(array(block, partner)) AS cell",
        )
    )


def _make_block_pair_linker(threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    def link_block_pair(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        blocks = table["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
        )
        slack = _jaccard_margin(
            table["size"].to_numpy(), np.int64(table["n_deviations"]), threshold
        )
        overlaps = _intersection_sizes(
            table["shared"].take(left), table["shared"].take(right)
        )
        links = slack[left, None] + slack[right] >= _jaccard_margin(
            0, 2 * overlaps, threshold
        )
        components = np.where(table["linked"], -1, np.arange(len(nodes)))
        return pa.table(
            list(nodes[_select_spanning_links(links, left, right, components)]),
            ["src", "dst"],
        )

    return link_block_pair


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the left and right shingle sets."""
    sides = [sets.combine_chunks() for sets in (left, right)]
    shingles = [sets.flatten().to_numpy() for sets in sides]
    row_indices = [
        enumerate_parts(sets.value_lengths().to_numpy())[0] for sets in sides
    ]
    common_shingles = np.intersect1d(*shingles)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(common_shingles), _SHINGLES_AT_ONCE):
        columns = common_shingles[offset : offset + _SHINGLES_AT_ONCE]
        matrices = []
        for sets, values, rows in zip(sides, shingles, row_indices):
            in_range = np.flatnonzero((values >= columns[0]) & (values <= columns[-1]))
            positions = columns.searchsorted(values[in_range])
            found = columns[positions] == values[in_range]
            matrices.append(np.zeros((len(sets), len(columns)), np.float32))
            matrices[-1][rows[in_range[found]], positions[found]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _select_spanning_links(
    links: np.ndarray, left: np.ndarray, right: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Return the endpoints of only those links in the matrix that merge two ``components``."""
    selected = []
    for row in np.flatnonzero(links.any(axis=1)).tolist():
        node = left[row]
        neighbors = right[links[row] & (components[right] != components[node])]
        if len(neighbors):
            to_merge, first_indices = np.unique(
                components[neighbors], return_index=True
            )
            selected += [(node, neighbor) for neighbor in neighbors[first_indices]]
            components = np.where(
                np.isin(components, to_merge), components[node], components
            )
    return np.array(selected, np.int64).reshape(-1, 2).T
