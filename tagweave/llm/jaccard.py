"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Size and prefix filtering assign nodes to *tiles*: buckets keyed by a set-size band and one rare
   shingle. Two sets that meet the threshold share a band and, under any fixed shingle ordering, at
   least one prefix shingle.
3. Within a tile, popcounts of the sets' bitmap signatures give an upper bound on each overlap.
4. The remaining candidate pairs are verified by intersecting their sorted shingle arrays.

Large tiles are split into blocks. Grouping takes two passes. The first checks each node against
only the best candidate in its block, which connects a cluster of near-duplicates in linear time.
The second checks all pairs that could still merge two different groups, so no link is missed.

Shingle frequencies are initially estimated, so a passage shared by many dissimilar texts can leave
a tile skewed. In that case, the shingles of the tile's nodes are counted exactly, frequent shingles
are moved to the end of the ordering, and nodes that had one in their prefix are assigned new tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagweave.llm.batches import GOLDEN_RATIO, Texts, build_list_array, iter_text_slices
from tagweave.llm.counters import sum_counters
from tagweave.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_with_row_key,
    row_struct,
    exclude_by_row_key,
)
from tagweave.llm.shingles import (
    build_bitmap,
    overlap,
    overlap_upper_bounds,
    build_shingle_sets,
    size_band,
    stack_bitmaps,
)
from tagweave.operators.graph import Graph, explode_endpoints, to_neighbours
from tagweave.operators.joins import lookup_join, salted_join
from tagweave.operators.network.components import connected_components
from tagweave.sources.scratch import Saved, bounded, checkpoint, store

# Tiles are split into blocks of about this many nodes. A task compares two blocks at a time.
BLOCK_NODES = 200
# A tile is considered skewed if more than this many nodes are outside its largest group.
CROWDED_NODES = 1000

# Number of hashed shingle counters, used only to avoid picking frequent shingles as tile keys.
_COUNTERS = 1 << 22
# Most tiles hold a few dissimilar nodes, which narrow bitmaps are enough to prune. Only tiles above
# this size get wide bitmaps, which also prune a large cluster's many pairs just below threshold.
_FEW_NODES = 32
_WIDE_BITS_PER_SHINGLE = 4
# A tile key is the shingle hash XORed with the mask for its size band.
_BAND_MASKS = (np.arange(32, dtype=np.uint64) * GOLDEN_RATIO).view(np.int64)
_SKETCH_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, narrow binary, wide binary, "
    "tiles array<long>"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size in words (``shingle``) and minimum Jaccard similarity to link (``threshold``).

    See ``shingles.build_shingle_sets`` for how sets are built. The threshold is applied as the
    exact decimal fraction written. Texts with no words are never linked, even to each other.
    """

    shingle: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, free of floating-point error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoin:
    """Jaccard self-join over a corpus. The tile index is built once and reused by every query."""

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self._docs, self._similarity = docs, similarity
        self._commonness = _commonness(docs, similarity.shingle)
        sketch_fn = partial(_build_sketches, similarity, self._commonness)
        texts = select_with_row_key(docs, col("doc_id").cast("long"), "text")
        sketches = texts.mapInArrow(sketch_fn, _SKETCH_SCHEMA)
        self._sketches = store(
            sketches.withColumn("row", monotonically_increasing_id())
        ).rows

        by_digest = self._sketches.where("n_shingles > 0").groupBy("digest")
        self._nodes = store(by_digest.agg(F.min("row").alias("node")))
        self._sets = self._sketches.withColumnRenamed("row", "node").join(
            self._nodes.select("node").lookup, "node", "left_semi"
        )
        self._members = _get_tile_members(self._sets)

    def groups(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for every row.

        ``component_id`` is the smallest id in the connected component, or null if all ids are null.
        """
        return self._grouped().select(
            "doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each group, with all its columns.

        Null ids sort last and ties are broken by content. Rows with no words are always kept.
        """
        is_canonical = col("keeper.key") == struct(*ROW_KEY)
        by_key = (
            self._grouped()
            .where("n_shingles > 0")
            .groupBy(*ROW_KEY, is_canonical.alias("stays"))
        )
        duplicate_keys = store(
            by_key.count().where("NOT stays OR count > 1"),
            repeated_keepers="count_if(stays)",
        )
        unique_rows = exclude_by_row_key(self._docs, duplicate_keys.select(*ROW_KEY))
        if not duplicate_keys.measures["repeated_keepers"]:
            return unique_rows
        canonical_keys = duplicate_keys.where("stays").select(*ROW_KEY)
        duplicates = lookup_join(
            select_with_row_key(self._docs, row_struct()),
            canonical_keys,
            ROW_KEY,
            "left_semi",
        )
        deduped = duplicates.groupBy(*ROW_KEY).agg(
            min_by("row", to_json("row")).alias("row")
        )
        return unique_rows.union(deduped.select("row.*"))

    def classes(self) -> DataFrame:
        """Return ``(doc_id, n_shingles, class_id)``, labeling equal sets with their smallest id."""
        joined = lookup_join(self._rows(), self._class_ids(), ["node"], "left")
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
        )

    def links(self) -> DataFrame:
        """Return ``(class_id, other_class_id, jaccard)`` once per linked pair of ``classes``.

        Unlike ``groups``, the output is quadratic in the size of a near-duplicate cluster.
        """
        links = self._links.rows
        class_ids = self._class_ids()
        for end in ("src", "dst"):
            endpoint_ids = class_ids.select(f"node AS {end}", f"class_id AS {end}_id")
            links = lookup_join(links, endpoint_ids, [end])
        ids = array_sort(array("src_id", "dst_id"))
        return links.select(
            ids[0].alias("class_id"), ids[1].alias("other_class_id"), "jaccard"
        )

    def link_counts(self) -> DataFrame:
        """Return ``(doc_id, n_links)``, the number of other rows linked to each row.

        Costs the same as ``links``. Exact duplicates are counted without generating their pairs.
        """
        rows = self._rows().select("doc_id", col("node").alias("id"))
        sizes = store(rows.groupBy("id").count())
        counts = to_neighbours(self._links.rows.drop("jaccard"), sizes).unionByName(
            sizes.rows
        )
        totals = counts.groupBy("id").agg((F.sum("count") - 1).alias("n_links"))
        return lookup_join(rows, sizes.bounding(totals), ["id"]).select(
            "doc_id", "n_links"
        )

    @cached_property
    def _links(self) -> Saved:
        return self._verified(self._across(self._uncrowded_members(None)))

    def _rows(self) -> DataFrame:
        """Return every row with its ``node``. Each row with no words gets its own node."""
        rows = self._sketches.select(*ROW_KEY, "doc_id", "n_shingles", "digest", "row")
        with_nodes = lookup_join(rows, self._nodes, ["digest"], "left")
        return with_nodes.withColumn("node", coalesce("node", "row"))

    def _class_ids(self) -> Saved:
        return store(
            self._rows().groupBy("node").agg(F.min("doc_id").alias("class_id"))
        )

    def _grouped(self) -> DataFrame:
        """Return every row with the id and key of its group's canonical row as ``keeper``."""
        clusters = _find_components(self._verified(self._likeliest()))
        cross_links = self._verified(self._across(self._uncrowded_members(clusters)))
        rows = _map_to_components(self._rows(), "node", clusters)
        if cross_links.count:
            edges = _map_to_components(
                _map_to_components(cross_links.rows, "src", clusters), "dst", clusters
            )
            rows = _map_to_components(
                rows, "node", _find_components(checkpoint(_deduplicate_pairs(edges)))
            )
        rows = store(rows.select(*ROW_KEY, "doc_id", "n_shingles", "node")).rows
        key = struct(*ROW_KEY).alias("key")
        order = struct(isnull("doc_id").alias("last"), "doc_id", key)
        return lookup_join(
            rows, rows.groupBy("node").agg(F.min(order).alias("keeper")), ["node"]
        )

    def _uncrowded_members(self, clusters: Saved | None) -> DataFrame:
        """Return tile members with their ``group``, after splitting up skewed tiles."""

        def assign_groups(members: DataFrame) -> DataFrame:
            return _map_to_components(
                members.withColumn("group", col("node")), "group", clusters
            )

        large_tiles = assign_groups(self._members.where(f"tile_size > {CROWDED_NODES}"))
        skewed_tiles = checkpoint(
            _find_mixed_tiles(large_tiles, strangers=CROWDED_NODES)
        )
        if not skewed_tiles.count:
            return assign_groups(self._members)
        sets = self._shingles_of(
            lookup_join(large_tiles, skewed_tiles, ["tile"], "left_semi")
        )
        counts = _explode_shingles(sets).groupBy("shingle").count()
        frequent = store(counts.where(f"count > {BLOCK_NODES}"))
        sets.release()
        return assign_groups(_get_tile_members(self._with_demoted(frequent)))

    def _with_demoted(self, frequent: Saved) -> DataFrame:
        """Recompute node ``tiles`` with the frequent ``(shingle, count)`` entries ordered last."""
        masked = frequent.rows.select(
            "shingle", explode(lit(_BAND_MASKS)).alias("mask")
        )
        demoted_tiles = store(masked.selectExpr("shingle ^ mask AS tile"))
        entries = self._sets.select("node", explode("tiles").alias("tile"))
        sets = self._shingles_of(
            lookup_join(entries, demoted_tiles, ["tile"], "left_semi")
        )
        counts = lookup_join(
            _explode_shingles(sets), frequent, ["shingle"], "left"
        ).fillna(0)
        by_node = counts.groupBy("node").agg(
            collect_list(struct("shingle", "count")).alias("uses")
        )
        retile_fn = partial(
            _recompute_tiles, self._similarity.fraction, self._commonness
        )
        new_tiles = store(
            by_node.mapInArrow(retile_fn, "node long, chosen array<long>")
        )
        for table in (demoted_tiles, sets, frequent):
            table.release()
        joined = self._sets.join(new_tiles.lookup, "node", "left")
        return joined.withColumn("tiles", coalesce("chosen", "tiles"))

    def _shingles_of(self, nodes: DataFrame) -> Saved:
        """Re-read the source texts to build ``(node, shingles)`` for each distinct ``node``."""
        ids = self._nodes.bounding(nodes.select("node").distinct())
        keys = self._sets.join(bounded(ids).lookup, "node", "left_semi").select(
            *ROW_KEY, "node"
        )
        texts = lookup_join(
            select_with_row_key(self._docs, "text"), keys, ROW_KEY
        ).select("node", "text")
        shingle_fn = partial(_shingle_batches, self._similarity.shingle)
        return store(
            texts.distinct().mapInArrow(shingle_fn, "node long, shingles binary")
        )

    def _likeliest(self) -> DataFrame:
        """Pair each node with its best candidate in each of its blocks.

        Multi-block tiles are hash-partitioned twice with different salts so that blocks overlap.
        """
        num_blocks = F.ceil(col("tile_size") / BLOCK_NODES)
        salts = sequence(lit(1), least(num_blocks, lit(2)))
        block = pmod(xxhash64("tile", "node", "deal"), num_blocks)
        salted = self._members.withColumn("deal", explode(salts))
        assigned = salted.withColumns({"block": block, "cell": array("deal", block)})
        return self._screen(
            assigned.withColumn("group", col("node")), likeliest_only=True
        )

    def _across(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs of nodes from different groups.

        The blocks of a tile's largest group are not compared with each other.
        """
        other_blocks = F.ceil((col("tile_size") - col("top.settled")) / BLOCK_NODES)
        top_blocks = F.ceil(col("top.settled") / BLOCK_NODES)
        is_small = col("tile_size") <= BLOCK_NODES
        is_other = col("group") != col("top.group")
        node_hash = xxhash64("tile", "node")
        block = (
            when(is_small, 0)
            .when(is_other, pmod(node_hash, other_blocks))
            .otherwise(other_blocks + pmod(node_hash, top_blocks))
        )
        num_block_pairs = (
            when(is_small, 1)
            .when(is_other, other_blocks + top_blocks)
            .otherwise(other_blocks)
        )
        assigned = (
            lookup_join(members, _find_mixed_tiles(members, strangers=0), ["tile"])
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), num_block_pairs - 1)))
            .withColumn("cell", sort_array(array("block", "partner")))
        )
        return self._screen(assigned, likeliest_only=False)

    def _screen(self, members: DataFrame, likeliest_only: bool) -> DataFrame:
        """Return the pairs in each ``cell`` (one or two blocks) that pass the bitmap filter."""
        nodes = collect_list(struct("block", "node", "group", "n_shingles", "bitmap"))
        cells = (
            members.repartition("tile", "cell")
            .groupBy("tile", "cell")
            .agg(nodes.alias("nodes"))
        )
        candidate_fn = partial(
            _generate_candidate_batches, self._similarity.fraction, likeliest_only
        )
        return _deduplicate_pairs(
            cells.select("nodes").mapInArrow(candidate_fn, "src long, dst long")
        )

    def _verified(self, candidates: DataFrame) -> Saved:
        """Return ``(src, dst, jaccard)`` for the candidate pairs that meet the threshold."""
        pairs = checkpoint(candidates.withColumn("jaccard", lit(None).cast("double")))
        if not pairs.count:
            return pairs
        sets = self._shingles_of(
            explode_endpoints(pairs.rows).withColumnRenamed("id", "node")
        )
        joined = pairs.rows.select("src", "dst")
        for end in ("src", "dst"):
            endpoint_sets = sets.select(f"node AS {end}", f"shingles AS {end}_shingles")
            joined = salted_join(
                joined, endpoint_sets.rows, [end], keyed_like=pairs.rows
            )
        verify_fn = partial(_verify_pairs, self._similarity.fraction)
        links = checkpoint(
            joined.mapInArrow(verify_fn, "src long, dst long, jaccard double")
        )
        sets.release()
        return links


def _commonness(docs: DataFrame, width: int) -> Broadcast:
    """Broadcast each hashed counter's frequency level: log2 of its count relative to the mean."""

    def count_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, int]]:
        for _, texts in iter_text_slices(batches):
            yield _counter_indices(np.concatenate(build_shingle_sets(texts, width))), 1

    counts = sum_counters(docs.select("text"), count_shingles, _COUNTERS)
    levels = np.log2(np.maximum(counts / (counts.mean() + 1), 1), dtype=np.float32)
    return docs.sparkSession.sparkContext.broadcast(levels.astype(np.uint8))


def _counter_indices(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_COUNTERS - 1)


def _build_sketches(
    similarity: SimilaritySettings,
    commonness: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    threshold = similarity.fraction
    # Allocate four bits for each shingle by which two linked sets may differ.
    narrow_bits_per_shingle = float(8 * (1 - threshold) / (1 + threshold))
    for rows, texts in iter_text_slices(batches):
        sets = build_shingle_sets(texts, similarity.shingle)
        tiles = [
            _compute_prefix_tiles(
                shingles, commonness.value[_counter_indices(shingles)], threshold
            )
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                **{name: rows[name] for name in (*ROW_KEY, "doc_id")},
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "narrow": [
                    build_bitmap(shingles, narrow_bits_per_shingle) for shingles in sets
                ],
                "wide": [
                    build_bitmap(shingles, _WIDE_BITS_PER_SHINGLE) for shingles in sets
                ],
                "tiles": build_list_array(
                    np.concatenate(tiles), np.array([len(keys) for keys in tiles])
                ),
            }
        )


def _compute_prefix_tiles(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return tile keys for a sorted set's rarest shingles, in its own and smaller matches' bands."""
    min_overlap = ceil(threshold * len(shingles))
    prefix = shingles[
        np.argsort(levels, kind="stable")[: len(shingles) - min_overlap + 1]
    ]
    masks = _BAND_MASKS[size_band(min_overlap) : size_band(len(shingles)) + 1]
    return np.bitwise_xor.outer(masks, prefix.view(np.int64)).ravel()


def _explode_shingles(sets: Saved) -> DataFrame:
    """Explode ``(node, shingles)`` into one ``(node, shingle)`` row per shingle."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = Texts.of(batch["shingles"])
            nodes = np.repeat(batch["node"].to_numpy(), packed.lengths // 8)
            yield pa.record_batch(
                {"node": nodes, "shingle": packed.data.view(np.int64)}
            )

    return sets.rows.mapInArrow(unpack, "node long, shingle long")


def _recompute_tiles(
    threshold: Fraction, commonness: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = []
        for shingle_counts in batch["uses"]:
            shingles, counts = (
                field.to_numpy() for field in shingle_counts.values.flatten()
            )
            order = np.argsort(shingles.view(np.uint64))
            levels = counts << 8 | commonness.value[_counter_indices(shingles)]
            tiles.append(
                _compute_prefix_tiles(shingles[order], levels[order], threshold)
            )
        yield pa.record_batch({"node": batch["node"], "chosen": tiles})


def _find_mixed_tiles(members: DataFrame, strangers: int) -> DataFrame:
    """Return ``(tile, top)`` where over ``strangers`` nodes are outside the largest group, ``top``."""
    group_sizes = members.groupBy("tile", "tile_size", "group").agg(
        count("*").alias("settled")
    )
    top_groups = group_sizes.groupBy("tile", "tile_size").agg(
        F.max(struct("settled", "group")).alias("top")
    )
    return top_groups.where(f"tile_size - top.settled > {strangers}").select(
        "tile", "top"
    )


def _get_tile_members(sets: DataFrame) -> DataFrame:
    """Return ``(node, tile, tile_size, n_shingles, bitmap)`` for tiles with more than one node.

    Near-duplicates share many tiles, so tiles with identical members are deduplicated.
    """
    entries = sets.select("node", explode("tiles").alias("tile"))
    tiles = entries.groupBy("tile").agg(
        count("*").alias("tile_size"), bit_xor(xxhash64("node")).alias("nodes_hash")
    )
    by_membership = tiles.where("tile_size > 1").groupBy("tile_size", "nodes_hash")
    distinct_tiles = by_membership.agg(F.min("tile").alias("tile")).drop("nodes_hash")
    members = store(lookup_join(entries, distinct_tiles, ["tile"]))
    shared_tiles = collect_list(struct("tile", "tile_size")).alias("shared")
    by_node = members.rows.groupBy("node").agg(shared_tiles)
    joined = sets.join(members.bounding(by_node).lookup, "node")
    wide_bitmap = when(array_max("shared.tile_size") > _FEW_NODES, col("wide")).alias(
        "wide"
    )
    signatures = store(
        joined.select("node", "n_shingles", "narrow", wide_bitmap, "shared")
    )
    members.release()
    bitmap_expr = f"if(tile_size > {_FEW_NODES}, wide, narrow) AS bitmap"
    exploded = signatures.rows.select("*", inline("shared"))
    return exploded.selectExpr("node", "tile", "tile_size", "n_shingles", bitmap_expr)


def _generate_candidate_batches(
    threshold: Fraction, likeliest_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [field.to_numpy(False) for field in batch["nodes"].flatten().flatten()]
        ends = np.cumsum(batch["nodes"].value_lengths().to_numpy()).tolist()
        sources, targets = [], []
        for start, end in zip([0, *ends], ends):
            cell = (field[start:end] for field in fields)
            for node, candidates in _find_cell_candidates(
                *cell, threshold, likeliest_only
            ):
                sources += [node] * len(candidates)
                targets += candidates
            if len(sources) > BLOCK_NODES**2 or end == ends[-1]:
                yield pa.record_batch(
                    list(np.array([sources, targets], np.int64)), ["src", "dst"]
                )
                sources, targets = [], []


def _find_cell_candidates(
    blocks: np.ndarray,
    nodes: np.ndarray,
    groups: np.ndarray,
    sizes: np.ndarray,
    bitmaps: np.ndarray,
    threshold: Fraction,
    likeliest_only: bool,
) -> Iterator[tuple[int, list[int]]]:
    """Yield each node's candidates from the other block, or from earlier nodes of a single block."""
    order = np.lexsort((nodes, blocks))
    blocks = blocks[order]
    nodes = nodes[order]
    groups = groups[order]
    sizes = sizes[order]
    signatures = stack_bitmaps(bitmaps[order])
    second_block_start = int(blocks.searchsorted(blocks[-1]))
    for i in range(second_block_start or 1, len(nodes)):
        others = slice(second_block_start or i)
        max_overlaps = overlap_upper_bounds(
            signatures[i], sizes[i], signatures[others], sizes[others]
        )
        unions = sizes[i] + sizes[others] - max_overlaps
        eligible = _meets_threshold(max_overlaps, unions, threshold) & (
            groups[others] != groups[i]
        )
        if eligible.any():
            selected = (
                [np.argmax(eligible * max_overlaps / unions)]
                if likeliest_only
                else eligible
            )
            yield int(nodes[i]), nodes[others][selected].tolist()


def _shingle_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        packed = [shingles.tobytes() for shingles in build_shingle_sets(texts, width)]
        yield pa.record_batch({"node": rows["node"], "shingles": packed})


def _verify_pairs(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src_sets, dst_sets = (
            [
                np.frombuffer(packed.as_buffer(), np.uint64)
                for packed in batch[f"{end}_shingles"]
            ]
            for end in ("src", "dst")
        )
        overlaps = np.array(list(map(overlap, src_sets, dst_sets)), np.int64)
        unions = (
            np.array([len(a) + len(b) for a, b in zip(src_sets, dst_sets)], np.int64)
            - overlaps
        )
        scored = batch.select(["src", "dst"]).append_column(
            "jaccard", pa.array(overlaps / unions)
        )
        yield scored.filter(_meets_threshold(overlaps, unions, threshold))


def _meets_threshold(
    overlaps: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlaps * threshold.denominator >= unions * threshold.numerator


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _find_components(links: Saved) -> Saved | None:
    """Return ``(id, component)`` for every link endpoint, or None if there are no links."""
    if not links.count:
        return None
    graph = Graph(explode_endpoints(links.rows), links.rows)
    return checkpoint(connected_components(graph).select("id", "component"))


def _map_to_components(
    rows: DataFrame, column: str, components: Saved | None
) -> DataFrame:
    """Replace each node in ``column`` with its component, if it has one."""
    if components is None:
        return rows
    mapping = components.select(f"id AS `{column}`", "component")
    joined = lookup_join(rows, mapping, [column], "left")
    return joined.withColumn(column, coalesce("component", column)).drop("component")
