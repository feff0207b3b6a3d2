"""Near-duplicate grouping with circulant MinHash, LSH banding and exact verification.

1. Documents with identical shingle sets collapse into one *node*, so duplicates are never paired.
2. Each band of a node's ``circulant`` signature assigns it to a *bucket*.
3. Buckets around the same well-connected node, their *leader*, merge into one *candidate cluster*.
   Near-duplicates are therefore compared only once, even though they share many buckets.
4. The ``crowds`` module compares the full sets to find links spanning each cluster's components.

Bucket sizes are not capped. A link can only be missed if its two texts share no band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from tagweave.llm.batches import build_list_array, iter_text_slices
from tagweave.llm.circulant import CirculantHasher, required_band_count
from tagweave.llm.crowds import link_candidate_clusters
from tagweave.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_with_row_key,
    exclude_by_row_key,
)
from tagweave.llm.shingles import build_shingle_sets
from tagweave.operators.graph import Graph, explode_endpoints
from tagweave.operators.joins import bloom_filter_rows, lookup_join
from tagweave.operators.network.components import connected_components
from tagweave.sources.scratch import Saved, store

_SKETCH_SCHEMA = f"{ROW_KEY_SCHEMA}, doc_id long, n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking texts whose ``shingle``-word shingle sets meet a Jaccard ``threshold``.

    See ``shingles.build_shingle_sets`` for how sets are built. Each band has ``rows`` hash values.
    The band count is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss``.
    """

    shingle: int = 5
    threshold: float = 0.8
    rows: int = 5
    miss: float = 1e-8
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle, self.rows) < 1:
            raise ValueError("shingle and rows must be positive")
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and miss between 0 and 1"
            )

    def hasher(self) -> CirculantHasher:
        """Build a seeded hasher whose two permutations are identical on every executor."""
        bands = required_band_count(self.threshold, self.rows, self.miss)
        return CirculantHasher(bands, self.rows, self.seed)


def find_minhash_groups(
    docs: DataFrame, banding: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest id in the connected component, or null if all ids are null. A
    row is kept if its id equals ``component_id``, so identical rows are kept or dropped together.
    Texts that are null or have no words produce no shingles and are never linked.
    """
    return _grouped(docs, banding).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, banding: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``find_minhash_groups`` marks as kept, with all their columns."""
    duplicate_keys = _grouped(docs, banding).where("NOT kept").select(*ROW_KEY)
    return exclude_by_row_key(docs, store(duplicate_keys.distinct()))


def _grouped(docs: DataFrame, banding: MinHashSettings) -> DataFrame:
    texts = select_with_row_key(docs, col("doc_id").cast("long"), "text")
    sketches = store(
        texts.mapInArrow(partial(_build_sketches, banding), _SKETCH_SCHEMA)
    ).rows
    by_digest = sketches.where("n_shingles > 0").groupBy("digest")
    deduped = by_digest.agg(
        F.min("doc_id").alias("doc_id"),
        F.min(struct(*ROW_KEY, "buckets")).alias("first"),
    )
    nodes = store(
        deduped.select(
            "digest", "doc_id", "first.*", monotonically_increasing_id().alias("node")
        )
    )
    clusters = _build_candidate_clusters(nodes.rows)
    sets = _load_shingle_sets(docs, nodes.rows, clusters, banding.shingle)
    links = link_candidate_clusters(
        clusters, sets, Fraction(banding.threshold).limit_denominator(10_000)
    )
    component_ids = _assign_component_ids(nodes.rows, links)
    for table in (nodes, clusters, sets, links):
        table.release()
    rows = lookup_join(sketches.drop("buckets"), component_ids, ["digest"], "left")
    labeled = rows.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labeled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _build_sketches(
    banding: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = banding.hasher()
    for rows, texts in iter_text_slices(batches):
        sets = build_shingle_sets(texts, banding.shingle)
        buckets = hasher.buckets(sets)
        yield pa.record_batch(
            {
                **{name: rows[name] for name in (*ROW_KEY, "doc_id")},
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "buckets": build_list_array(
                    buckets.ravel(), np.full(len(sets), buckets.shape[1])
                ),
            }
        )


def _build_candidate_clusters(nodes: DataFrame) -> Saved:
    """Merge buckets into candidate clusters, returned as ``(leader, node)`` rows.

    Any two nodes in a bucket share a leader, or one is the other's leader. Nodes are scored by the
    total size of their shared buckets, as a higher score means a node is more central among its
    near-duplicates. A bucket's leader is the top-scoring node sharing a bucket with any member.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = store(entries.groupBy("bucket").count().where("count > 1"))
    members = store(_prefiltered_join(entries, shared_buckets, ["bucket"]))
    best = members.rows.groupBy("node").agg(
        struct(F.sum("count"), "node").alias("best")
    )
    for source, target in [("node", "bucket"), ("bucket", "node"), ("node", "bucket")]:
        propagated = lookup_join(members.rows, members.bounding(best), [source])
        best = propagated.groupBy(target).agg(F.max("best").alias("best"))
    assigned = lookup_join(members.rows, members.bounding(best), ["bucket"])
    clusters = store(
        assigned.selectExpr("best.node AS leader", "node")
        .where("leader <> node")
        .distinct()
    )
    shared_buckets.release()
    members.release()
    return clusters


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, clusters: Saved, width: int
) -> Saved:
    """Re-read the source texts to build ``(node, shingles)`` for cluster leaders and members."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            packed = [
                shingles.tobytes() for shingles in build_shingle_sets(texts, width)
            ]
            yield pa.record_batch({"node": rows["node"], "shingles": packed})

    node_ids = clusters.rows.select(
        explode(array("leader", "node")).alias("node")
    ).distinct()
    keys = store(
        nodes.select(*ROW_KEY, "node").join(clusters.bounding(node_ids).lookup, "node")
    )
    texts = _prefiltered_join(
        select_with_row_key(docs, "text"), keys, list(ROW_KEY)
    ).select("node", "text")
    sets = store(
        texts.distinct().mapInArrow(shingle_batches, "node long, shingles binary")
    )
    keys.release()
    return sets


def _assign_component_ids(nodes: DataFrame, links: Saved) -> Saved:
    """Return ``(digest, component_id)`` for every node."""
    components = connected_components(Graph(explode_endpoints(links.rows), links.rows))
    joined = nodes.select("digest", "doc_id", "node").join(
        links.bounding(components.selectExpr("id AS node", "component")).lookup,
        "node",
        "left",
    )
    groups = store(
        joined.selectExpr("digest", "doc_id", "coalesce(component, node) AS component")
    )
    min_ids = groups.rows.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = lookup_join(groups.rows, groups.bounding(min_ids), ["component"])
    component_ids = store(labeled.select("digest", "component_id"))
    groups.release()
    return component_ids


def _prefiltered_join(rows: DataFrame, table: Saved, on: list[str]) -> DataFrame:
    """Run a highly selective inner join without shuffling the unmatched ``rows``."""
    return lookup_join(
        rows if table.is_small else bloom_filter_rows(rows, table, on), table, on
    )
