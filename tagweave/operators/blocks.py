"""Iterative aggregation of vectors along all edges, without reshuffling the edges.

Edges are partitioned once into blocks of bounded size, and each block holds replicas of its edges'
endpoints (a vertex cut; Gonzalez et al., "PowerGraph", 2012). In each iteration, every block
aggregates over its local edges. Only the sums of shared vertices are shuffled: to the vertex's
*home* block, then back to its replicas. A hub therefore costs two vectors per block rather than
one per edge. Small connected groups of vertices are co-located, and then need no shuffle
regardless of the number of blocks.

Blocks are stored as co-partitioned RDDs, which Spark can union without a shuffle.
"""

from collections.abc import Callable
from math import ceil
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, when

from tagweave.operators import block_tasks as tasks
from tagweave.operators.graph import (
    ENDS,
    degrees,
    explode_endpoints,
    with_endpoint_values,
)
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store

# Target block size, measured as edge count times vector width.
BLOCK_NUMBERS = 1 << 24
# Blocks may be as small as this so that every core gets one.
_MIN_BLOCK_EDGES = 20_000
# Maximum degree of a leader, a vertex whose neighbours' edges are co-located in its block.
# The number of those edges is at most the square of this value.
_LEADER_DEGREE = 100
# Iterations between vector checkpoints. Intermediate vectors are only cached.
_CHECKPOINT_INTERVAL = 8

Measure = Callable[[np.ndarray], Any]


class EdgeBlocks:
    """A partitioned ``(src, dst, weight)`` graph with a vector of about ``width`` per vertex.

    ``start`` is an expression for the initial vector, an array of doubles. It may reference the
    vertex's ``id``, ``degree`` and total ``weight``, and the columns of ``attrs``, which are null
    for unmatched vertices. Callbacks receive vectors in batches, as the columns of a matrix.
    """

    def __init__(
        self, edges: DataFrame, width: int, start: Column, attrs: Bounded | None = None
    ):
        self._spark = edges.sparkSession
        self._id_type = edges.schema["src"].dataType
        stored_edges = store(
            edges.selectExpr(*ENDS, "coalesce(double(weight), 0D) AS weight")
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        min_blocks = min(n_cores, 2 + stored_edges.count // _MIN_BLOCK_EDGES)
        self.n_edges = stored_edges.count
        self.n_blocks = max(
            ceil(stored_edges.count * width / BLOCK_NUMBERS), min_blocks
        )
        self._placed = store(_partition_edges(stored_edges.rows, self.n_blocks))
        stored_edges.release()
        self._packed = (
            _replicate_vertices(self._placed.rows, attrs)
            .unionByName(self._placed.rows, allowMissingColumns=True)
            .repartitionById(self.n_blocks, "block")
            .withColumn("vector", when(col("id").isNotNull(), start))
            .mapInArrow(tasks.pack, "block bigint, name string, part binary")
            .rdd.map(lambda row: (row[0], row[1:]))
            .partitionBy(self.n_blocks)
        )
        self._edges, self._links, self._vectors = (
            _persist(self._part(name)) for name in ("edges", "links", "vectors")
        )
        self._passes, self.tally = 0, 0.0

    def step(
        self,
        flows: Callable,
        update: Callable,
        measure: Measure | None = None,
        n_bytes: int = 8,
    ) -> list:
        """Run one iteration and return the per-block results of ``measure`` on the new vectors.

        ``flows(src, dst, weight)`` receives the endpoint vectors of a batch of edges and returns
        the messages to ``src`` and ``dst``. An optional third value is summed into ``tally``.
        ``update(vectors, sums)`` computes new vectors from the old ones and their summed messages.
        Sums are quantized to the ``n_bytes`` most significant of their eight bytes.
        """
        sums = _persist(self._keep([self._edges, self._vectors], tasks.add_up, flows))
        partial_sums = self._send([self._links, sums], tasks.to_homes, n_bytes)
        final_sums = self._send(
            [self._links, sums, partial_sums], tasks.to_copies, n_bytes
        )
        parts = [self._links, self._vectors, sums, partial_sums, final_sums]
        metrics = self._advance(
            self._keep(parts, tasks.settle, update, n_bytes), measure
        )
        sums.unpersist()
        return metrics

    def transform(self, func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Transform each vector independently with ``func``."""
        self._advance(self._keep([self._vectors], tasks.transform, func), None)

    def measure(self, measure: Measure | None) -> list:
        """Evaluate ``measure`` on each block's vectors, covering every vertex exactly once."""
        results = self._keep(
            [self._links, self._vectors], tasks.survey, measure
        ).collect()
        self.tally = sum(tally for tally, _ in results)
        return [value for _, values in results for value in values]

    def finish(self) -> Saved:
        """Checkpoint ``(id, degree, vector)`` and release the blocks' cached and stored data."""
        tables = self._keep(
            [self._links, self._vectors, self._part("names")], tasks.export
        )
        schema = (
            f"id {self._id_type.simpleString()}, degree bigint, vector array<double>"
        )
        df = self._spark.createDataFrame(tables, "rows binary").mapInArrow(
            tasks.unpack, schema
        )
        result = checkpoint(df)
        for cached in (self._edges, self._links, self._vectors):
            cached.unpersist()
        self._placed.release()
        return result

    def _advance(self, vectors: RDD, measure: Measure | None) -> list:
        previous_vectors, self._vectors = self._vectors, _persist(vectors)
        self._passes += 1
        if self._passes % _CHECKPOINT_INTERVAL == 0:
            vectors.checkpoint()
        metrics = self.measure(measure)
        previous_vectors.unpersist()
        return metrics

    def _part(self, name: str) -> RDD:
        return self._keep([self._packed], tasks.open_part, name)

    def _keep(self, parts: list[RDD], task: Callable, *args: Any) -> RDD:
        """Run ``task`` on each block's ``parts``, preserving the partitioning."""
        combined = self._spark.sparkContext.union(parts)
        return combined.mapPartitionsWithIndex(tasks.make_block_task(task, *args), True)

    def _send(self, parts: list[RDD], task: Callable, *args: Any) -> RDD:
        """Run ``task`` on each block's ``parts`` and shuffle its output to the target blocks."""
        combined = self._spark.sparkContext.union(parts)
        messages = combined.mapPartitionsWithIndex(tasks.make_block_task(task, *args))
        return messages.partitionBy(self.n_blocks)


def _partition_edges(edges: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each edge a ``block``, tending to co-locate small connected groups of vertices.

    Each edge is owned by its lower-degree endpoint, so only hubs are widely replicated and no
    vertex owns more than ``sqrt(2 * n_edges)`` edges. The owner is in turn placed by its
    highest-degree neighbour that is eligible as a leader, as is the rest of its group.
    """
    ranks = ", ".join(f"shiftleft({end}_degree, 32) + hash({end})" for end in ENDS)
    eligible = f"greatest(src_degree, dst_degree) <= {_LEADER_DEGREE}"
    with_owner = with_endpoint_values(
        edges, checkpoint(degrees(edges)), "degree"
    ).selectExpr(
        *ENDS,
        "weight",
        f"least({ranks}) AS owner",
        f"if({eligible}, greatest({ranks}), 0) AS lead",
    )
    key = "greatest(owner, max(lead) OVER (PARTITION BY owner))"
    return with_owner.selectExpr(
        *ENDS, "weight", f"int(pmod(xxhash64({key}), {n_blocks})) AS block"
    )


def _replicate_vertices(edges: DataFrame, attrs: Bounded | None) -> DataFrame:
    """Replicate each vertex to every ``block`` that contains one of its edges.

    The row in the vertex's ``home`` block lists the other blocks in ``copies``.
    """
    vertices = (
        explode_endpoints(edges, ["block", "weight"])
        .groupBy("id")
        .agg(
            expr("sort_array(collect_set(block)) AS blocks"),
            expr("count(1) AS degree"),
            expr("sum(weight) AS weight"),
        )
    )
    if attrs:
        vertices = vertices.join(attrs.lookup, "id", "left")
    return (
        vertices.withColumn("home", expr("blocks[pmod(hash(id), size(blocks))]"))
        .withColumn("block", explode("blocks"))
        .withColumn(
            "copies", expr("if(block = home, array_remove(blocks, home), array())")
        )
        .drop("blocks")
    )


def _persist(rdd: RDD) -> RDD:
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)
