"""Next-byte counts for each context, stored in a table that grows with the corpus.

Counter keys contain the full context, so contexts never collide. The most frequent contexts are
broadcast, and the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, length, shiftright, struct

from tagweave.llm.batches import counts_to_offsets
from tagweave.llm.bit_models import ORDERS, build_counter_keys, factorize_ngrams
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Saved, store

# Maximum number of counters to broadcast, at 16 bytes each. Does not affect scores.
COMMON_COUNTERS = 1 << 21

WANTED_SCHEMA = "owner long, context long"


@dataclass(frozen=True)
class Counts:
    """In-memory counters for a set of contexts, stored as sorted keys and cumulative counts."""

    keys: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counters: pa.Table | pa.RecordBatch) -> "Counts":
        """Build from ``(key, count)`` rows in any order, deduplicating by key."""
        keys, first_indices = np.unique(counters["key"].to_numpy(), return_index=True)
        return cls(keys, counts_to_offsets(counters["count"].to_numpy()[first_indices]))

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the contexts that have no counters in this table."""
        return self.keys.searchsorted(contexts << 8) == self.keys.searchsorted(
            contexts + 1 << 8
        )

    def of_bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the counts of 0 and 1 after each context and bit prefix, by n-gram, bit and order.

        Bytes that share a bit prefix form a contiguous key range, which each further bit halves.
        """
        keys, inverse = np.unique(
            build_counter_keys(grams).ravel(), return_inverse=True
        )
        counts = np.empty((len(keys), 8, 2), np.float32)
        low = self._below(keys & ~255)
        high = self._below((keys | 255) + 1)
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self._below((keys >> shift | 1) << shift)
            counts[:, bit, 0], counts[:, bit, 1] = middle - low, high - middle
            is_one = keys >> shift & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return counts.take(inverse.reshape(-1, len(ORDERS)), axis=0).transpose(
            0, 2, 1, 3
        )

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self.totals.take(self.keys.searchsorted(keys))


@dataclass(frozen=True)
class BroadcastCounts:
    """``Counts`` broadcast as plain arrays, so they can be unpickled without this package."""

    arrays: Broadcast

    @property
    def value(self) -> Counts:
        """The broadcast arrays wrapped as ``Counts``."""
        return Counts(*self.arrays.value)


@dataclass(frozen=True)
class ContextCounts:
    """Broadcast ``Counts`` for common contexts, and ``(context, counters)`` rows for any others."""

    common: BroadcastCounts
    rare: Saved | None

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Look up the rare counters for each ``(owner, context)`` as ``(owner, key, count)``."""
        return lookup_join(wanted, self.rare, ["context"]).select(
            "owner", inline("counters")
        )


def count_contexts(grams: DataFrame) -> ContextCounts:
    """Aggregate the corpus's ``(gram, count)`` rows into counters for every context order."""
    partial_counts = grams.mapInArrow(_count_by_order, "key long, count long")
    counters = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    contexts = store(
        counters.groupBy(shiftright("key", 8).alias("context")).agg(
            length(F.bin(F.sum("count"))).alias("digits"),
            collect_list(struct("key", "count")).alias("counters"),
        )
    )
    histogram = sorted(
        contexts.rows.groupBy("digits").agg(F.sum(F.size("counters"))).collect()
    )[::-1]
    totals = accumulate(size for _, size in histogram)
    broadcast_bins = [
        digits
        for (digits, _), total in zip(histogram, totals)
        if total <= COMMON_COUNTERS
    ]
    is_common = col("digits") >= min(broadcast_bins, default=64)
    common = Counts.of(
        contexts.rows.where(is_common).select(inline("counters")).toArrow()
    )
    rare_df = contexts.rows.where(~is_common).drop("digits")
    rare = store(rare_df) if len(broadcast_bins) < len(histogram) else None
    contexts.release()
    arrays = grams.sparkSession.sparkContext.broadcast((common.keys, common.totals))
    return ContextCounts(BroadcastCounts(arrays), rare)


def find_missing_contexts(
    common: Counts, owners: np.ndarray, grams: np.ndarray
) -> list[pa.RecordBatch]:
    """Return the distinct ``(owner, context)`` pairs of ``grams`` that are not in ``common``."""
    unique_grams, inverse = factorize_ngrams(grams)
    contexts = build_counter_keys(unique_grams) >> 8
    rows, orders = np.nonzero(common.lacks(contexts).take(inverse, axis=0))
    missing = pa.table(
        {"owner": owners[rows], "context": contexts[inverse[rows], orders]}
    )
    return (
        missing.group_by(missing.column_names, use_threads=False)
        .aggregate([])
        .to_batches()
    )


def _count_by_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = build_counter_keys(batch["gram"].to_numpy().view(np.uint64))
        counts = np.repeat(batch["count"].to_numpy(), len(ORDERS))
        yield pa.record_batch({"key": keys.ravel(), "count": counts})
