"""Aggregate a fixed-size array of counters over all rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TallyFunction = Callable[
    [Iterator[pa.RecordBatch]], Iterable[tuple[np.ndarray, np.ndarray | int]]
]

_STRIPE_SIZE = 1 << 12
_STRIPE_SCHEMA = "stripe long, counts binary"


def sum_counters(df: DataFrame, tally_fn: TallyFunction, size: int) -> np.ndarray:
    """Sum ``size`` counters; ``tally_fn`` maps a task's batches to ``(indices, increments)``.

    Each task builds a local array. The arrays are split into stripes and summed on the executors,
    so the driver receives a single array regardless of the number of tasks.
    """
    n_stripes = -(-size // _STRIPE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_stripes * _STRIPE_SIZE, np.int64)
        for indices, increments in tally_fn(batches):
            np.add.at(counters, indices, increments)
        yield _encode(enumerate(counters.reshape(n_stripes, _STRIPE_SIZE)))

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for stripe, counts in _decode_stripes(batches):
            totals[stripe] = totals.get(stripe, 0) + counts
        yield _encode(totals.items())

    partial_counts = df.mapInArrow(count_partition, _STRIPE_SCHEMA).repartition(
        "stripe"
    )
    merged_counts = partial_counts.mapInArrow(merge_stripes, _STRIPE_SCHEMA).toArrow()
    counters = np.zeros((n_stripes, _STRIPE_SIZE), np.int64)
    for stripe, counts in _decode_stripes(merged_counts.to_batches()):
        counters[stripe] = counts
    return counters.ravel()[:size]


def _encode(stripes: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    """Serialize each nonzero stripe using the smallest integer type that fits its counts."""
    packed = {
        stripe: counts.astype(np.min_scalar_type(max_count)).tobytes()
        for stripe, counts in stripes
        if (max_count := counts.max())
    }
    columns = [
        pa.array(list(packed), pa.int64()),
        pa.array(list(packed.values()), pa.binary()),
    ]
    return pa.record_batch(columns, ["stripe", "counts"])


def _decode_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
            packed = counts.as_buffer()
            yield stripe, np.frombuffer(
                packed, f"u{len(packed) // _STRIPE_SIZE}"
            ).astype(np.int64)
