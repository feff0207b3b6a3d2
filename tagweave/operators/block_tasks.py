"""Executor-side functions for ``blocks.EdgeBlocks``, each operating on a single block.

Records are ``(block, (name, part))``. Vertices are sorted by id within each block, so blocks agree
on the order of their shared vertices and can exchange values without ids. Vectors are stored as
the columns of a matrix.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = dict[Any, Any]
Record = tuple[int, tuple[Any, Any]]

# Edges and vertices are processed in chunks of about this many vector elements.
_SLICE_NUMBERS = 1 << 20


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a block's edge and vertex rows to ``(block, name, part)``, pickling each part."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    vertices = table.filter(table["id"].is_valid()).sort_by("id")
    edges = table.select(["src", "dst", "weight"]).drop_null()
    ids, home, replicas, vectors = (
        vertices[name].combine_chunks() for name in ("id", "home", "copies", "vector")
    )
    number = table["block"][0].as_py()
    home = home.to_numpy()
    remote_indices = np.flatnonzero(home != number)
    endpoints = [pc.index_in(edges[end], ids).to_numpy() for end in ("src", "dst")]
    parts = {
        "names": vertices.select(["id", "degree"]).filter(home == number),
        "edges": (*endpoints, edges["weight"].to_numpy()),
        "links": {
            "own": np.flatnonzero(home == number).astype(np.int32),
            "homes": _group_by_peer(remote_indices, home[remote_indices]),
            "copies": _group_by_peer(
                replicas.value_parent_indices().to_numpy(), replicas.flatten()
            ),
        },
        "vectors": _encode(vectors.flatten().to_numpy().reshape(len(ids), -1).T, 8),
    }
    for name, part in parts.items():
        yield pa.record_batch(
            {"block": [number], "name": [name], "part": [pickle.dumps(part)]}
        )


def make_block_task(
    task: Callable[..., Iterable], *args: Any
) -> Callable[[int, Iterable], list]:
    """Wrap ``task(number, block, *args)`` as a partition function that skips empty partitions."""

    def process_partition(number: int, records: Iterable[Record]) -> list:
        block = dict(part for _, part in records)
        with np.errstate(divide="raise", invalid="raise"):
            return list(task(number, block, *args)) if block else []

    return process_partition


def open_part(number: int, block: Block, name: str) -> Iterator[Record]:
    """Deserialize the named part produced by ``pack``."""
    part = pickle.loads(block[name])
    yield number, (name, _decode_quantized(part) if name == "vectors" else part)


def add_up(number: int, block: Block, flows: Callable) -> Iterator[Record]:
    """Sum the messages each vertex receives along this block's edges."""
    vectors, (src, dst, weight) = block["vectors"], block["edges"]
    sums, tally = None, 0.0
    for chunk in _chunk_slices(len(src), len(vectors)):
        ends = src[chunk], dst[chunk]
        to_src, to_dst, *tallies = flows(
            *(vectors.take(end, 1) for end in ends), weight[chunk]
        )
        sums = np.zeros((len(to_src), vectors.shape[1])) if sums is None else sums
        tally += sum(tallies)
        for end, messages in zip(ends, (to_src, to_dst)):
            for total, values in zip(sums, messages):
                np.add.at(total, end, values)
    yield number, ("sums", sums)
    yield number, ("tally", tally)


def to_homes(number: int, block: Block, n_bytes: int) -> Iterator[Record]:
    """Emit the partial sums of replica vertices to their home blocks."""
    for home, indices in block["links"]["homes"].items():
        yield home, (
            ("partial", number),
            _encode(block["sums"].take(indices, 1), n_bytes),
        )


def to_copies(number: int, block: Block, n_bytes: int) -> Iterator[Record]:
    """Emit the final sums of the vertices this block owns to the blocks that replicate them."""
    sums = _gather_sums(block)
    for peer, indices in block["links"]["copies"].items():
        yield peer, (("whole", number), _encode(sums.take(indices, 1), n_bytes))


def settle(
    number: int, block: Block, update: Callable, n_bytes: int
) -> Iterator[Record]:
    """Compute the next vectors. All replicas of a vertex use the same sums, so stay consistent."""
    sums = _quantize(_gather_sums(block), n_bytes)
    for home, indices in block["links"]["homes"].items():
        sums[:, indices] = _decode_quantized(block["whole", home])
    yield number, ("vectors", update(block["vectors"], sums))
    yield number, ("last tally", block["tally"])


def transform(number: int, block: Block, change: Callable) -> Iterator[Record]:
    """Apply ``change`` to the block's vectors."""
    yield number, ("vectors", change(block["vectors"]))


def survey(
    _: int, block: Block, measure: Callable | None
) -> Iterator[tuple[float, list]]:
    """Yield the block's tally and the result of ``measure`` on the vertices it owns, if any."""
    owned = block["links"]["own"]
    metrics = (
        [measure(block["vectors"].take(owned, 1))] if measure and len(owned) else []
    )
    yield block.get("last tally", 0.0), metrics


def export(_: int, block: Block) -> Iterator[tuple[bytes]]:
    """Yield pickled Arrow tables of ``(id, degree, vector)`` for the vertices this block owns."""
    owned = block["links"]["own"]
    vectors = block["vectors"]
    for chunk in _chunk_slices(len(owned), len(vectors)):
        values = vectors.take(owned[chunk], 1).T.ravel()
        offsets = np.arange(0, len(values) + 1, len(vectors), dtype=np.int32)
        vertices = block["names"].take(np.arange(*chunk.indices(len(owned))))
        table = vertices.append_column(
            "vector", pa.ListArray.from_arrays(offsets, values)
        )
        yield (pickle.dumps(table),)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the tables produced by ``export`` into record batches."""
    for batch in batches:
        for table in batch.column(0):
            yield from pickle.loads(table.as_py()).to_batches()


def _gather_sums(block: Block) -> np.ndarray:
    sums = block["sums"]
    for peer, indices in block["links"]["copies"].items():
        sums[:, indices] += _decode_quantized(block["partial", peer])
    return sums


def _quantize(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """Round doubles in place to their ``n_bytes`` most significant bytes."""
    if n_dropped_bits := 8 * (8 - n_bytes):
        bits = values.view(np.int64)
        bits += 1 << (n_dropped_bits - 1)
        bits &= -1 << n_dropped_bits
    return values


def _encode(values: np.ndarray, n_bytes: int) -> np.ndarray:
    """Quantize and split into byte planes, grouping exponents for better shuffle compression."""
    raw_bytes = (
        _quantize(values, n_bytes).astype("<f8", copy=False)[..., None].view(np.uint8)
    )
    return np.moveaxis(raw_bytes[..., -n_bytes:], -1, 0).copy()


def _decode_quantized(byte_planes: np.ndarray) -> np.ndarray:
    raw_bytes = np.zeros((*byte_planes.shape[1:], 8), np.uint8)
    for offset, plane in enumerate(byte_planes, 8 - len(byte_planes)):
        raw_bytes[..., offset] = plane
    return raw_bytes.view("<f8")[..., 0]


def _group_by_peer(
    indices: np.ndarray, peers: np.ndarray | pa.Array
) -> dict[int, np.ndarray]:
    peer_ids, counts = np.unique(peers, return_counts=True)
    sorted_indices = indices[np.argsort(np.asarray(peers), kind="stable")].astype(
        np.int32
    )
    return dict(zip(peer_ids.tolist(), np.split(sorted_indices, np.cumsum(counts))))


def _chunk_slices(count: int, width: int) -> list[slice]:
    chunk_size = max(_SLICE_NUMBERS // width, 1)
    return [slice(start, start + chunk_size) for start in range(0, count, chunk_size)]
