"""Exact substring deduplication: remove all long repeated byte strings with a sparse suffix array.

1. Each task samples suffixes so that every long repeat is covered (``suffix_samples``), and locally
   deduplicates those with identical surrounding bytes.
2. Prefix hashes are counted. A suffix with a unique hash does not need to be sorted.
3. Each task sorts the remaining suffixes and shuffles them to buckets as front-coded runs.
4. Each bucket merges its runs with a loser tree (``suffix_runs``). The longest common prefixes in
   the merged order identify the exact repeats.

Suffixes with the same prefix must go to the same bucket. Skewed prefixes are resampled more densely
and with longer prefixes, until the suffixes either differ or are equal and can be salted.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tagweave.llm.batches import (
    Texts,
    build_list_array,
    counts_to_offsets,
    sum_segments,
    iter_text_slices,
)
from tagweave.llm.expressions import covered_length, merge_spans, collect_span_bounds
from tagweave.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, select_with_row_key
from tagweave.llm.suffix_runs import (
    front_encode,
    front_decode,
    merge_runs,
    find_repeat_extents,
)
from tagweave.llm.suffix_samples import Anchors, Sampling
from tagweave.operators.joins import (
    ROWS_PER_KEY,
    bloom_filter_rows,
    lookup_join,
    salted_join,
)
from tagweave.operators.relational import union_all
from tagweave.sources.scratch import Saved, store

# Target number of suffixes per bucket. A prefix shared by more suffixes than this is skewed.
BUCKET_SUFFIXES = 20_000

# Bytes of text whose suffixes a task sorts into one set of runs.
_RUN_BYTES = 4 << 20

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long"
_SAMPLE_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, cores array<long>, anchors array<long>, "
    "starts array<long>, ends array<long>"
)
_RUN_COLUMNS = {
    "shared": "long",
    "tails": "binary",
    "befores": "binary",
    **dict.fromkeys((*ROW_KEY, "position"), "long"),
}
_RUN_SCHEMA = "bucket long, " + ", ".join(
    f"{n} array<{t}>" for n, t in _RUN_COLUMNS.items()
)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove repeated UTF-8 byte strings and return ``(doc_id, n_bytes, n_removed, spans, kept)``.

    A byte is removed if it lies in a ``length``-byte substring that also occurs at another position
    in any text. All occurrences are removed, including overlapping ones, so a duplicate row loses
    its whole text unless it is shorter than ``length``. Substrings never cross text boundaries.
    ``spans`` holds the maximal removed ranges, zero-based and end-exclusive. ``kept`` is binary
    because a span can end inside a multi-byte character.
    """
    if length < 1:
        raise ValueError("length must be positive")
    rows = select_with_row_key(docs, col("doc_id").cast("long"), "text")
    with_spans = lookup_join(rows, _find_repeated_spans(docs, length), ROW_KEY, "left")
    with_spans = with_spans.select(
        "doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return with_spans.mapInArrow(_remove_spans, schema).select(
        "doc_id", "n_bytes", covered_length("spans").alias("n_removed"), "spans", "kept"
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> Saved:
    """Return ``(ROW_KEY, spans)`` for rows that contain a repeated substring."""
    texts = select_with_row_key(docs, "text")
    sampling = Sampling.sparsest(length)
    pass_results = []
    pending = texts
    while pending is not None:
        spans, pending = _sort_suffixes(texts, pending, sampling)
        pass_results.append(spans)
        sampling = sampling.denser()
    span_bounds = (
        union_all(spans.rows for spans in pass_results).distinct().groupBy(*ROW_KEY)
    )
    span_bounds = span_bounds.agg(*collect_span_bounds("start", "end"))
    merged = store(span_bounds.select(*ROW_KEY, merge_spans().alias("spans")))
    for spans in pass_results:
        spans.release()
    return merged


def _sort_suffixes(
    texts: DataFrame, pending: DataFrame, sampling: Sampling
) -> tuple[Saved, DataFrame | None]:
    """Run one sampling pass. Return its spans, and any texts with skewed anchors to resample."""
    samples = store(
        pending.mapInArrow(partial(_sample_anchors, sampling), _SAMPLE_SCHEMA)
    )
    local_spans = samples.rows.select(*ROW_KEY, inline(arrays_zip("starts", "ends")))
    suffixes = samples.rows.select(*ROW_KEY, inline(arrays_zip("cores", "anchors")))
    suffixes = suffixes.toDF(*ROW_KEY, "core", "anchor")

    # Suffixes that match on a full window are all repeats, so they can be salted across buckets.
    is_skewed = f"count > {BUCKET_SUFFIXES} AND {sampling.reach > 1}"
    counts = samples.rows.select(explode("cores").alias("core")).groupBy("core").count()
    repeated_cores = store(
        counts.where("count > 1"),
        crowded=f"count_if({is_skewed})",
        suffixes=f"coalesce(sum(if({is_skewed}, 0, count)), 0)",
    )
    n_salts = greatest(floor(col("count") / BUCKET_SUFFIXES), lit(1))
    salt = pmod(xxhash64(*ROW_KEY, "anchor"), n_salts)
    n_buckets = repeated_cores.measures["suffixes"] // BUCKET_SUFFIXES + 1
    bucket = pmod(xxhash64("core", salt), lit(n_buckets)).alias("bucket")
    key_counts = repeated_cores.rows.withColumnRenamed("count", ROWS_PER_KEY)
    candidates = bloom_filter_rows(suffixes, repeated_cores, ["core"])
    with_counts = salted_join(
        candidates, repeated_cores.rows, ["core"], keyed_like=key_counts
    )
    non_skewed = with_counts.where(f"NOT ({is_skewed})")
    runs = _with_anchors(texts, non_skewed.select(*ROW_KEY, "anchor", bucket))
    runs = runs.mapInArrow(partial(_build_sorted_runs, sampling), _RUN_SCHEMA)

    def merge(bucket_runs: pa.Table) -> pa.Table:
        return _merge_bucket(bucket_runs, sampling)

    spans = store(
        runs.groupBy("bucket").applyInArrow(merge, _SPAN_SCHEMA).union(local_spans)
    )
    skewed_texts = None
    if repeated_cores.measures["crowded"]:
        skewed_texts = _with_anchors(
            texts, with_counts.where(is_skewed).select(*ROW_KEY, "anchor")
        )
    samples.release()
    repeated_cores.release()
    return spans, skewed_texts


def _with_anchors(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join each text to a sorted array of its ``suffixes``, dropping texts that have none."""
    suffix_set = collect_set(struct(*suffixes.drop(*ROW_KEY).columns))
    suffix_lists = store(
        suffixes.groupBy(*ROW_KEY).agg(sort_array(suffix_set).alias("suffixes"))
    )
    return salted_join(
        bloom_filter_rows(texts, suffix_lists, ROW_KEY), suffix_lists.rows, ROW_KEY
    )


def _read_anchors(rows: pa.RecordBatch, texts: Texts) -> Anchors:
    """Unpack the anchors in the ``suffixes`` column as offsets into ``texts.data``."""
    anchors = Anchors.unpack(rows["suffixes"].flatten().field("anchor").to_numpy())
    return anchors.shifted(
        np.repeat(texts.offsets[:-1], rows["suffixes"].value_lengths())
    )


def _sample_anchors(
    sampling: Sampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's hashed anchors and the spans that repeat within the same batch slice."""
    for rows, texts in iter_text_slices(batches):
        if "suffixes" in rows.column_names:
            anchor_chunks = sampling.split(_read_anchors(rows, texts))
        else:
            anchor_chunks = sampling.anchors(texts)
        for anchors in anchor_chunks:
            cores = sampling.core_hashes(texts.data, anchors)
            is_duplicate, is_repeat = _find_local_repeats(
                texts.data, anchors, cores, sampling.length
            )
            text_idx = texts.offsets.searchsorted(anchors.at, "right") - 1
            relative_anchors = anchors.shifted(-texts.offsets[text_idx])
            # Merge adjacent repeated anchors into a single span.
            extends_span = (
                is_repeat[1:] & is_repeat[:-1] & (text_idx[1:] == text_idx[:-1])
            )
            extends_span &= relative_anchors.first[1:] == relative_anchors.last[:-1] + 1
            values_and_masks = {
                "cores": (cores, ~is_duplicate),
                "anchors": (relative_anchors.packed(), ~is_duplicate),
                "starts": (
                    relative_anchors.first,
                    is_repeat & ~np.append(False, extends_span),
                ),
                "ends": (
                    relative_anchors.last + sampling.length,
                    is_repeat & ~np.append(extends_span, False),
                ),
            }
            columns = {
                name: build_list_array(
                    values[mask], np.bincount(text_idx[mask], minlength=len(texts))
                )
                for name, (values, mask) in values_and_masks.items()
            }
            yield pa.record_batch({**{name: rows[name] for name in ROW_KEY}, **columns})


def _find_local_repeats(
    data: np.ndarray, anchors: Anchors, cores: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of anchors whose windows equal (1) an earlier anchor's and (2) any other's."""
    _, core_idx, counts = np.unique(cores, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[core_idx] > 1)
    bounds = zip(
        anchors.first[candidates].tolist(), (anchors.last[candidates] + length).tolist()
    )
    view, first_seen = memoryview(data), {}
    canonical_idx = np.arange(len(anchors))
    canonical_idx[candidates] = [
        first_seen.setdefault(view[start:end].tobytes(), candidate)
        for candidate, (start, end) in zip(candidates.tolist(), bounds)
    ]
    is_repeat = np.bincount(canonical_idx)[canonical_idx] > 1
    return canonical_idx != np.arange(len(anchors)), is_repeat


def _build_sorted_runs(
    sampling: Sampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one front-coded run per bucket. Only the bytes in each anchor's windows are shuffled."""
    for rows, texts in iter_text_slices(batches, _RUN_BYTES):
        anchors, data = _read_anchors(rows, texts), texts.data.tobytes()
        text_idx = texts.offsets.searchsorted(anchors.at, "right") - 1
        starts, ends = anchors.at.tolist(), (anchors.last + sampling.length).tolist()
        buckets = rows["suffixes"].flatten().field("bucket").to_numpy().tolist()
        suffix_bytes = (data[start:end] for start, end in zip(starts, ends))

        run_sizes, order, lcp_lengths, tails = {}, [], [], []
        for bucket, run in groupby(
            sorted(zip(buckets, suffix_bytes, range(len(starts)))), itemgetter(0)
        ):
            _, suffixes, anchor_idx = zip(*run)
            run_lcp_lengths, run_tails = front_encode(suffixes)
            run_sizes[bucket] = len(anchor_idx)
            order += anchor_idx
            lcp_lengths += run_lcp_lengths
            tails += run_tails
        window_starts = anchors.first.tolist()
        columns = {
            "shared": pa.array(lcp_lengths),
            "tails": pa.array(tails),
            "befores": pa.array([data[window_starts[i] : starts[i]] for i in order]),
            **{name: rows[name].take(text_idx[order]) for name in ROW_KEY},
            "position": (anchors.at - texts.offsets[text_idx])[order],
        }
        counts = np.array(list(run_sizes.values()))
        list_columns = {
            name: build_list_array(values, counts) for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": list(run_sizes), **list_columns})


def _merge_bucket(runs: pa.Table, sampling: Sampling) -> pa.Table:
    """Merge a bucket's sorted runs and return the repeated spans around its suffixes."""
    columns = {
        name: runs[name].combine_chunks().flatten().to_numpy(False)
        for name in _RUN_COLUMNS
    }
    lcp_lengths = columns["shared"].tolist()
    tails = columns["tails"]
    payloads = [
        (left_context[::-1], i) for i, left_context in enumerate(columns["befores"])
    ]
    run_slices = _counts_to_slices(
        runs["shared"].combine_chunks().value_lengths().to_numpy()
    )
    merged = merge_runs(
        [
            front_decode(lcp_lengths[run], tails[run], payloads[run])
            for run in run_slices
        ]
    )
    extents = list(find_repeat_extents(merged, sampling.core, sampling.length))
    suffix_idx, left_extent, right_extent = np.array(extents, np.int64).reshape(-1, 3).T
    position = columns["position"][suffix_idx]
    keys = {name: columns[name][suffix_idx] for name in ROW_KEY}
    return pa.table(
        {**keys, "start": position - left_extent, "end": position + right_extent}
    )


def _counts_to_slices(counts: np.ndarray) -> Iterable[slice]:
    offsets = counts_to_offsets(counts).tolist()
    return map(slice, offsets, offsets[1:])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_slices(batches):
        span_counts = rows["spans"].value_lengths().to_numpy()
        base_offsets = np.repeat(texts.offsets[:-1], span_counts)
        starts, ends = (
            bound.to_numpy() + base_offsets
            for bound in rows["spans"].flatten().flatten()
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        deduped_lengths = texts.lengths - sum_segments(ends - starts, span_counts)
        deduped_texts = Texts(texts.data[keep_mask], counts_to_offsets(deduped_lengths))
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_bytes": texts.lengths,
                "spans": rows["spans"],
                "kept": deduped_texts.to_arrow(),
            }
        )
