"""Score texts in bits per byte with a context-mixing model trained on the cluster.

Training counts all byte n-grams in the corpus to populate the predictors' counters. The n-grams
are then hash-partitioned into shards, one mixer is trained online per shard, and the mixers are
averaged. The model adapts to each text during scoring. Scoring needs no shuffle if all counters
fit in a broadcast; otherwise, each text is joined to the counters of its rare contexts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, lit, pmod, struct, xxhash64

from tagweave.llm.batches import (
    GOLDEN_RATIO,
    Texts,
    enumerate_parts,
    counts_to_offsets,
    splitmix64_finalize,
    iter_text_slices,
)
from tagweave.llm.bit_models import (
    ORDERS,
    Mixer,
    OnlineMixer,
    unpack_target_bits,
    factorize_ngrams,
    extract_ngrams,
)
from tagweave.llm.context_counts import (
    WANTED_SCHEMA,
    ContextCounts,
    Counts,
    count_contexts,
    find_missing_contexts,
)
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Saved, store

# Number of bytes between updates of the per-text weights.
BLOCK_BYTES = 128

_COUNTING_BYTES = 1 << 20
_COUNTED_GRAMS = 1 << 19
_SCORING_BYTES = 2 << 20
_ROUND_GRAMS = 1 << 18
_GRAMS_AT_ONCE = 4096
_TEXTS_AT_ONCE = 32
_REMEMBERED_GRAMS = 1 << 19
_INDEX_BITS = 22
# Quantization step for storing votes (log-odds terms) as 16-bit integers.
_VOTE_UNIT = np.float32(2**-10)
_SHARD_GRAMS = 1 << 16
_STEP_GRAMS = 128
_MIXER_RATE = 0.1


@dataclass(frozen=True)
class MixingModel:
    """A context-mixing model, made up of per-context counts and a mixer."""

    counters: ContextCounts
    mixer: Mixer
    plain_words: bool = False

    def bits(self, texts: Texts) -> np.ndarray:
        """Return the code length of each text in bits, including the end-of-text marker.

        Runs in memory. Use ``score_texts`` for a model that is too large to broadcast.
        """
        return _TextScorer().bits(texts, self._votes)

    def _votes(self, grams: np.ndarray) -> np.ndarray:
        if self.counters.rare:
            raise ValueError(
                "not all of this model's counters are in memory; use score_texts"
            )
        return _votes(self.mixer, [self.counters.common.value], grams)


class _TextScorer:
    """Scores texts with a single model, caching the votes of the first n-grams it encounters.

    The vote table has a fixed size: a sentinel row of zeros, the cached rows, and scratch space
    for the uncached n-grams of one scoring round.
    """

    def __init__(self) -> None:
        # Empty slots point to the sentinel row, which never matches: no n-gram has all 64 bits set.
        self._grams = ~np.zeros(1, np.uint64)
        n_rows = _REMEMBERED_GRAMS + _ROUND_GRAMS + _TEXTS_AT_ONCE * BLOCK_BYTES
        self._votes = np.zeros((n_rows, 8 * (len(ORDERS) + 1)), np.int16)
        self._index = np.zeros(1 << _INDEX_BITS, np.int32)

    def bits(
        self, texts: Texts, vote_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return code lengths in bits, scoring texts block by block in lockstep, longest first."""
        sizes = texts.lengths + 1
        order = np.argsort(-sizes, kind="stable")
        offsets = counts_to_offsets(sizes)[order]
        sizes = sizes[order]
        padded = np.pad(extract_ngrams(texts), (0, BLOCK_BYTES), "edge")
        windows = np.lib.stride_tricks.sliding_window_view(padded, BLOCK_BYTES)
        active_counts = np.searchsorted(-sizes, -np.arange(0, sizes[0], BLOCK_BYTES))
        online_mixer = OnlineMixer(len(texts))
        bits_saved = np.zeros(len(texts))
        block_ids, text_ids = enumerate_parts(active_counts)
        # A batch holds one block from each of a few texts, so its votes fit in the CPU cache.
        batch_starts = np.flatnonzero(text_ids % _TEXTS_AT_ONCE == 0)
        round_starts = batch_starts[
            np.flatnonzero(np.diff(batch_starts * BLOCK_BYTES // _ROUND_GRAMS)) + 1
        ]
        for starts, ids in zip(
            np.split(block_ids * BLOCK_BYTES, round_starts),
            np.split(text_ids, round_starts),
        ):
            rows = self._rows_of(windows[offsets[ids] + starts], vote_fn)
            rows[np.arange(BLOCK_BYTES) >= (sizes[ids] - starts)[:, None]] = 0
            splits = np.flatnonzero(ids % _TEXTS_AT_ONCE == 0).tolist()
            for text_offset, start, end in zip(
                ids[splits].tolist(), splits, [*splits[1:], len(ids)]
            ):
                votes = self._votes.take(rows[start:end], axis=0).astype(np.float32)
                votes *= _VOTE_UNIT
                bits_saved[order[ids[start:end]]] += _log2_products(
                    online_mixer.read(votes, text_offset)
                )
        return 8 * (texts.lengths + 1) - bits_saved

    def _rows_of(
        self, grams: np.ndarray, vote_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each n-gram's row index in the vote table, computing votes for cache misses."""
        flat_grams = grams.ravel()
        n_cached = len(self._grams)
        slots = _hash_to_slots(flat_grams)
        rows = self._index.take(slots)
        misses = np.flatnonzero(self._grams.take(rows) != flat_grams)
        rows[misses] = self._index.take(slots[misses] ^ 1)
        misses = misses[self._grams.take(rows[misses]) != flat_grams[misses]]
        # Sorting the n-grams reduces CPU cache misses during counter lookups.
        new_grams, inverse = np.unique(flat_grams[misses], return_inverse=True)
        rows[misses] = n_cached + inverse
        for start in range(0, len(new_grams), _GRAMS_AT_ONCE):
            quantized = np.rint(
                vote_fn(new_grams[start : start + _GRAMS_AT_ONCE]) / _VOTE_UNIT
            )
            self._votes[n_cached + start : n_cached + start + len(quantized)] = (
                quantized.clip(-32_767, 32_767)
            )
        if n_cached < _REMEMBERED_GRAMS:
            self._remember(new_grams[: _REMEMBERED_GRAMS - n_cached])
        return rows.reshape(grams.shape)

    def _remember(self, grams: np.ndarray) -> None:
        """Add n-grams to the cache index. Any with both slots occupied are recomputed later."""
        rows = len(self._grams) + np.arange(len(grams))
        slots = _hash_to_slots(grams)
        self._grams = np.append(self._grams, grams)
        for _ in range(2):
            is_free = self._index[slots] == 0
            self._index[slots[is_free]] = rows[is_free]
            collided = self._index[slots] != rows
            rows, slots = rows[collided], slots[collided] ^ 1


def fit_mixing_model(docs: DataFrame, plain_words: bool = False) -> MixingModel:
    """Fit a model on every byte of every text in ``docs``, without deduplicating rows.

    Each context has its own counts regardless of corpus size, and unseen contexts have none.
    A model fitted on an empty table assigns eight bits to every byte.

    With ``plain_words``, texts are normalized by ``Texts.plain_words``. The model then ignores
    case and spacing, and its scores are comparable with those of ``compute_unigram_scores``.
    """
    count_fn = partial(_count_ngrams, plain_words)
    partial_counts = docs.select("text").mapInArrow(count_fn, "gram long, count long")
    grams = store(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")),
        total="coalesce(sum(count), 0)",
    )
    counters = count_contexts(grams.rows)
    mixer = _fit_mixer(grams, counters) if grams.count else Mixer.untrained()
    grams.release()
    return MixingModel(counters, mixer, plain_words)


def score_texts(
    docs: DataFrame, model: MixingModel, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Score each text, returning ``(doc_id, *keep, n_bytes, bits, bits_per_byte)``.

    Scores cover the UTF-8 bytes after any normalization by the model. ``bits`` is the negative
    log2 probability of the text. The end-of-text marker is also encoded and counts as a byte in
    ``bits_per_byte``, so null and empty texts have finite scores.

    Excluding counters, a task uses about 130 MB regardless of how varied its texts are. A single
    text larger than 2 MB adds about twenty times its own size.
    """
    common = model.counters.common
    mixer = model.mixer
    plain_words = model.plain_words

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _TextScorer()
        for batch, texts in _read(batches, _SCORING_BYTES, plain_words):
            tables = [common.value]
            if "_rare" in batch.column_names:
                tables.append(
                    Counts.of(
                        pa.RecordBatch.from_struct_array(batch["_rare"].flatten())
                    )
                )
                batch = batch.drop_columns("_rare")
            bits = scorer.bits(texts, partial(_votes, mixer, tables))
            output = batch.drop_columns("text").append_column(
                "n_bytes", pa.array(texts.lengths)
            )
            yield output.append_column("bits", pa.array(bits))

    rows = docs.select("doc_id", *keep, "text")
    schema = f"{rows.drop('text').schema.toDDL()}, n_bytes long, bits double"
    if model.counters.rare:
        rows = _join_rare_counters(rows, model.counters, plain_words)
    return rows.mapInArrow(score_partition, schema).selectExpr(
        "*", "bits / (n_bytes + 1) AS bits_per_byte"
    )


def _join_rare_counters(
    rows: DataFrame, counters: ContextCounts, plain_words: bool
) -> DataFrame:
    """Add a ``_rare`` column with the non-broadcast ``(key, count)`` counters each text needs."""
    common = counters.common

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _read(batches, _SCORING_BYTES, plain_words):
            owners = np.repeat(batch["_owner"].to_numpy(), texts.lengths + 1)
            splits = range(_ROUND_GRAMS, len(owners), _ROUND_GRAMS)
            for chunk in zip(
                np.split(owners, splits), np.split(extract_ngrams(texts), splits)
            ):
                yield from find_missing_contexts(common.value, *chunk)

    # A hash collision only gives a text extra counters, which does not affect its score.
    keyed_rows = rows.withColumn("_owner", xxhash64("text"))
    lookup_keys = store(
        keyed_rows.select("_owner", "text")
        .mapInArrow(emit_lookup_keys, WANTED_SCHEMA)
        .distinct()
    )
    by_text = counters.fetch(lookup_keys.rows).groupBy(col("owner").alias("_owner"))
    rare_counters = store(
        by_text.agg(collect_list(struct("key", "count")).alias("_rare"))
    )
    lookup_keys.release()
    return lookup_join(keyed_rows, rare_counters, ["_owner"], "left").drop("_owner")


def _votes(mixer: Mixer, tables: list[Counts], grams: np.ndarray) -> np.ndarray:
    """Return one row of votes per n-gram, signed so that positive favours the observed bit."""
    counts = sum(table.of_bits(grams) for table in tables)
    signs = unpack_target_bits(grams) * np.float32(2) - 1
    return (mixer.votes(counts) * signs[:, :, None]).reshape(len(grams), -1)


def _hash_to_slots(grams: np.ndarray) -> np.ndarray:
    return (grams * GOLDEN_RATIO >> 64 - _INDEX_BITS).view(np.int64)


def _log2_products(factors: np.ndarray) -> np.ndarray:
    """Compute the log2 of each row's product, multiplying four factors at a time."""
    first, second, third, fourth = factors.reshape(len(factors), 4, -1).transpose(
        1, 0, 2
    )
    return np.log2(first * second * third * fourth).sum(axis=1)


def _read(
    batches: Iterator[pa.RecordBatch], size: int, plain_words: bool
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch, texts in iter_text_slices(batches, size):
        yield batch, texts.plain_words() if plain_words else texts


def _count_ngrams(
    plain_words: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts over small slices, flushing whenever the buffer is full."""
    grams = counts = empty = np.zeros(0, np.int64)
    for _, texts in _read(batches, _COUNTING_BYTES, plain_words):
        new_grams, new_counts = np.unique(
            extract_ngrams(texts).view(np.int64), return_counts=True
        )
        grams = np.append(grams, new_grams)
        counts = np.append(counts, new_counts)
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
        group_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        grams = grams[group_starts]
        counts = np.add.reduceat(counts, group_starts)
        if len(grams) > _COUNTED_GRAMS:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams = counts = empty
    yield pa.record_batch({"gram": grams, "count": counts})


def _fit_mixer(grams: Saved, counters: ContextCounts) -> Mixer:
    mean_count = -(-grams.measures["total"] // grams.count)
    common = counters.common

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_grams = batch["gram"].to_numpy().view(np.uint64)
            yield from find_missing_contexts(
                common.value, batch["owner"].to_numpy(), batch_grams
            )

    def train_shard(shard: pa.Table) -> pa.Table:
        gram_rows = shard.select(["gram", "count"]).drop_null()
        shard_grams = gram_rows["gram"].to_numpy().view(np.uint64)
        counts = gram_rows["count"].to_numpy()
        bit_counts = common.value.of_bits(shard_grams)
        if "key" in shard.column_names:
            bit_counts += Counts.of(shard.select(["key", "count"]).drop_null()).of_bits(
                shard_grams
            )
        params = _train_online(shard_grams, counts, mean_count, bit_counts).flat()
        return pa.table({"parameter": np.arange(len(params)), "value": params})

    shard_id = pmod(xxhash64("gram"), lit(grams.count // _SHARD_GRAMS + 1))
    shards = grams.rows.withColumn("owner", shard_id)
    if counters.rare:
        rare_counters = counters.fetch(
            shards.mapInArrow(emit_lookup_keys, WANTED_SCHEMA)
        )
        shards = shards.unionByName(rare_counters, allowMissingColumns=True)
    shard_params = shards.groupBy("owner").applyInArrow(
        train_shard, "parameter long, value float"
    )
    # Average as decimals so the result does not depend on summation order.
    mean_expr = avg(col("value").cast("decimal(18, 9)")).cast("double").alias("value")
    mean_params = (
        shard_params.groupBy("parameter").agg(mean_expr).toArrow().sort_by("parameter")
    )
    return Mixer.untrained().with_values(mean_params["value"].to_numpy())


def _train_online(
    grams: np.ndarray, counts: np.ndarray, mean_count: int, bit_counts: np.ndarray
) -> Mixer:
    """Run one AdaGrad epoch over the n-grams in pseudorandom order, repeating frequent ones.

    ``bit_counts`` holds the corpus counts of 0 and 1, indexed by n-gram, bit and order.
    """
    repeats = np.minimum(-(-counts // mean_count), _SHARD_GRAMS // _STEP_GRAMS)
    gram_ids, repeat_ids = enumerate_parts(repeats)
    shuffled = gram_ids[
        np.argsort(
            splitmix64_finalize(
                splitmix64_finalize(grams[gram_ids]) + repeat_ids.view(np.uint64)
            )
        )
    ]
    mixer = Mixer.untrained()
    sum_squared_grads = np.ones_like(mixer.flat(), np.float64)
    for start in range(0, len(shuffled), _STEP_GRAMS):
        batch = shuffled[start : start + _STEP_GRAMS]
        bits = unpack_target_bits(grams[batch])
        # Leave-one-out: exclude each bit's own count to mimic predicting unseen text.
        one_hot = np.eye(2, dtype=np.float32)[bits][:, :, None]
        adjusted_counts = bit_counts[batch] - one_hot
        gradient = mixer.gradient(
            adjusted_counts, bits, counts[batch] / repeats[batch] / mean_count
        )
        sum_squared_grads += gradient**2
        mixer = mixer.with_values(
            mixer.flat() - _MIXER_RATE * gradient / np.sqrt(sum_squared_grads)
        )
    return mixer
