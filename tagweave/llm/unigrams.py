"""Word unigram model with add-one (Laplace) smoothing, used as a language model baseline."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, octet_length, rint

from tagweave.llm.batches import (
    Texts,
    build_list_array,
    counts_to_offsets,
    sum_segments,
    iter_text_slices,
)
from tagweave.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, select_with_row_key
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import Saved, store

# Size limit for broadcasting the most frequent words. All other words are looked up with a join.
COMMON_WORD_BYTES = 16 << 20

_SLICE_BYTES = 16 << 20
# Logarithms are summed in fixed point at this resolution, so sums do not depend on order.
_UNIT = 2.0**-30


def compute_unigram_scores(docs: DataFrame, train_docs: DataFrame) -> Saved:
    """Return ``(ROW_KEY, n_tokens, n_known, train_tokens, base_score)`` for each distinct row.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. With
    ``N`` tokens and vocabulary size ``V`` in ``train_docs``, a token with training count ``c`` adds
    ``log10((c + 1) / (N + V + 1))`` to the score, and counts as known if ``c > 0``.
    """
    counts_df = train_docs.select("text").mapInArrow(
        _count_tokens, "token binary, count long"
    )
    vocabulary = store(
        counts_df.groupBy("token").agg(F.sum("count").alias("count")),
        total="coalesce(sum(count), 0)",
    )
    score_common = partial(
        _score_common_words, _broadcast_common_words(vocabulary.rows)
    )
    schema = (
        f"{ROW_KEY_SCHEMA}, n_tokens long, n_known long, logs long, rare array<binary>"
    )
    partial_scores = store(
        select_with_row_key(docs, "text").mapInArrow(score_common, schema).distinct()
    )

    rare_tokens_df = partial_scores.rows.select(
        *ROW_KEY, explode("rare").alias("token")
    )
    rare_scores_df = lookup_join(rare_tokens_df, vocabulary, ["token"]).select(
        *ROW_KEY,
        lit(0).alias("n_tokens"),
        lit(1).alias("n_known"),
        rint(F.log10(col("count") + 1) / _UNIT).cast("long").alias("logs"),
    )
    grouped = (
        partial_scores.rows.drop("rare").unionByName(rare_scores_df).groupBy(*ROW_KEY)
    )
    total = vocabulary.measures["total"]
    scores = store(
        grouped.agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            lit(total).cast("long").alias("train_tokens"),
            (
                F.sum("logs") * _UNIT
                - F.sum("n_tokens") * log10(total + vocabulary.count + 1)
            ).alias("base_score"),
        )
    )
    partial_scores.release()
    vocabulary.release()
    return scores


def _broadcast_common_words(vocabulary: DataFrame) -> Broadcast:
    """Bucket words by their count's bit length and broadcast the most frequent buckets that fit."""
    bit_length = length(F.bin("count"))
    bucket_sizes = (
        vocabulary.groupBy(bit_length).agg(F.sum(octet_length("token") + 12)).collect()
    )
    bucket_sizes.sort(reverse=True)
    totals = accumulate(size for _, size in bucket_sizes)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, totals)
        if total <= COMMON_WORD_BYTES
    ]
    common = vocabulary.where(bit_length >= min(top_buckets, default=64)).toArrow()
    return vocabulary.sparkSession.sparkContext.broadcast(common.combine_chunks())


def _tokenize(rows: pa.RecordBatch) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return the flattened tokens and the token count of each text.

    The end token is the empty string, which cannot collide with a word. Texts are tokenized in
    small slices because peak memory is many times the size of the output.
    """
    tokens, n_tokens = [], []
    for _, texts in iter_text_slices([rows]):
        words, counts = texts.lower_ascii().words()
        ends = counts_to_offsets(counts)[1:]
        offsets = np.insert(words.offsets, ends, words.offsets[ends])
        tokens.append(Texts(words.data, offsets).to_arrow())
        n_tokens.append(counts + 1)
    return pa.chunked_array(tokens), np.concatenate(n_tokens)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, _ in iter_text_slices(batches, _SLICE_BYTES):
        tokens, _ = _tokenize(rows)
        yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])
    # Workers are reused across tasks, and Arrow would otherwise retain its hash table memory.
    pa.default_memory_pool().release_unused()


def _score_common_words(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.append(common.value["count"].to_numpy(), 0)
    log_counts = np.rint(np.log10(counts + 1) / _UNIT).astype(np.int64)
    for rows, _ in iter_text_slices(batches, _SLICE_BYTES):
        tokens, n_tokens = _tokenize(rows)
        token_ids = pc.index_in(tokens, common.value["token"]).fill_null(-1).to_numpy()
        n_known = sum_segments((token_ids >= 0).astype(np.int64), n_tokens)
        rare_tokens = tokens.filter(token_ids < 0).combine_chunks()
        yield pa.record_batch(
            {
                **{name: rows[name] for name in ROW_KEY},
                "n_tokens": n_tokens,
                "n_known": n_known,
                "logs": sum_segments(log_counts[token_ids], n_tokens),
                "rare": build_list_array(rare_tokens, n_tokens - n_known),
            }
        )
    pa.default_memory_pool().release_unused()
