"""Exact top-k BM25 search over K2-treaps of the term-document matrix.

Each task indexes its own input in shards of a few megabytes, so neither texts nor postings are
shuffled. A shard is one table row holding its document ids, its terms with their document
frequencies, and a ``treap`` of impact scores. Queries are joined to the shards in blocks, and only
the top hits from each shard are ranked globally.

Scores are integers, so they do not depend on summation order. Given ``N`` documents with at least
one term, ``L`` terms in total and ``n`` terms in a document:

* a term with document frequency ``df`` has *weight* ``floor(1000 * ln((2N + 2) / (2 df + 1)))``;
* a document has length normalisation factor ``m = 100 - b + (b * n * N) div L``;
* a term with term frequency ``tf`` has *impact* ``(10^9 * tf) div (1000 * tf + k1 * m)``;
* a document's score is the sum of weight times impact over the query terms, including repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
)

from tagweave.llm.batches import (
    Texts,
    enumerate_parts,
    build_list_array,
    counts_to_offsets,
    iter_text_slices,
)
from tagweave.llm.expressions import lower_ascii
from tagweave.llm.treap import QueryTerms, Treap, encode_treap
from tagweave.operators.joins import lookup_join
from tagweave.operators.relational import top_per_group
from tagweave.sources.scratch import Saved, store

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IN_TERM = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Target sizes: bytes of text per shard, and terms per query block.
SHARD_BYTES = 6 << 20
BLOCK_TERMS = 1 << 16

_TERMS_AT_ONCE = 1024
_SHARD_SCHEMA = (
    "doc_ids array<long>, terms array<string>, counts array<int>, treap binary"
)
_HIT_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Settings:
    """BM25 parameters: saturation ``k1`` in tenths and length normalisation ``b`` in percent."""

    k1: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")


def index_documents(
    docs: DataFrame, ranking: BM25Settings = BM25Settings()
) -> DataFrame:
    """Build a sharded index of all terms in ``docs``. Persist it to reuse it across searches.

    Every row with at least one term is a document, so duplicate rows count separately. Rows with no
    terms, such as null or empty texts, are excluded from both the index and the corpus statistics.
    """
    batch_stats = docs.select("text").mapInArrow(
        _count_terms, "n_docs long, n_terms long"
    )
    n_docs, n_terms = batch_stats.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    build_shards = partial(_build_shards, ranking, n_docs, n_terms)
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        build_shards, _SHARD_SCHEMA
    )


def search(index: DataFrame, items: DataFrame, size: int = 20) -> DataFrame:
    """Return the top ``size`` hits per ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    ``index`` is the persisted output of ``index_documents``. Only positive scores are returned, so
    an item may have fewer rows or none. Ties are broken by ascending id, nulls last. Duplicate items
    are searched once. Different texts with the same (possibly null) id are ranked independently.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    distinct_items = items.select("item_id", "text").distinct()
    queries = store(distinct_items.withColumn("query", monotonically_increasing_id()))
    blocks, n_blocks = _build_query_blocks(index, queries.rows)
    replicated_shards = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    hits = lookup_join(replicated_shards, blocks, ["block"]).mapInArrow(
        partial(_search_shards, size), _HIT_SCHEMA
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = top_per_group(hits, ["query"], order, size)
    return ranked.join(queries.select("query", "item_id").lookup, "query").select(
        "item_id", col("position").alias("rank"), "doc_id", "score"
    )


def _build_query_blocks(index: DataFrame, queries: DataFrame) -> tuple[Saved, int]:
    """Return ``(block, asked)`` rows of sorted ``(query, term, weight)``, and the block count."""
    terms = regexp_extract_all(lower_ascii("text"), lit(TERM), 0)
    tokens = queries.select("query", explode(terms).alias("term"))
    query_terms = store(
        tokens.groupBy("query", "term").agg(count("*").alias("repeats"))
    )
    index_terms = index.select(inline(arrays_zip("terms", "counts"))).toDF("term", "df")
    matched = lookup_join(
        index_terms,
        query_terms.bounding(query_terms.rows.select("term").distinct()),
        ["term"],
    )
    doc_freqs = query_terms.bounding(
        matched.groupBy("term").agg(F.sum("df").alias("df"))
    )
    n_docs = index.agg(F.sum(F.size("doc_ids"))).scalar()
    weight = floor(1000 * ln((2 * n_docs + 2) / (2 * col("df") + 1))) * col("repeats")
    weighted_terms = lookup_join(query_terms.rows, doc_freqs, ["term"]).withColumn(
        "weight", weight
    )
    n_blocks = query_terms.count // BLOCK_TERMS + 1
    blocks = weighted_terms.groupBy(
        pmod(F.hash("query"), lit(n_blocks)).alias("block")
    ).agg(sort_array(collect_list(struct("query", "term", "weight"))).alias("asked"))
    return store(blocks), n_blocks


def _find_term_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of term bytes and term starts, and the number of terms in each text."""
    in_term = _IN_TERM[texts.data]
    is_term_start = in_term.copy()
    is_term_start[1:] &= ~in_term[:-1]
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    is_term_start[text_starts] = in_term[text_starts]
    return (
        in_term,
        is_term_start,
        np.diff(np.flatnonzero(is_term_start).searchsorted(texts.offsets)),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_text_slices(batches):
        *_, doc_lengths = _find_term_starts(texts)
        yield pa.record_batch(
            {"n_docs": [np.count_nonzero(doc_lengths)], "n_terms": [doc_lengths.sum()]}
        )


def _build_shards(
    ranking: BM25Settings, n_docs: int, n_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, _ in iter_text_slices(batches, SHARD_BYTES):
        rows = rows.sort_by("doc_id")
        texts = Texts.of(rows["text"]).lower_ascii()
        in_term, is_term_start, doc_lengths = _find_term_starts(texts)
        if not doc_lengths.any():
            continue
        offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
        tokens = Texts(texts.data[in_term], offsets).to_arrow().dictionary_encode()
        doc_ids, doc_lengths = (
            rows["doc_id"].filter(doc_lengths > 0),
            doc_lengths[doc_lengths > 0],
        )
        token_doc_idx = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
        postings, tf = np.unique(
            np.int64(tokens.indices) << 32 | token_doc_idx, return_counts=True
        )
        term_idx = postings >> 32
        doc_idx = postings & 0xFFFFFFFF

        length_norms = [
            100 - ranking.b + ranking.b * n * n_docs // n_terms
            for n in doc_lengths.tolist()
        ]
        impacts = (
            10**9 * tf // (1000 * tf + ranking.k1 * np.array(length_norms)[doc_idx])
        )
        doc_freqs = np.bincount(term_idx).astype(np.int32)
        columns = {
            "doc_ids": doc_ids,
            "terms": tokens.dictionary.view(pa.string()),
            "counts": doc_freqs,
        }
        shard = {
            name: build_list_array(values, np.array([len(values)]))
            for name, values in columns.items()
        }
        treap = encode_treap(_assign_grid_rows(doc_freqs)[term_idx], doc_idx, impacts)
        yield pa.record_batch({**shard, "treap": [treap]})


def _assign_grid_rows(counts: np.ndarray) -> np.ndarray:
    """Assign each term a matrix row, padding frequent terms to keep them out of rare terms' cells."""
    return (counts_to_offsets(counts)[:-1] + counts // 2).astype(np.int32)


def _search_shards(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search shards in turn. Earlier hits raise the score thresholds until the block changes."""
    block = top_scores = None
    for batch in batches:
        for shard in batch.to_struct_array():
            queries, terms, weights = shard["asked"].values.flatten()
            queries, query_idx = np.unique(queries, return_inverse=True)
            if shard["block"] != block:
                block = shard["block"]
                top_scores = np.ones((len(queries), size), np.int64)
            term_idx = pc.index_in(terms, shard["terms"].values)
            grid_rows = _assign_grid_rows(shard["counts"].values.to_numpy())[
                term_idx.drop_null()
            ]
            in_shard = term_idx.is_valid().to_numpy(False)
            query_terms = QueryTerms(
                query_idx[in_shard], grid_rows, weights.to_numpy()[in_shard]
            )
            for hit_query_idx, doc_idx, scores in _find_shard_hits(
                shard["treap"].as_py(), query_terms, top_scores
            ):
                doc_ids = shard["doc_ids"].values.take(doc_idx)
                yield pa.record_batch(
                    {
                        "query": queries[hit_query_idx],
                        "doc_id": doc_ids,
                        "score": scores,
                    }
                )


def _find_shard_hits(
    encoded_treap: bytes, query_terms: QueryTerms, top_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, document indices and scores of a shard's hits.

    Updates ``top_scores`` in place: each query's best scores so far, ascending and padded with ones.
    """
    treap = Treap(encoded_treap)
    size = top_scores.shape[1]
    query_offsets = query_terms.owners.searchsorted(np.arange(len(top_scores) + 1))
    chunk_starts = np.flatnonzero(
        np.diff(query_offsets[:-1] // _TERMS_AT_ONCE, prepend=-1)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(top_scores)]):
        chunk = slice(query_offsets[start], query_offsets[end])
        chunk_top_scores = top_scores[start:end]
        terms = QueryTerms(
            query_terms.owners[chunk] - start,
            query_terms.rows[chunk],
            query_terms.weights[chunk],
        )
        hits = treap.top_columns(terms, chunk_top_scores[:, 0], size)
        scores = np.zeros_like(chunk_top_scores)
        scores[enumerate_parts(np.bincount(hits.owners))] = hits.bounds
        chunk_top_scores[:] = np.sort(np.hstack([chunk_top_scores, scores]))[:, size:]
        yield hits.owners + start, hits.firsts, hits.bounds
