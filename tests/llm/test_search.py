"""Tests for BM25 search and its treap index against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tagweave.llm import search as lexical
from tagweave.llm.search import TERM, BM25Settings, index_documents, search
from tagweave.llm.treap import QueryTerms, Treap, encode_treap
from tagweave.sources.scratch import store
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text
from tests.support import assert_rows_equal, get_executed_plan, make_df

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(TERM, (text or "").encode().lower().decode())


def brute_force_search(docs, items, size, bm25=BM25Settings()):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)

    def score_document(tf, terms):
        length_norm = 100 - bm25.b + bm25.b * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + bm25.k1 * length_norm))
            for term in terms
            if term in tf
        )

    for item_id, text in set(items):
        terms = tokenize(text)
        hits = [
            (doc_id, score)
            for doc_id, tf in term_freqs
            if (score := score_document(tf, terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:size], 1))


def run_search(spark, docs, items, size, bm25=BM25Settings()):
    index_df = store(index_documents(make_docs_df(spark, docs), bm25)).rows
    return search(index_df, make_docs_df(spark, items, ITEM_SCHEMA), size)


def make_corpus():
    rng = random.Random(3)
    docs = [(i, random_text(rng, rng.randint(1, 120)).title()) for i in range(300)]
    return [*docs, *((1000 - i, docs[0][1]) for i in range(150)), *edge_case_rows()]


def test_search_matches_brute_force(spark, any_size):
    rng, docs = random.Random(4), make_corpus()
    items = [(i, random_text(rng, rng.randint(1, 30))) for i in range(25)]
    items += [
        items[0],
        (1, "la, LA-la!"),
        (50, "unheard"),
        docs[0],
        *edge_case_rows(long_words=3000),
    ]
    assert_rows_equal(
        run_search(spark, docs, items, 20), brute_force_search(docs, items, 20)
    )


def test_search_with_custom_bm25_settings(spark):
    docs = make_corpus()
    bm25 = BM25Settings(k1=0, b=100)
    result_df = run_search(spark, docs, docs[:9], 1, bm25)
    assert_rows_equal(result_df, brute_force_search(docs, docs[:9], 1, bm25))


def test_term_in_every_document_can_have_zero_idf(spark):
    docs = [(i, "common rare" if i == 7 else "common") for i in range(600)]
    result_df = run_search(spark, docs, [(1, "common"), (2, "rare common")], 20)
    assert_rows_equal(result_df.drop("score"), [(2, 1, 7)])


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "!")], [(1, "a")]), ([(1, "a")], [])]
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, docs, items):
    assert_rows_equal(run_search(spark, docs, items, 3), [])


def test_indexing_avoids_shuffle_and_limits_shard_size(spark, monkeypatch):
    monkeypatch.setattr(lexical, "SHARD_BYTES", 1000)
    docs_df = make_df(
        spark, [(i, "ten bytes ") for i in range(5000)], "doc_id bigint, text string"
    )
    index_df = index_documents(docs_df)
    assert "Exchange" not in get_executed_plan(index_df)
    shard_sizes = [len(shard.doc_ids) for shard in index_df.collect()]
    assert sum(shard_sizes) == 5000 and max(shard_sizes) == 100


def top_columns(matrix, queries, floor, size):
    rows, columns = np.nonzero(matrix)
    treap = Treap(encode_treap(rows, columns, matrix[rows, columns]))
    query_ids, term_ids = np.nonzero(queries)
    terms = QueryTerms(query_ids, term_ids, queries[query_ids, term_ids])
    top_hits = treap.top_columns(terms, np.full(len(queries), floor), size)
    return list(zip(top_hits.owners, top_hits.firsts, top_hits.bounds)), treap.n_visited


@pytest.mark.parametrize("seed", range(25))
def test_treap_top_columns_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, [70, 300])
    min_score = rng.choice([1, 9])
    top_k = rng.integers(1, 9)
    matrix = rng.integers(1, rng.choice([3, 2**31]), shape) * (
        rng.random(shape) < rng.random() ** 3
    )
    matrix[-1, -1] = 1
    queries = rng.integers(1, 5, (6, shape[0])) * (rng.random((6, shape[0])) < 0.15)
    expected = [
        (query_id, column, scores[column])
        for query_id, scores in enumerate(queries @ matrix)
        for column in np.argsort(-scores, kind="stable")[:top_k]
        if scores[column] >= min_score
    ]
    assert top_columns(matrix, queries, min_score, top_k)[0] == expected


def test_treap_prunes_most_ranges_when_one_column_dominates():
    matrix = np.ones((4, 1 << 15), np.int64)
    matrix[:, 12_345] = 1000
    top_hits, n_visited = top_columns(
        matrix, np.ones((1, 4), np.int64), floor=1, size=1
    )
    assert top_hits == [(0, 12_345, 4000)] and n_visited < matrix.shape[1] / 10


def test_encoded_treap_is_smaller_than_coordinate_list():
    rng = np.random.default_rng(0)
    rows, columns = divmod(rng.choice(4096**2, 200_000, replace=False), 4096)
    assert len(encode_treap(rows, columns, rng.integers(0, 200, len(rows)))) < 4 * len(
        rows
    )
