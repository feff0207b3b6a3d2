"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from textwrap import dedent

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tagweave.llm import queries, statements
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows_equal, make_df, collect_rows, side_by_side

SCHEMA = "doc_id bigint, text string, lang string, source string"
PER_DOCUMENT_QUERIES = [
    queries.near_duplicate_groups,
    queries.minhash_duplicates,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.document_languages,
    queries.source_mixture,
    queries.document_quality,
    queries.fingerprint_likeness,
    queries.word_piece_counts,
]
ALL = [
    corpus_pipeline.run,
    *PER_DOCUMENT_QUERIES,
    queries.packed_sequences,
    queries.benchmark_search,
]


def run_all_queries(spark, data_dir):
    return dict(
        zip(ALL, side_by_side(lambda query: query(spark, data_dir).toArrow(), ALL))
    )


def write_tables(spark, data_dir, documents, labels, benchmark):
    tables = {
        "documents": make_docs_df(spark, documents, SCHEMA),
        "labels": make_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_df(spark, benchmark, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def index_by_doc_id(table):
    return {row["doc_id"]: row for row in table.to_pylist()}


def held_out(result, n_folds, fold):
    rows = result.to_pylist()
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )
    return [row for row in rows if row["held_out"]]


@pytest.fixture(scope="module")
def sample_dir(table_folders):
    return table_folders["sample"]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def documents(sample_dir):
    return index_by_doc_id(pq.read_table(f"{sample_dir}/documents.parquet"))


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "minhash_duplicates",
        "benchmark_contamination",
        "benchmark_search",
        "repeated_passages",
    ],
)
def test_query_matches_reference_sql(results, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(statements, f"{name.upper()}_SQL"))
        assert results[getattr(queries, name)].column_names == expected.columns
        assert_rows_equal(results[getattr(queries, name)], expected.fetchall())


def test_held_out_language_accuracy(results, documents):
    rows = held_out(results[queries.document_languages], 3, 1)
    assert (
        np.mean([row["lang_pred"] == documents[row["doc_id"]]["lang"] for row in rows])
        > 0.98
    )


def test_held_out_quality_accuracy(results, sample_dir):
    labels = index_by_doc_id(pq.read_table(f"{sample_dir}/labels.parquet"))
    rows = held_out(results[queries.document_quality], 4, 2)
    rows = [row for row in rows if row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]]["quality"] for row in rows])
        > 0.97
    )


def test_held_out_bits_per_byte(results):
    rows = held_out(results[queries.language_model_scores], 7, 2)
    bits = -sum(row["score"] for row in rows) / np.log10(2)
    assert 1 < bits / sum(row["n_bytes"] for row in rows) < 2.2
    # The baseline scores better on a corpus this small: many words are out of vocabulary, and it
    # does not have to encode their bytes.
    assert sum(row["score"] for row in rows) > 1.01 * sum(
        row["base_score"] for row in rows
    )


def test_context_mixing_beats_unigram_baseline_on_larger_corpus(spark, sample_dir):
    scores_df = queries.language_model_scores(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    rows = held_out(scores_df.toArrow(), 7, 2)
    assert sum(row["score"] for row in rows) > 0.97 * sum(
        row["base_score"] for row in rows
    )


def test_contamination_item_digests_match_brute_force(results, documents, sample_dir):
    def extract_ngrams(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        return [tuple(words[start : start + 10]) for start in range(len(words) - 9)]

    items_by_ngram = defaultdict(set)
    for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist():
        for item_ngram in extract_ngrams(item["text"]):
            items_by_ngram[item_ngram].add(str(item["item_id"]))
    for doc_id, row in index_by_doc_id(
        results[queries.benchmark_contamination]
    ).items():
        items = {
            item
            for ngram in extract_ngrams(documents[doc_id]["text"])
            for item in items_by_ngram.get(ngram, ())
        }
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        )


def test_retained_byte_digests_match_brute_force(results, documents):
    texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    window_hashes = {
        doc_id: [hash(text[start : start + 200]) for start in range(len(text) - 199)]
        for doc_id, text in texts.items()
    }
    counts = Counter(h for hashes in window_hashes.values() for h in hashes)
    for doc_id, row in index_by_doc_id(results[queries.repeated_passages]).items():
        keep_mask = np.ones(len(texts[doc_id]), bool)
        for start in (
            offset for offset, h in enumerate(window_hashes[doc_id]) if counts[h] > 1
        ):
            keep_mask[start : start + 200] = False
        retained_bytes = np.frombuffer(texts[doc_id], np.uint8)[keep_mask]
        assert row["kept_sha256"] == hashlib.sha256(retained_bytes).hexdigest()


def test_fingerprints_distinguish_edited_copy_from_next_document(results, documents):
    rows = index_by_doc_id(results[queries.fingerprint_likeness])
    ids = sorted(documents)
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text = documents[doc_id]["text"]
        half = len(documents[doc_id]["text"]) // 2
        edited_text = text[: len(text) - half] + documents[next_id]["text"][:half]
        assert (
            rows[doc_id]["edited_sha256"]
            == hashlib.sha256(edited_text.encode()).hexdigest()
        )
    assert (
        np.mean([row["near_edited"] > row["near_next"] for row in rows.values()]) > 0.97
    )
    texts = [documents[doc_id]["text"] for doc_id in ids]
    assert len(set(zip(texts, (rows[doc_id]["fingerprint"] for doc_id in ids)))) == len(
        set(texts)
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_queries_return_one_result_per_input_row(spark, tmp_path, rows):
    documents = [
        (i, text, text and "north", i and f"source {i % 2}") for i, text in rows
    ]
    labels = [(i, i and i % 2) for i, _ in rows]
    outputs = run_all_queries(
        spark, write_tables(spark, tmp_path, documents, labels, rows[:7])
    )
    for query in PER_DOCUMENT_QUERIES:
        assert Counter(outputs[query]["doc_id"].to_pylist()) == Counter(
            i for i, _ in rows
        )
        cols_with_nulls = {
            name
            for name in outputs[query].column_names
            if outputs[query][name].null_count
        }
        assert cols_with_nulls <= {"doc_id", "component_id"}
    assert all(bool(outputs[query].num_rows) == bool(rows) for query in ALL)


def test_queries_run_without_package_on_executors(spark, tmp_path):
    rng = random.Random(15)
    texts = [random_text(rng, 80, language) for language in ("north", "south") * 5]
    texts += [
        f"{texts[0]} la",
        f"{texts[0]} mi",
        replace_random_words(rng, texts[0], 3),
    ]
    documents = [(i, text, "ab"[i % 2], "web") for i, text in enumerate(texts)]
    labels = [(i, i % 2) for i in range(9)]
    data_dir = write_tables(spark, tmp_path, documents, labels, [(1, texts[1])])
    # The package is only on the driver's sys.path. Workers start in a different directory.
    script = dedent(f"""
        import sys
        from importlib.util import find_spec
        sys.path.insert(0, {str(Path(__file__).parents[2])!r})
        from tagweave.session import build_session
        from tests.llm.test_queries import ALL, side_by_side
        spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": "2"}})
        if spark.sparkContext.range(1).map(lambda _: bool(find_spec("tagweave"))).first():
            sys.exit(3)
        side_by_side(lambda query: query(spark, {data_dir!r}).toArrow(), ALL[1:])
    """)
    # Dependencies may come from PYTHONPATH, so drop only the entries that contain the package.
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    dependency_paths = [
        os.path.abspath(p) for p in paths if p and not Path(p, "tagweave").exists()
    ]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(dependency_paths)}
    process = subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, timeout=900
    )
    if process.returncode == 3:
        pytest.skip("the package is installed, so every worker has it")
    assert process.returncode == 0


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    clean = [random_text(rng, 150) for _ in range(60)]
    benchmark_text = random_text(rng, 20)
    low_quality = [random_text(rng, 60).upper().replace(" ", "!! ") for _ in range(20)]
    texts = [
        *clean,
        f"{random_text(rng, 90)} {benchmark_text}",
        clean[0],
        replace_random_words(rng, clean[1], 2),
        *low_quality,
    ]
    documents = [(i, text, None, "ab"[i % 2]) for i, text in enumerate(texts)]
    labels = [
        (i, int(text not in low_quality)) for i, text in enumerate(texts) if i % 4
    ]
    data_dir = write_tables(
        spark, tmp_path, [*documents, documents[2]], labels, [(1, benchmark_text)]
    )

    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_input_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage_input_ids.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
    assert stage_input_ids[1:4] == [
        sorted([2, *range(63)]),
        list(range(61)),
        list(range(60)),
    ]
    assert Counter(doc_id % 2 for doc_id in stage_input_ids[4]) == {0: 20, 1: 40}
    assert (
        sorted(
            doc_id
            for (doc_ids,) in collect_rows(docs_df.select("doc_ids"))
            for doc_id in doc_ids
        )
        == stage_input_ids[4]
    )
