"""Preconfigured queries over a directory of Parquet tables.

``documents`` has ``doc_id, text, lang, source``, ``labels`` has ``doc_id, quality`` for a subset of
documents, and ``benchmark`` has ``item_id, text``. Each model excludes one fold from training. The
results flag that fold as ``held_out`` so that it can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    floor,
    left,
    length,
    lit,
    log10,
    sha2,
    size,
    sort_array,
)

from tagweave.llm.context_mixing import fit_mixing_model, score_texts
from tagweave.llm.decontamination import find_contamination
from tagweave.llm.expressions import null_to_empty
from tagweave.llm.jaccard import JaccardJoin, SimilaritySettings
from tagweave.llm.language import fit_language_model, identify_languages
from tagweave.llm.minhash import MinHashSettings, find_minhash_groups
from tagweave.llm.mixing import MixtureSettings, plan_mixture
from tagweave.llm.neighbours import DocumentRing
from tagweave.llm.packing import pack_documents, write_packed
from tagweave.llm.quality import QualityModel, fit_quality_model, score_quality
from tagweave.llm.repeats import remove_repeats
from tagweave.llm.rows import ROW_KEY, select_with_row_key
from tagweave.llm.search import index_documents, search
from tagweave.llm.syncmers import SyncmerSettings, format_fingerprint, anchor_similarity
from tagweave.llm.token_counts import count_tokens
from tagweave.llm.unigrams import compute_unigram_scores
from tagweave.llm.vocabulary import read_byte_vocabulary, read_word_pieces
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import new_folder, store
from tagweave.sources.tables import load_table

QUALITY_THRESHOLD = 0.7
MIXTURE = MixtureSettings(weights=(1, 2, 3), total=1.0, max_copies=3)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``documents``, repartitioning a single-file table because it may not be splittable."""
    docs = load_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality classifier on the labelled ``docs``, excluding the held-out fold."""
    return fit_quality_model(
        docs, load_table(spark, data_dir, "labels").where(~in_fold(4, 2))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids and write them to the shared folder."""
    sequences = pack_documents(load_documents(spark, data_dir), read_byte_vocabulary())
    return write_packed(sequences, new_folder(spark, "packed"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    return JaccardJoin(
        load_documents(spark, data_dir), SimilaritySettings(3, 0.9)
    ).groups()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and list the matching items."""
    benchmark = load_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "item_ids",
        "spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = load_documents(spark, data_dir)
    is_held_out = in_fold(3, 1)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's words by log10 probability under context-mixing and unigram models."""
    docs = load_documents(spark, data_dir)
    is_held_out = in_fold(7, 2)
    baseline = compute_unigram_scores(docs, docs.where(~is_held_out))
    model = fit_mixing_model(docs.where(~is_held_out), plain_words=True)
    scores = store(
        score_texts(select_with_row_key(docs, "doc_id", "text"), model, keep=ROW_KEY)
    )
    return lookup_join(scores.rows, baseline, ROW_KEY).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (col("bits") * -log10(lit(2))).alias("score"),
        "n_bytes",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all repeated substrings of at least 200 bytes."""
    return remove_repeats(load_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling over 1, 2, 3."""
    return plan_mixture(load_documents(spark, data_dir), MIXTURE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, training on three quarters of the labels."""
    docs = load_documents(spark, data_dir)
    return score_quality(docs, train_quality_classifier(spark, docs, data_dir)).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and measure its similarity to an edited copy and the next document.

    ``DocumentRing`` defines the order. The edited copy replaces the second half of the text with
    the start of the next document. Duplicate rows count as one document and each get its result.
    """
    ring = DocumentRing(load_documents(spark, data_dir))
    syncmers = SyncmerSettings()
    text = null_to_empty("text")
    n_chars = col("n_chars")
    half_length = floor(n_chars / 2)
    splice_cols = {
        "head": left(text, n_chars - half_length),
        "tail": left(ring.following(text), half_length),
    }
    edited_anchors = syncmers.spliced(
        *map(col, ("head", "anchors", "tail", "next_anchors"))
    )
    rows = (
        ring.rows.withColumns(
            {"n_chars": length(text), "anchors": syncmers.anchors(text)}
        )
        .withColumns({**splice_cols, "next_anchors": ring.following("anchors")})
        .withColumns(
            {"edited": concat("head", "tail"), "edited_anchors": edited_anchors}
        )
    )
    return ring.finish(
        rows,
        "doc_id",
        n_chars.cast("long"),
        sha2("edited", 256).alias("edited_sha256"),
        format_fingerprint("anchors").alias("fingerprint"),
        format_fingerprint("edited_anchors").alias("edited_fingerprint"),
        anchor_similarity(col("anchors"), col("edited_anchors")).alias("near_edited"),
        anchor_similarity(col("anchors"), col("next_anchors")).alias("near_next"),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy longest-match tokens in each document."""
    return count_tokens(load_documents(spark, data_dir), read_word_pieces())


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates with MinHash at 85% Jaccard similarity of five-word shingles."""
    return find_minhash_groups(
        load_documents(spark, data_dir), MinHashSettings(shingle=5, threshold=0.85)
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = store(index_documents(load_documents(spark, data_dir)))
    return search(index.rows, load_table(spark, data_dir, "benchmark"), size=20)
