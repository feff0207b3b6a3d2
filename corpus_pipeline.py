"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the tables
described in ``tagweave.llm.queries``. All stages except the last return rows of ``docs`` with the
schema unchanged. Each stage accepts empty input, nulls in any column and duplicate rows; see the
operators' docstrings for how these are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.decontamination import drop_contaminated
from tagweave.llm.jaccard import JaccardJoin, SimilaritySettings
from tagweave.llm.mixing import mix_documents
from tagweave.llm.packing import pack_documents
from tagweave.llm.quality import drop_low_quality
from tagweave.llm.queries import (
    MIXTURE,
    QUALITY_THRESHOLD,
    load_documents,
    train_quality_classifier,
)
from tagweave.llm.vocabulary import read_byte_vocabulary
from tagweave.sources.scratch import store
from tagweave.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    return drop_low_quality(
        docs, train_quality_classifier(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping the smallest id per group."""
    return JaccardJoin(
        docs, SimilaritySettings(shingle=5, threshold=0.8)
    ).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of words."""
    return mix_documents(docs, MIXTURE)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the token ids into sequences of length 2,048."""
    return pack_documents(docs, read_byte_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
