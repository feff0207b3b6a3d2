"""Queries that train models on the archive. The live feed is used only for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagweave.operators.cooccurrence import tag_edges
from tagweave.operators.learning import (
    associations,
    embeddings,
    soft_topics,
    suggestions,
    themes,
)
from tagweave.plans import inputs
from tagweave.sources.scratch import new_folder
from tagweave.sources.tables import write_table

# Tags below this degree have too little co-occurrence data for reliable results.
WELL_CONNECTED_DEGREE = 5


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a unit embedding for each well-connected tag; co-occurring tags get similar vectors."""
    vectors = embeddings.embed_vertices(tag_edges(inputs.posts(spark, data_dir)))
    result = vectors.where(col("degree") >= WELL_CONNECTED_DEGREE).withColumnRenamed(
        "id", "tag"
    )
    return write_table(result, new_folder(spark, "embeddings"))


def predict_new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ten new co-occurrence edges for each well-connected tag."""
    predictions = suggestions.predict_edges(
        _train_model(spark, data_dir), 10, WELL_CONNECTED_DEGREE
    )
    return suggestions.mark_edge_hits(predictions, inputs.arrivals(spark, data_dir))


def recommend_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five tags to each user that they have not used yet."""
    predictions = suggestions.recommend_tags(
        _train_model(spark, data_dir), inputs.posts(spark, data_dir)
    )
    return suggestions.mark_user_hits(predictions, inputs.arrivals(spark, data_dir))


def complete_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five candidates for each incoming post's held-out last tag from its other tags."""
    arrivals = inputs.arrivals(spark, data_dir)
    return suggestions.predict_held_out_tags(
        _train_model(spark, data_dir), arrivals, "arrival_id"
    )


def classify_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a theme for every tag in the graph from a small set of labelled tags."""
    edges = tag_edges(inputs.posts(spark, data_dir))
    return themes.classify_tags(edges, inputs.tag_labels(spark, data_dir))


def soft_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight overlapping topics as weighted tag mixtures, with each user's topic proportions."""
    return soft_topics.soft_topic_model(inputs.posts(spark, data_dir))


def _train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the association model on the archive, save it, and return the saved table."""
    model = associations.learn_associations(inputs.posts(spark, data_dir))
    return write_table(model, new_folder(spark, "association-model"))
