"""Loaders for the query input tables, each stored as ``NAME.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators.edge_lists import to_simple_edges
from tagweave.operators.graph import Graph, build_graph
from tagweave.operators.posts import project_posts
from tagweave.operators.watchlists import watchlist_members
from tagweave.sources import captures
from tagweave.sources.scratch import new_folder
from tagweave.sources.tables import load_table


def posts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load and flatten the nested ``posts`` archive, keeping ``created_at`` and ``extra_cols``."""
    return project_posts(
        load_table(spark, data_dir, "posts"), "created_at", *extra_cols
    )


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``post_arrivals``, the recorded live feed, with ``arrival_id`` and ``received_at``."""
    nested_posts = load_table(spark, data_dir, "post_arrivals")
    return project_posts(nested_posts, "arrival_id", "received_at", "created_at")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``post_lines``, the raw text of the capture files, as ``(line_id, dataset, line)``."""
    return load_table(spark, data_dir, "post_lines")


def single_capture(spark: SparkSession, data_dir: str) -> str:
    """Write all ``lines`` back to one JSON Lines input, ``posts.json``, and return its path."""
    path = f"{new_folder(spark, 'capture')}/posts.json"
    captures.write_capture(lines(spark, data_dir), path)
    return path


def capture_folder(spark: SparkSession, data_dir: str) -> str:
    """Write ``lines`` back to one JSON Lines input per dataset and return their directory."""
    output_dir = new_folder(spark, "captures")
    captures.write_captures(lines(spark, data_dir), output_dir)
    return output_dir


def stored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean ``stored_edges``, the older ``(src, dst, weight)`` edge list."""
    return to_simple_edges(load_table(spark, data_dir, "stored_edges"))


def fresh_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean ``fresh_edges``, the newer ``(src, dst, weight)`` edge list."""
    return to_simple_edges(load_table(spark, data_dir, "fresh_edges"))


def stored_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``stored_vertices``, the ``(id, label)`` vertex list supplied with the older edges."""
    return load_table(spark, data_dir, "stored_vertices")


def stored_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the older graph; its vertices are the union of edge endpoints and the vertex list."""
    return build_graph(stored_edges(spark, data_dir), stored_vertices(spark, data_dir))


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually entered ``watchlists`` as normalised ``(list_id, tag)`` rows."""
    return watchlist_members(load_table(spark, data_dir, "watchlists"))


def blocked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually entered ``blocked_tags`` as distinct, lowercase vertex ``id`` values."""
    return (
        load_table(spark, data_dir, "blocked_tags")
        .selectExpr("lower(tag) AS id")
        .distinct()
    )


def tag_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``tag_labels``, which has one ``(tag, theme, fold)`` row per labelled tag."""
    return load_table(spark, data_dir, "tag_labels")
