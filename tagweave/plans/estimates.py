"""Approximate queries that use sketches instead of exact enumeration."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import sketches
from tagweave.operators.cooccurrence import weighted_tag_edges
from tagweave.plans import inputs
from tagweave.sources.scratch import new_folder
from tagweave.sources.tables import write_table


def approx_tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post and user counts using small, fixed-size state per tag."""
    return sketches.approx_tag_stats(inputs.posts(spark, data_dir))


def approx_watchlist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist's daily and cumulative audience from stored daily tag sketches."""
    daily_sketches = sketches.daily_audiences(inputs.posts(spark, data_dir))
    stored_sketches = write_table(daily_sketches, new_folder(spark, "daily-audiences"))
    return sketches.approx_watchlist_reach(
        inputs.watchlists(spark, data_dir), stored_sketches
    )


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tag pairs (heavy hitters) without keeping a count for every pair."""
    return sketches.approx_heavy_pairs(inputs.posts(spark, data_dir))


def approx_graph_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper quantiles of degree and edge weight, for choosing pruning thresholds."""
    return sketches.approx_graph_quantiles(
        weighted_tag_edges(inputs.posts(spark, data_dir))
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's two-hop neighbourhood size when hubs make enumeration too expensive."""
    return sketches.approx_two_hop_reach(inputs.stored_edges(spark, data_dir))
