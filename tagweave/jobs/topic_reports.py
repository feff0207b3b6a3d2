"""Mine topics from capture files and write one JSON report per topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagweave.operators.mining.tag_topics import mine_topics
from tagweave.operators.mining.topics import DEFAULT_SETTINGS, MiningSettings
from tagweave.operators.posts import tagged_posts
from tagweave.operators.reports import report_entries, subgraph_reports
from tagweave.operators.tag_stats import member_tag_stats
from tagweave.operators.watchlists import watchlist_report_entries
from tagweave.sources import captures
from tagweave.sources.files import Files, base_name
from tagweave.sources.report_files import (
    make_report_folder,
    ranked_report_path,
    report_path,
    write_reports,
)
from tagweave.sources.scratch import checkpoint, store


def mine_capture(
    spark: SparkSession,
    path: str,
    output: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine one JSON Lines input, write its reports to ``OUTPUT/NAME``, and return them.

    ``NAME`` is the input's base name. Invalid lines are skipped.
    """
    if not path or not output:
        raise ValueError("both an input path and an output folder are required")
    posts = store(tagged_posts(captures.read_posts(spark, path)).drop("dataset")).rows
    return write_topic_reports(posts, base_name(path), output, settings)


def write_topic_reports(
    posts: DataFrame,
    dataset: str,
    output: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine already parsed posts, then write and return the reports as ``mine_capture`` does."""
    make_report_folder(Files(posts.sparkSession), output, dataset)
    path = ranked_report_path(lit(dataset), col("rank"))
    return _write_reports(
        _build_topic_entries(posts, settings, []), ["rank"], path, output
    )


def mine_each_capture(
    spark: SparkSession,
    folder: str,
    output: str,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine each capture in ``folder`` as ``mine_capture`` does, sharing the same Spark jobs."""
    files = Files(spark)
    for dataset in captures.dataset_names(spark, folder):
        make_report_folder(files, output, dataset)
    parsed_df = captures.parse_lines(captures.read_captures(spark, folder))
    posts = store(tagged_posts(captures.valid_posts(parsed_df))).rows
    path = ranked_report_path(col("dataset"), col("rank"))
    return _write_reports(
        _build_topic_entries(posts, settings, ["dataset"]),
        ["dataset", "rank"],
        path,
        output,
    )


def write_watchlist_reports(
    members: DataFrame, posts: DataFrame, output: str, name: str = "watchlists"
) -> DataFrame:
    """Write and return a report per watchlist in use at ``OUTPUT/NAME/NAME.LIST_ID.subgr.json``."""
    path = report_path(lit(name), col("list_id"))
    return _write_reports(
        watchlist_report_entries(members, posts), ["list_id"], path, output
    )


def _build_topic_entries(
    posts: DataFrame, settings: MiningSettings, keys: list[str]
) -> DataFrame:
    topics = mine_topics(posts, settings, keys)
    members = topics.members().selectExpr(*keys, "rank", "id AS tag")
    stats = member_tag_stats(members, posts, keys)
    return report_entries(stats, topics.edges(), [*keys, "rank"])


def _write_reports(
    entries: DataFrame, keys: list[str], path: Column, output: str
) -> DataFrame:
    """Write the reports and return them as a lazily evaluated DataFrame of nested rows."""
    checkpointed_entries = checkpoint(entries).rows
    write_reports(checkpointed_entries.withColumn("path", path), output)
    return subgraph_reports(checkpointed_entries, keys).withColumn("path", path)
