"""Queries that mine topics from posts."""

from pyspark.sql import DataFrame, SparkSession

from tagweave.jobs import topic_reports, topic_tables
from tagweave.operators import digest, topic_usage
from tagweave.operators.cooccurrence import tag_edges, weighted_tag_edges
from tagweave.operators.mining import tag_topics
from tagweave.operators.mining.peeling import densest_subgraph
from tagweave.operators.mining.topics import MiningSettings, overlapping_subgraphs
from tagweave.plans import inputs
from tagweave.sources.report_files import read_reports
from tagweave.sources.scratch import new_folder

_REPORT_SIZES = ["bigint(size(nodes)) AS n_nodes", "bigint(size(edges)) AS n_edges"]


def mine_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job: read JSON Lines and write one JSON report per topic, up to four."""
    capture = inputs.single_capture(spark, data_dir)
    return topic_reports.mine_capture(
        spark, capture, new_folder(spark, "reports")
    ).drop("path")


def mine_topics_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job per capture, each with its own topics and report directory."""
    capture_dir = inputs.capture_folder(spark, data_dir)
    reports = topic_reports.mine_each_capture(
        spark, capture_dir, new_folder(spark, "reports")
    )
    return reports.selectExpr(
        "dataset", "rank", "path", *_REPORT_SIZES, "nb_unique_users", "nb_unique_tweets"
    )


def rerun_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports after a rerun with two uncapped topics overwrites some of them."""
    posts = inputs.posts(spark, data_dir)
    output = new_folder(spark, "reports")
    topic_reports.write_topic_reports(posts, "posts", output)
    topic_reports.write_topic_reports(
        posts, "posts", output, MiningSettings(topics=2, max_nodes=None)
    )
    return read_reports(spark, output).selectExpr(
        "path", "rank", *_REPORT_SIZES, "density"
    )


def mine_topic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's topics as flat member and edge tables, and return the members."""
    output_dir = new_folder(spark, "topic-tables")
    members, _ = topic_tables.write_topic_tables(
        inputs.posts(spark, data_dir), output_dir
    )
    return members


def weighted_densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags in the densest subgraph of the weighted co-occurrence graph."""
    edges = weighted_tag_edges(inputs.posts(spark, data_dir))
    return densest_subgraph(edges, weighted=True).toDF("tag", "strength")


def denoised_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine topics, excluding blocked tags and edges supported by only one user."""
    posts = inputs.posts(spark, data_dir)
    blocked = inputs.blocked_ids(spark, data_dir)
    return (
        tag_topics.denoised_topics(posts, blocked)
        .members()
        .withColumnRenamed("id", "tag")
    )


def overlapping_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine edge-disjoint topics, allowing a popular tag to belong to several."""
    edges = tag_edges(inputs.posts(spark, data_dir))
    return overlapping_subgraphs(edges).withColumnRenamed("id", "tag")


def topics_around_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine a dense topic from the neighbourhood of each of the ten most used tags."""
    return tag_topics.topics_around_top_tags(inputs.posts(spark, data_dir))


def dense_user_tag_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the densest block of the bipartite user-tag graph, e.g. a core audience or campaign."""
    return tag_topics.dense_user_tag_block(inputs.posts(spark, data_dir))


def topic_true_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's distinct post and user counts alongside its report totals."""
    posts = inputs.posts(spark, data_dir)
    return topic_usage.topic_reach(_members(posts), posts)


def assign_posts_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to its best-matching topic."""
    posts = inputs.posts(spark, data_dir)
    return topic_usage.assign_posts(_members(posts), posts)


def topic_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each topic with a few representative posts that together cover all its tags."""
    members = _members(inputs.posts(spark, data_dir))
    return digest.build_topic_digest(members, inputs.posts(spark, data_dir, "text"))


def topic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the connection strength between topics with the strength within them."""
    posts = inputs.posts(spark, data_dir)
    return topic_usage.topic_links(_members(posts), posts)


def topic_outskirts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten non-member tags with the most edges into each topic."""
    topics = tag_topics.mine_topics(inputs.posts(spark, data_dir))
    members = topics.members().withColumnRenamed("id", "tag")
    return topic_usage.topic_neighbours(members, topics.graph_edges())


def daily_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine topics per day and store them in a history table."""
    path = new_folder(spark, "daily-topics")
    return topic_tables.write_daily_topics(inputs.posts(spark, data_dir), path)


def topic_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which topics continue, split or merge from one day to the next."""
    return topic_usage.topic_lineage(daily_topics(spark, data_dir))


def _members(posts: DataFrame) -> DataFrame:
    return tag_topics.mine_topics(posts).members().withColumnRenamed("id", "tag")
