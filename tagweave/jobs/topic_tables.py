"""Write topics as flat tables, which, unlike reports, scale to topics of any size."""

from pyspark.sql import DataFrame

from tagweave.functions.times import utc_day
from tagweave.operators.adjacency import Adjacency
from tagweave.operators.graph import ENDS
from tagweave.operators.mining.tag_topics import mine_topics
from tagweave.operators.mining.topics import (
    DEFAULT_SETTINGS,
    MiningSettings,
    Remainder,
    extract_topic,
)
from tagweave.operators.network.hierarchy import Hierarchy, core_hierarchy
from tagweave.operators.tag_stats import member_tag_stats
from tagweave.sources.batch_table import BatchTable
from tagweave.sources.scratch import checkpoint, store
from tagweave.sources.tables import replace_partitions, write_table


def write_topic_tables(
    posts: DataFrame, folder: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Mine topics, then overwrite and return the ``members`` and ``edges`` tables in ``folder``.

    Members are ``(rank, tag, degree, n_posts, n_users)`` and edges are ``(rank, src, dst)``.
    """
    topics = mine_topics(posts, settings)
    members = topics.members().withColumnRenamed("id", "tag")
    return (
        write_table(member_tag_stats(members, posts), f"{folder}/members"),
        write_table(topics.edges(), f"{folder}/edges"),
    )


def write_hierarchy(edges: DataFrame, folder: str) -> Hierarchy:
    """Overwrite ``groups`` and ``members`` in ``folder`` with the graph's ``core_hierarchy``."""
    hierarchy = core_hierarchy(edges)
    return Hierarchy(
        write_table(hierarchy.groups, f"{folder}/groups"),
        write_table(hierarchy.members, f"{folder}/members"),
    )


def write_daily_topics(
    posts: DataFrame, path: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine topics per UTC day of ``created_at`` and overwrite those partitions of a history table.

    Returns the full history table, ``(day, rank, tag, degree)``, partitioned by day.
    """
    dated_posts = posts.where("created_at IS NOT NULL").withColumn(
        "day", utc_day("created_at")
    )
    members = (
        mine_topics(dated_posts, settings, ["day"])
        .members()
        .withColumnRenamed("id", "tag")
    )
    return replace_partitions(members, path, "day", covered=dated_posts)


def mine_with_checkpoints(
    edges: DataFrame, path: str, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mine a graph, committing each rank to a table, and return ``(rank, id, degree)``.

    A later call with the same path resumes after the last committed rank. It may request more
    topics, but raises ``ValueError`` if the graph or any other setting has changed.
    """
    table = BatchTable(edges.sparkSession, path, "rank int, id string, degree bigint")
    staged_edges = store(edges.select(*ENDS), fingerprint=_fingerprint_sql(settings))
    batch_ids = [
        f"rank-{rank}-of-{staged_edges.measures['fingerprint']}"
        for rank in range(settings.topics)
    ]
    committed_ids = table.batches()
    if committed_ids and committed_ids[0] != batch_ids[0]:
        raise ValueError(f"{path} holds topics of another graph or other settings")

    graph = Adjacency(staged_edges)
    remainder = Remainder.of(graph)
    members = checkpoint(table.read().select("id")) if committed_ids else None
    for rank in range(len(committed_ids), settings.topics):
        remainder = remainder.without(members) if members else remainder
        vertices = remainder.minable()
        if vertices.count == 0:
            break
        members = extract_topic(graph, settings, vertices).taken()
        table.apply(
            batch_ids[rank], members.rows.selectExpr(f"{rank} AS rank", "id", "degree")
        )
    graph.release()
    return table.read().where(f"rank < {settings.topics}")


def _fingerprint_sql(settings: MiningSettings) -> str:
    """Return a SQL aggregate that hashes an edge set and the settings that affect its topics."""
    settings_sql = f"'{float(settings.epsilon)}', '{settings.max_nodes}'"
    return f"hex(xxhash64(bit_xor(xxhash64(src, dst)), count(1), {settings_sql}))"
