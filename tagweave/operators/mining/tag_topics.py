"""Topic mining entry points that build a graph from posts and extract its dense subgraphs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tagweave.operators.adjacency import Adjacency
from tagweave.operators.backbone import corroborated_edges
from tagweave.operators.cooccurrence import tag_edges
from tagweave.operators.graph import (
    symmetrize_edges,
    exclude_incident_edges,
    induced_edges_by_group,
)
from tagweave.operators.mining.peeling import densest_subgraph
from tagweave.operators.mining.topics import (
    DEFAULT_SETTINGS,
    MiningSettings,
    Topics,
    dense_subgraphs,
    extract_topic,
)
from tagweave.operators.tag_stats import tag_stats
from tagweave.operators.usage import describe_vertices, usage_edges
from tagweave.sources.scratch import store


def mine_topics(
    posts: DataFrame,
    settings: MiningSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> Topics:
    """Mine topics from the tag co-occurrence graph, per group if ``keys`` are given."""
    return dense_subgraphs(tag_edges(posts, keys), settings, keys)


def denoised_topics(
    posts: DataFrame, blocked: DataFrame, settings: MiningSettings = DEFAULT_SETTINGS
) -> Topics:
    """Mine topics, excluding ``blocked`` ids and edges supported by only one account."""
    return dense_subgraphs(
        exclude_incident_edges(corroborated_edges(posts), blocked), settings
    )


def topics_around_top_tags(
    posts: DataFrame, n_seeds: int = 10, settings: MiningSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``(seed, tag, degree)`` for one topic among the neighbours of each most-used tag."""
    top_tags = tag_stats(posts).orderBy(desc("n_posts"), "tag").limit(n_seeds)
    seeds = broadcast(top_tags.selectExpr("tag AS src"))
    edges = store(tag_edges(posts)).rows
    neighbours = (
        symmetrize_edges(edges)
        .join(seeds, "src")
        .selectExpr("src AS seed", "dst AS id")
    )
    neighbourhoods = Adjacency.of(
        induced_edges_by_group(edges, neighbours, ["seed"]), ["seed"]
    )
    return (
        extract_topic(neighbourhoods, settings).members().withColumnRenamed("id", "tag")
    )


def dense_user_tag_block(posts: DataFrame, epsilon: float = 0.1) -> DataFrame:
    """Return ``(kind, name, degree)`` for the densest subgraph of the account-tag graph."""
    return describe_vertices(densest_subgraph(usage_edges(posts), epsilon))
