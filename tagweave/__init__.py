"""Topic mining on tag co-occurrence graphs for Apache Spark."""

from tagweave.jobs.topic_reports import mine_capture, mine_each_capture
from tagweave.operators.cooccurrence import tag_edges, weighted_tag_edges
from tagweave.operators.graph import Graph, build_graph
from tagweave.operators.mining.peeling import densest_subgraph
from tagweave.operators.mining.tag_topics import mine_topics
from tagweave.operators.mining.topics import MiningSettings, Topics, dense_subgraphs
from tagweave.operators.posts import project_posts
from tagweave.operators.tag_stats import tag_stats
from tagweave.session import build_session
from tagweave.sources.captures import read_posts

__all__ = [
    "Graph",
    "MiningSettings",
    "Topics",
    "build_graph",
    "build_session",
    "dense_subgraphs",
    "densest_subgraph",
    "mine_capture",
    "mine_each_capture",
    "mine_topics",
    "project_posts",
    "read_posts",
    "tag_edges",
    "tag_stats",
    "weighted_tag_edges",
]
