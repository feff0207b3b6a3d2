"""Build nested reports for groups of tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array

from tagweave.functions.density import compute_density


def subgraph_totals(member_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``member_tag_stats`` output into ``(*keys, nb_unique_users, nb_unique_tweets)``.

    Despite their published names, these columns are sums of per-tag counts, so a user or post is
    counted once for each of its member tags. Use ``topic_usage.topic_reach`` for distinct counts.
    """
    return member_stats.groupBy(*keys).agg(*_total_aggregates())


def report_entries(
    member_stats: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one flat report row ``(*keys, tag, n_posts, n_users, link)`` per node and edge."""
    nodes = member_stats.select(*keys, "tag", "n_posts", "n_users")
    links = edges.selectExpr(
        *keys,
        "struct(concat(src, dst) AS edge, src AS source, dst AS destination) AS link",
    )
    return nodes.unionByName(links, allowMissingColumns=True)


def report_aggregates() -> list[Column]:
    """Return the ``density, nb_unique_users, nb_unique_tweets`` aggregates for report entries."""
    return [
        compute_density(count("tag"), count("link")).alias("density"),
        *_total_aggregates(),
    ]


def subgraph_reports(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate entries into ``(*keys, density, nb_unique_users, nb_unique_tweets, nodes, edges)``.

    The totals match ``subgraph_totals``, and both arrays are sorted. Each row holds an entire
    group, so for very large groups select only the metrics, or use the entries or report files.
    """
    return entries.groupBy(*keys).agg(
        *report_aggregates(),
        sort_array(collect_list("tag")).alias("nodes"),
        sort_array(collect_list("link")).alias("edges"),
    )


def _total_aggregates() -> list[Column]:
    return [
        F.sum("n_users").alias("nb_unique_users"),
        F.sum("n_posts").alias("nb_unique_tweets"),
    ]
