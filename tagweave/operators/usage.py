"""Per-user tag usage and the bipartite tag-user graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, greatest, lit

from tagweave.operators.posts import explode_tags


def tag_usage(posts: DataFrame) -> DataFrame:
    """Return ``(user_id, tag, weight)`` for non-null users, weighted by distinct post count."""
    by_user_tag = explode_tags(posts.where("user_id IS NOT NULL")).groupBy(
        "user_id", "tag"
    )
    return by_user_tag.agg(greatest(count_distinct("post_id"), lit(1)).alias("weight"))


def usage_edges(posts: DataFrame) -> DataFrame:
    """Return ``tag_usage`` as tag-to-user edges. Prefixes prevent tag and user id collisions."""
    return tag_usage(posts).selectExpr(
        "concat('t', tag) AS src", "concat('u', string(user_id)) AS dst", "weight"
    )


def describe_vertices(vertices: DataFrame) -> DataFrame:
    """Parse the prefixed ``id`` of each ``usage_edges`` vertex into ``kind`` and ``name``."""
    return vertices.selectExpr(
        "if(startswith(id, 't'), 'tag', 'user') AS kind",
        "substring(id, 2) AS name",
        "*",
    ).drop("id")
