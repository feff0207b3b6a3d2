"""Build tag graph edges from pairs of tags that co-occur in a post.

Pairs are exploded from each row's tag array rather than generated by a self-join, so popular tags
and highly active accounts cause no skew. Tag lists are deduplicated before expansion, repeated tags
within a list become a multiplier, and unusually long lists are split across tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tagweave.functions.tags import tag_counts
from tagweave.operators.graph import ENDS, Vertices, symmetrize_edges
from tagweave.operators.joins import salt_count_expr, lookup_join
from tagweave.operators.posts import with_tag_sets
from tagweave.operators.relational import top_rows

# Maximum number of a list's tags that one row pairs with subsequent tags.
_BLOCK_SIZE = 128

# A function that deduplicates tag list blocks in a single shuffle.
_MergeFunction = Callable[[DataFrame], DataFrame]


def generate_tag_pairs(posts: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*extra_cols, src, dst)``, ``src < dst``, per distinct tag set and extra values."""
    tag_sets = with_tag_sets(posts.where(size("tags") > 1).select(*extra_cols, "tags"))
    return _expand_pairs(tag_sets, col("tags"), extra_cols)


def tag_edges(posts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the unweighted tag graph ``(*keys, src, dst)``, one per key if ``keys`` are given."""
    return generate_tag_pairs(posts, keys).distinct()


def weighted_tag_edges(posts: DataFrame) -> DataFrame:
    """Build the weighted tag graph ``(src, dst, weight)``.

    Each distinct raw tag list adds ``i * j`` to a pair whose tags it contains ``i`` and ``j``
    times. Exact duplicates count once, while lists that differ in order or case count separately.
    """
    return _compute_pair_weights(posts.where(size("tags") > 1).select("tags"))


def filter_member_lists(
    posts: DataFrame, members: Vertices, extra_cols: Sequence[str] = (), least: int = 2
) -> DataFrame:
    """Return ``(*extra_cols, typed, tags)``: each distinct raw list and its tags in ``members``.

    Lists with fewer than ``least`` member occurrences are excluded. Non-member tags and lists with
    no members are dropped before any shuffle.
    """
    tag_lists = posts.where(size("tags") >= least)
    exploded = tag_lists.selectExpr(
        *extra_cols, "tags AS typed", "posexplode(tags) AS (place, id)"
    )
    matched = lookup_join(
        exploded.withColumn("id", lower("id")), members, ["id"], "left_semi"
    )
    tags = collect_set(struct("place", "id"))["id"].alias("tags")
    return matched.groupBy(*extra_cols, "typed").agg(tags).where(size("tags") >= least)


def weighted_member_edges(posts: DataFrame, members: Vertices) -> DataFrame:
    """Return the ``weighted_tag_edges`` between ``members``, without generating other pairs."""
    return _compute_pair_weights(filter_member_lists(posts, members))


def generate_pairs_per_row(posts: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for every row, including duplicates. Only long lists are shuffled."""
    tag_sets = with_tag_sets(posts.where(size("tags") > 1).select("tags"))
    is_long = size("tags") > _BLOCK_SIZE
    long_blocks = tag_sets.where(is_long).withColumn("start", explode(_block_starts()))
    repartitioned = long_blocks.repartition(
        xxhash64("tags", "start", spark_partition_id())
    )
    blocks = tag_sets.where(~is_long).withColumn("start", lit(1)).union(repartitioned)
    return _explode_block_pairs(blocks, col("tags"), ())


def sum_weights(edges: DataFrame) -> DataFrame:
    """Sum ``weight`` by ``(src, dst)``."""
    return edges.groupBy(*ENDS).agg(F.sum("weight").alias("weight"))


def compute_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight, n_posts, n_users)`` for every pair, in both directions.

    A list's weight and post count are computed alongside its users, so a pair is usually generated
    once per row. All metrics share one expansion, so no join is needed to combine them. Post ids
    and tag lists are counted up front to detect skewed keys.
    """
    ids = ["post_id", "user_id"]
    lists = posts.where(size("tags") > 1).select("tags", *ids)
    skew_flags = {
        "crowded_list": _is_skewed(lists, "tags"),
        "crowded_id": _is_skewed(posts.where("post_id IS NOT NULL"), "post_id"),
    }
    pairs = _generate_weighted_pairs(
        lists.withColumns(skew_flags), ["as_list", "n_versions", *ids], _merge_posts
    )
    partial_counts = pairs.groupBy(*ENDS, *ids).agg(
        expr("sum(if(as_list, weight, 0)) AS weight"),
        F.sum("n_versions").alias("n_versions"),
    )
    counts = partial_counts.groupBy(*ENDS).agg(
        F.sum("weight").alias("weight"),
        expr("sum(n_versions + int(post_id IS NOT NULL)) AS n_posts"),
        count("user_id").alias("n_users"),
    )
    return symmetrize_edges(counts)


def top_pairs(edges: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top ``(position, src, dst, weight)`` rows by weight, ranking both directions."""
    return top_rows(symmetrize_edges(edges), [desc("weight"), *ENDS], limit)


def _compute_pair_weights(tag_lists: DataFrame) -> DataFrame:
    return sum_weights(_generate_weighted_pairs(tag_lists, ()))


def _is_skewed(df: DataFrame, column: str) -> Column:
    n_salts = salt_count_expr(df.select(column), [column])
    return lit(False) if n_salts is None else n_salts > 1


def _merge_posts(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks, leaving at most one of ``post_id`` and ``user_id`` set on each.

    A single shuffle groups rows both by tag list and by post. In a list group, each distinct row
    keeps its user and contributes 1 to ``n_versions`` if it has a post id; the first row is also
    flagged ``as_list``. This is sufficient for single-version posts. Any other post could
    double-count a pair, so each of its versions also emits an offsetting -1 row with the post id.

    Skewed lists are salted, and a row with null ids represents the list. The versions of a skewed
    post id and the blocks of a long list also stay distributed, so they are never treated as
    single-version posts.
    """
    stacked = blocks.selectExpr(
        "start",
        """stack(3,
            true, tags, NULL, if(crowded_list, hash(post_id, user_id), NULL),
                NULL, post_id, user_id,
            crowded_list, tags, NULL, NULL,
                NULL, NULL, NULL,
            post_id IS NOT NULL, NULL, post_id, if(crowded_id, hash(tags, user_id), NULL),
                tags, NULL, user_id
        ) AS (applies, by_list, by_post, piece, tags, post_id, user_id)""",
    ).where("applies")
    # Sort so that the first row is deterministic across task retries.
    merged = stacked.groupBy("by_list", "by_post", "start", "piece").agg(
        sort_array(collect_set(struct("tags", "post_id", "user_id"))).alias("versions")
    )
    is_single = f"piece IS NULL AND size(versions) = 1 AND size(versions[0].tags) <= {_BLOCK_SIZE}"
    filtered = merged.where(f"by_post IS NULL OR NOT ({is_single})")
    return filtered.selectExpr(
        "*", "posexplode(versions) AS (place, version)"
    ).selectExpr(
        "coalesce(by_list, version.tags) AS tags",
        "start",
        "by_post IS NULL AND piece IS NULL AND place = 0 AS as_list",
        "if(by_post IS NULL, int(version.post_id IS NOT NULL), -1) AS n_versions",
        "by_post AS post_id",
        "if(by_post IS NULL, version.user_id, NULL) AS user_id",
    )


def _generate_weighted_pairs(
    tag_lists: DataFrame,
    extra_cols: Sequence[str],
    merge: _MergeFunction = DataFrame.distinct,
) -> DataFrame:
    return _expand_pairs(
        tag_lists, tag_counts(col("tags")), extra_cols, merge
    ).selectExpr(
        *extra_cols,
        "src.tag AS src",
        "dst.tag AS dst",
        "src.times * dst.times AS weight",
    )


def _expand_pairs(
    df: DataFrame,
    items: Column,
    extra_cols: Sequence[str],
    merge: _MergeFunction = DataFrame.distinct,
) -> DataFrame:
    """Pair each of a distinct row's sorted ``items`` (``src``) with every later item (``dst``).

    The deduplication shuffle also distributes the blocks of long lists across partitions.
    """
    blocks = merge(df.withColumn("start", explode(_block_starts())))
    return _explode_block_pairs(blocks, items, extra_cols)


def _block_starts() -> Column:
    stop = when(size("tags") > _BLOCK_SIZE, size(array_distinct("tags"))).otherwise(1)
    return sequence(lit(1), stop, lit(_BLOCK_SIZE))


def _explode_block_pairs(
    blocks: DataFrame, items: Column, extra_cols: Sequence[str]
) -> DataFrame:
    with_src = blocks.select(*extra_cols, "start", items.alias("items")).select(
        "*", posexplode(F.slice("items", "start", _BLOCK_SIZE)).alias("offset", "src")
    )
    dst_items = expr("slice(items, start + offset + 1, size(items))")
    return with_src.select(*extra_cols, "src", explode(dst_items).alias("dst"))
