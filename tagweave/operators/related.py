"""Find the most closely related tags for each tag.

In this module, a *post* is a post id with the union of the tags from all its versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_distinct, desc

from tagweave.operators.cooccurrence import sum_weights, generate_tag_pairs
from tagweave.operators.graph import ENDS, induced_edges_by_group, with_endpoint_values
from tagweave.operators.joins import join_group_summary, lookup_join
from tagweave.operators.posts import explode_tags
from tagweave.operators.relational import set_digest, top_per_group
from tagweave.sources.scratch import Saved, checkpoint, store

# A post id reused across many rows can have an unbounded number of tags. Posts above this
# threshold are "wide": their tags are neither collected into an array nor paired exhaustively.
WIDE_POST_TAGS = 500


def related_tags(posts: DataFrame, limit: int = 5, min_shared: int = 2) -> DataFrame:
    """Find the top ``limit`` related tags for each tag.

    Returns ``(tag, position, related, n_shared, jaccard, confidence, lift)``. Related tags co-occur
    in at least ``min_shared`` posts and are ranked by the Jaccard similarity of their post sets,
    which corrects for popularity.
    """
    valid_posts = posts.where("post_id IS NOT NULL").select("post_id", "tags")
    post_tags = store(explode_tags(valid_posts).distinct().toDF("post_id", "id")).rows
    totals = post_tags.agg(count_distinct("post_id").alias("n_all"))
    # Tags in fewer than min_shared posts cannot meet the threshold, so drop them before pairing.
    tag_counts = checkpoint(
        post_tags.groupBy("id").count().where(col("count") >= min_shared)
    )
    frequent_post_tags = lookup_join(
        post_tags, tag_counts.select("id", "count AS n_posts"), ["id"]
    )
    pair_counts = _count_shared_posts(frequent_post_tags, limit, min_shared)

    scored = with_endpoint_values(
        store(pair_counts).rows, tag_counts, "count"
    ).selectExpr(
        "stack(2, src, dst, src_count, dst, src, dst_count) AS (tag, related, n_tag)",
        "weight AS n_shared",
        "weight / (src_count + dst_count - weight) AS jaccard",
        "double(src_count) * dst_count AS size_product",
    )
    order_by = [desc("jaccard"), desc("n_shared"), "related"]
    return join_group_summary(
        top_per_group(scored, ["tag"], order_by, limit), totals
    ).selectExpr(
        "tag",
        "position",
        "related",
        "n_shared",
        "jaccard",
        "n_shared / n_tag AS confidence",
        "double(n_shared) * n_all / size_product AS lift",
    )


def _count_shared_posts(post_tags: DataFrame, limit: int, min_shared: int) -> DataFrame:
    """Count the posts shared by tag pairs as ``(src, dst, weight)``.

    Some pairs may be omitted, but each tag's top ``limit`` related tags are always included.
    """
    wide_ids = checkpoint(
        post_tags.groupBy("post_id").count().where(f"count > {WIDE_POST_TAGS}")
    )
    narrow = lookup_join(post_tags, wide_ids, ["post_id"], "left_anti")
    tag_lists = narrow.groupBy("post_id").agg(collect_list("id").alias("tags"))
    pairs = generate_tag_pairs(tag_lists, ["post_id"]).selectExpr(*ENDS, "1L AS weight")
    if wide_ids.count:
        wide = store(lookup_join(post_tags, wide_ids, ["post_id"], "left_semi"))
        candidates = store(
            sum_weights(pairs.union(_wide_post_candidates(wide, limit, min_shared)))
        ).rows
        pairs = candidates.union(
            induced_edges_by_group(candidates, wide, ["post_id"]).selectExpr(
                *ENDS, "1L"
            )
        )
    return sum_weights(pairs).where(col("weight") >= min_shared)


def _wide_post_candidates(wide: Saved, limit: int, min_shared: int) -> DataFrame:
    """Return zero-weight pairs that could rank in a tag's top ``limit`` from wide posts alone.

    Tags in the same set of wide posts have the same overlap with any other tag, so the least
    frequent of them rank highest. Only ``limit + 1`` per set are kept as candidates, since one may
    be the tag itself. Narrow posts can only raise a candidate's score, and their pairs are
    generated separately.
    """
    signatures = wide.rows.groupBy("id", "n_posts").agg(
        count("*").alias("n_wide"), set_digest("post_id").alias("profile")
    )
    eligible_tags = checkpoint(signatures.where(col("n_wide") >= min_shared))
    rarest_tags = top_per_group(
        eligible_tags.rows, ["profile"], ["n_posts", "id"], limit + 1
    )
    eligible_rows, candidate_rows = (
        lookup_join(wide.rows, tags.select("id"), ["id"], "left_semi")
        for tags in (eligible_tags, eligible_tags.bounding(rarest_tags))
    )
    pairs = lookup_join(
        eligible_rows,
        store(candidate_rows.selectExpr("post_id", "id AS other")),
        ["post_id"],
    )
    return pairs.where("id <> other").selectExpr(
        "least(id, other) AS src", "greatest(id, other) AS dst", "0L AS weight"
    )
