"""Frequent itemset mining: find sets of tags that many accounts use together.

Posts with the same tags form one *basket*, so a widely copied tag list is processed only once.
Itemsets grow one tag at a time. An itemset can be frequent only if its subsets are (the Apriori
property), so within a basket a frequent prefix is extended only by tags that were frequent with it.
A long list of rarely combined tags is therefore pruned early instead of being enumerated.

Tag arrays are wide, so sets are keyed by hash during pruning and by numeric id during counting.
Pruning may keep an infrequent itemset but never drops a frequent one; the final exact count removes
the false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tagweave.operators.joins import salt_count_expr, lookup_join, salted_join
from tagweave.operators.posts import with_tag_sets
from tagweave.operators.relational import top_per_group, union_all
from tagweave.sources.scratch import Saved, store, store_bucketed

# Aggregate expression that computes a 128-bit fingerprint of a set of baskets.
_FINGERPRINT = "array(bit_xor(xxhash64(basket)), bit_xor(xxhash64(basket, 1)))"
# Target bytes per bucket, based on the measured size of the posts.
_BUCKET_BYTES = 16 * 1024 * 1024


def frequent_tag_sets(
    posts: DataFrame, min_users: int = 3, min_size: int = 3, max_size: int = 4
) -> DataFrame:
    """Return ``(tags, n_tags, n_users, n_posts)`` for tag sets with at least ``min_users`` users."""
    if not (1 <= min_size <= max_size and min_users >= 1):
        raise ValueError("need min_users >= 1 and 1 <= min_size <= max_size")
    tag_sets = with_tag_sets(posts.where(size("tags") >= min_size))
    baskets, basket_members = _build_baskets(
        store(tag_sets.select("tags", "user_id", "post_id")), min_users
    )
    prefixes = baskets.rows.selectExpr(
        "basket",
        "witnesses",
        "CAST(array() AS array<string>) AS prefix",
        "tags AS extensions",
    )
    levels = []
    for _ in range(max_size - 1):
        levels.append(_find_frequent_extensions(prefixes, min_users))
        prefixes = _build_next_prefixes(levels[-1].rows)
        prefixes = prefixes.where(size("prefix") + size("extensions") >= min_size)
    # The largest itemsets are never extended, so pruning them would only count their users twice.
    levels.append(_extend_prefixes(prefixes))
    candidates = union_all(level.rows for level in levels[min_size - 1 :])

    # Subsets of a long tag list mostly occur in the same baskets, so count each such family once.
    fingerprints = _fingerprint_candidates(candidates, min_users)
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("tags").alias("tags")
    )
    families = store(
        representatives.withColumn("family", monotonically_increasing_id())
    ).rows
    family_baskets = lookup_join(
        candidates.select("basket", "tags"), families.select("tags", "family"), ["tags"]
    ).drop("tags")

    counts = _count_holders(store(basket_members), store(family_baskets))
    frequent = counts.where(col("n_users") >= min_users).join(
        families.drop("tags"), "family"
    )
    return lookup_join(
        fingerprints, frequent.drop("family"), ["fingerprint"]
    ).selectExpr("tags", "size(tags) AS n_tags", "n_users", "n_posts")


def _build_baskets(tag_sets: Saved, min_users: int) -> tuple[Saved, DataFrame]:
    """Build baskets ``(tags, witnesses, basket)`` and their distinct members ``(basket, kind, id)``.

    Posts are bucketed by tags in a single shuffle, so later aggregations and joins are local. Rows
    that would skew a bucket are left unbucketed and aggregated in stages instead.
    """
    n_buckets = 1 + tag_sets.size // _BUCKET_BYTES
    salt_count = salt_count_expr(tag_sets.rows, ["tags"])
    is_skewed = lit(False) if salt_count is None else salt_count > 1
    bucketed = store_bucketed(tag_sets.rows.where(~is_skewed), ["tags"], n_buckets).rows
    skewed_dfs = [] if salt_count is None else [tag_sets.rows.where(is_skewed)]

    user_samples = union_all(
        _sample_basket_users(df, min_users) for df in [bucketed, *skewed_dfs]
    )
    baskets_df = user_samples.withColumn("basket", monotonically_increasing_id())
    baskets = store_bucketed(baskets_df, ["tags"], n_buckets)
    basket_ids = baskets.select("tags", "basket")
    # Both sides are bucketed on the join key, so neither broadcasting nor salting would help.
    member_dfs = [
        _distinct_basket_ids(bucketed).join(basket_ids.rows.hint("merge"), "tags")
    ]
    for df in skewed_dfs:
        skewed_baskets = basket_ids.bounding(basket_ids.rows.where(is_skewed))
        member_dfs.append(
            lookup_join(
                _distinct_basket_ids(df), skewed_baskets, ["tags"], keyed_like=df
            )
        )
    return baskets, union_all(member_dfs).select("basket", "kind", "id")


def _sample_basket_users(tag_sets: DataFrame, min_users: int) -> DataFrame:
    """Return ``(tags, witnesses)``, where ``witnesses`` is a basket's first ``min_users`` users.

    This sample determines exactly whether an itemset has that many users: either one of its baskets
    meets the threshold alone, or the samples contain every user of its baskets.
    """
    users = tag_sets.selectExpr("tags", "user_id AS id").distinct()
    sampled_users = top_per_group(users, ["tags"], [asc_nulls_last("id")], min_users)
    return sampled_users.groupBy("tags").agg(collect_list("id").alias("witnesses"))


def _distinct_basket_ids(tag_sets: DataFrame) -> DataFrame:
    """Return ``(tags, kind, id)`` for the distinct non-null user and post ids of each basket."""
    ids = tag_sets.selectExpr(
        "tags", "stack(2, 'user', user_id, 'post', post_id) AS (kind, id)"
    )
    return ids.where("id IS NOT NULL").distinct()


def _extend_prefixes(prefixes: DataFrame) -> Saved:
    """Append each extension to its prefix, returning ``(tags, basket, witnesses, has_siblings)``."""
    flagged_prefixes = prefixes.selectExpr("*", "size(extensions) > 1 AS has_siblings")
    candidates = flagged_prefixes.selectExpr(
        "*", "explode(extensions) AS last"
    ).selectExpr(
        "array_append(prefix, last) AS tags", "basket", "witnesses", "has_siblings"
    )
    return store(candidates)


def _find_frequent_extensions(prefixes: DataFrame, min_users: int) -> Saved:
    """Return the candidates from ``_extend_prefixes`` that meet the support threshold.

    Hash collisions can only overcount users, so no frequent itemset is dropped.
    """
    candidates = _extend_prefixes(prefixes)
    hashed = candidates.rows.withColumn("key", xxhash64("tags"))
    users_by_key = hashed.selectExpr("key", "explode(witnesses) AS id").groupBy("key")
    frequent_keys = users_by_key.agg(count_distinct("id").alias("n")).where(
        col("n") >= min_users
    )
    frequent_candidates = lookup_join(
        hashed, frequent_keys.select("key"), ["key"], "left_semi"
    )
    return candidates.save_part(frequent_candidates.drop("key"))


def _build_next_prefixes(itemsets: DataFrame) -> DataFrame:
    """Convert each itemset into a prefix for the next level.

    Its extensions are the last tags of its later siblings (same prefix, same basket).
    """
    prefix = expr("slice(tags, 1, size(tags) - 1)").alias("prefix")
    last_tags = expr("sort_array(collect_list(element_at(tags, -1))) AS lasts")
    siblings = (
        itemsets.where("has_siblings")
        .groupBy("basket", "witnesses", prefix)
        .agg(last_tags)
    )
    return siblings.selectExpr("*", "posexplode(lasts) AS (offset, last)").selectExpr(
        "basket",
        "witnesses",
        "array_append(prefix, last) AS prefix",
        "slice(lasts, offset + 2, size(lasts)) AS extensions",
    )


def _fingerprint_candidates(candidates: DataFrame, min_users: int) -> DataFrame:
    """Return ``(tags, fingerprint)`` for itemsets whose sampled users could reach ``min_users``."""
    itemsets = candidates.groupBy("tags").agg(
        expr(f"{_FINGERPRINT} AS fingerprint"), F.sum(size("witnesses")).alias("n")
    )
    return store(itemsets.where(col("n") >= min_users).drop("n")).rows


def _count_holders(basket_members: Saved, family_baskets: Saved) -> DataFrame:
    """Compute ``(family, n_users, n_posts)`` from each family's ``(basket, kind, id)`` rows.

    Ids that occur in only one basket cannot be double-counted, so they are pre-aggregated by basket.
    """
    basket_counts = basket_members.rows.groupBy("kind", "id").count()
    shared_ids = basket_counts.where("count > 1").selectExpr(
        "kind", "id", "id AS shared_id"
    )
    partial_counts = (
        lookup_join(basket_members.rows, shared_ids, ["kind", "id"], "left")
        .groupBy("basket", "kind", "shared_id")
        .count()
    )
    counts_per_id = (
        salted_join(
            basket_members.save_part(partial_counts).rows,
            family_baskets.rows,
            ["basket"],
        )
        .groupBy("family", "kind", "shared_id")
        .agg(expr("if(shared_id IS NULL, sum(count), 1) AS n"))
    )
    return counts_per_id.groupBy("family").agg(
        expr("sum(if(kind = 'user', n, 0)) AS n_users"),
        expr("sum(if(kind = 'post', n, 0)) AS n_posts"),
    )
