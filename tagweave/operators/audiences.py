"""Find pairs of tags with similar audiences (user sets) using MinHash LSH.

Tags with identical audiences are first merged into equivalence classes. Two classes are candidates
if they match on a whole band of MinHash values (Broder, 1997), which chance overlap in highly
active accounts almost never causes. Exact Jaccard similarity is then computed for the candidates.
Large audiences are never collected into a single task.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tagweave.operators.joins import lookup_join
from tagweave.operators.usage import tag_usage
from tagweave.sources.scratch import checkpoint, store

_HASHES_PER_BAND = 4
# Audiences up to this size are hashed in one task; larger ones are salted into chunks of this size.
PIECE_USERS = 10_000
# Target number of (user, band) combinations hashed per task.
_TASK_HASHINGS = 1 << 23
# In buckets with more tags than this, tags are paired only if they also share a low-frequency user.
CROWD_TAGS = 32


def find_similar_audience_tags(
    posts: DataFrame, threshold: float = 0.5, min_users: int = 5, recall: float = 0.995
) -> DataFrame:
    """Return ``(src, dst, jaccard)`` for pairs with audience similarity of at least ``threshold``.

    Similarities are exact. A pair at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and pairs with identical audiences always.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    usage = store(tag_usage(posts).select("tag", "user_id")).rows
    digest = struct(*(bit_xor(xxhash64("user_id", lit(seed))) for seed in (1, 2)))
    audiences = usage.groupBy("tag").agg(
        count("*").alias("size"), digest.alias("digest")
    )
    audiences = store(audiences.where(col("size") >= min_users)).rows
    representatives = audiences.groupBy("digest").agg(F.min("tag").alias("leader"))
    classes = store(lookup_join(audiences, representatives, ["digest"]).drop("digest"))
    deduped_tags = classes.where("tag = leader").select("tag", "size")
    users = store(lookup_join(usage, deduped_tags, ["tag"])).rows

    similarities = _compute_jaccard(
        users, find_audience_candidates(users, threshold, recall)
    )
    pairs = similarities.where(col("jaccard") >= threshold).union(
        deduped_tags.rows.selectExpr("tag", "tag", "1D")
    )
    for side, end in (("one", "src"), ("other", "dst")):
        pairs = lookup_join(
            pairs, classes.select(f"leader AS {side}", f"tag AS {end}"), [side]
        )
    return pairs.where("one <> other OR src < dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "jaccard"
    )


def find_audience_candidates(
    users: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return ``(one, other, both_sizes)`` for candidate tag pairs that share an LSH bucket.

    ``users`` has columns ``(tag, user_id, size)``.
    """
    miss_prob = 1 - threshold**_HASHES_PER_BAND
    n_bands = math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1
    buckets = store(_compute_lsh_buckets(users, n_bands))
    shared_buckets = buckets.rows.groupBy("bucket").count().where("count > 1")
    shared_buckets = checkpoint(
        shared_buckets, n_crowds=f"count_if(count > {CROWD_TAGS})"
    )
    matches = buckets.save_part(lookup_join(buckets.rows, shared_buckets, ["bucket"]))
    buckets.release()
    if shared_buckets.measures["n_crowds"]:
        split = _split_skewed_buckets(
            matches.rows.where(f"count > {CROWD_TAGS}"), users, threshold
        )
        matches = matches.save_part(
            matches.rows.where(f"count <= {CROWD_TAGS}").unionByName(split)
        )
    other_tags = matches.select("bucket", "tag AS other", "size AS other_size")
    return (
        lookup_join(matches.rows, other_tags, ["bucket"])
        .where("tag < other")
        .where(
            expr("least(size, other_size) / greatest(size, other_size)") >= threshold
        )
        .selectExpr("tag AS one", "other", "size + other_size AS both_sizes")
        .distinct()
    )


def _compute_lsh_buckets(users: DataFrame, n_bands: int) -> DataFrame:
    """Return ``(tag, size, band, bucket)``, shuffling users before exploding them by band."""
    n_cores = users.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(users.count() * n_bands / _TASK_HASHINGS), n_cores)
    minhashes = [
        F.min(xxhash64("user_id", "band", lit(i))) for i in range(_HASHES_PER_BAND)
    ]
    salt = expr(f"pmod(hash(user_id), ceil(size / {PIECE_USERS}))")
    small, large = (
        partitioned.withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("tag", "size", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        for partitioned in (
            users.where(f"size <= {PIECE_USERS}").repartition(n_tasks, "tag"),
            users.where(f"size > {PIECE_USERS}").repartition(n_tasks, "tag", salt),
        )
    )
    return small.union(large)


def _split_skewed_buckets(
    skewed: DataFrame, users: DataFrame, threshold: float
) -> DataFrame:
    """Split skewed buckets by each tag's least frequent users (prefix filtering).

    One highly active account can produce all the MinHash values of many small audiences. Splitting
    loses no similar pairs: under any consistent user ordering, sufficiently similar audiences must
    share a user within their prefixes.
    """
    members = store(
        lookup_join(users, skewed.select("tag").distinct(), ["tag"], "left_semi")
    ).rows
    with_counts = lookup_join(members, members.groupBy("user_id").count(), ["user_id"])
    rank = row_number().over(Window.partitionBy("tag").orderBy("count", "user_id"))
    prefix_users = (
        with_counts.where(f"size <= {PIECE_USERS}")
        .withColumn("rank", rank)
        .where(f"rank <= size - ceil({threshold}D * size - 1e-6) + 1")
        .select("tag", "user_id")
        .union(members.where(f"size > {PIECE_USERS}").select("tag", "user_id"))
    )
    sub_buckets = lookup_join(prefix_users, skewed, ["tag"])
    return sub_buckets.withColumn("bucket", xxhash64("bucket", "user_id")).drop(
        "user_id"
    )


def _compute_jaccard(users: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the exact Jaccard similarity of candidate pairs as ``(one, other, jaccard)``."""
    return (
        lookup_join(users.selectExpr("tag AS one", "user_id"), candidates, ["one"])
        .join(
            users.selectExpr("tag AS other", "user_id"),
            ["other", "user_id"],
            "left_semi",
        )
        .groupBy("one", "other", "both_sizes")
        .count()
        .selectExpr("one", "other", "count / (both_sizes - count) AS jaccard")
    )
