"""Tag association model and exact top-k tag suggestions.

The model is a single ``(via, tag, strength)`` table. The rows for each ``via`` form a ranked list
of associated tags. The ``ANY_TAG`` list ranks all tags by popularity; its strengths are negative,
so it only acts as a fallback when the other lists yield too few candidates.
"""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, pmod, split

from tagweave.operators.cooccurrence import generate_tag_pairs
from tagweave.operators.graph import ENDS, symmetrize_edges, with_endpoint_values
from tagweave.operators.joins import lookup_join
from tagweave.operators.posts import tagged_posts, with_tag_sets
from tagweave.operators.relational import MAP_SIDE_TOP_LIMIT, top_per_group, union_all
from tagweave.sources.scratch import Saved, checkpoint, store

# Real tags are lowercase, so this sentinel cannot collide with one.
ANY_TAG = "ANY"

# Smoothing pseudocount added to the source tag's usage count, which discounts rare tags.
_PRIOR_USES = 5
# Exponent on a suggested tag's usage count, which boosts popular tags.
_POPULARITY_POWER = 0.25
# Initial list scan depth as a multiple of the suggestion limit, and its growth factor per pass.
_FIRST_DEPTH = 3
_DEEPENING = 16
# Approximate maximum number of (subject, tag) candidates a task aggregates in the first pass.
TASK_OFFERS = 2_000_000
# Number of subject hash buckets per task. Whole buckets are assigned to tasks to balance the load.
_TASK_BUCKETS = 16


def learn_associations(posts: DataFrame) -> DataFrame:
    """Train the association model on posts deduplicated by user and tag set."""
    user_tag_sets = store(
        with_tag_sets(tagged_posts(posts).select("user_id", "tags")).distinct()
    ).rows
    tag_counts = checkpoint(
        user_tag_sets.selectExpr("explode(tags) AS id")
        .groupBy("id")
        .agg(count("*").alias("uses"))
    )
    pair_counts = store(
        generate_tag_pairs(user_tag_sets, ["user_id"]).groupBy(*ENDS).count()
    ).rows
    associations = with_endpoint_values(
        symmetrize_edges(pair_counts), tag_counts, "uses"
    ).selectExpr(
        "src AS via",
        "dst AS tag",
        f"count / (src_uses + {_PRIOR_USES}) * pow(dst_uses, {_POPULARITY_POWER}) AS strength",
    )
    return associations.union(
        tag_counts.rows.selectExpr(f"'{ANY_TAG}'", "id", "-1 / uses")
    )


def suggest_tags(model: DataFrame, known: DataFrame, limit: int) -> DataFrame:
    """Return each subject's top ``limit`` new tags as ``(subject, position, tag, score)``.

    ``known`` has one ``(subject, tag, affinity)`` row per tag a subject already has; a null
    affinity only excludes the tag. A candidate's score is the maximum of ``affinity * strength``
    over the subject's known tags.

    A hub tag's list is too large to join to all its users, but the highest scores come from the top
    of each list, so only a prefix is scanned. A subject is resolved once no unread row could enter
    its top k. Unresolved subjects are retried at greater depth until none remain, so the result is
    exact. A subject's current k-th score is its ``floor``; later passes drop candidates below it.
    """
    pending = store(known.select("subject", "tag", "affinity"))
    resolved = []
    depth = _FIRST_DEPTH * limit
    while True:
        top_k = checkpoint(
            _top_candidates(model, pending, depth, limit), n_unread="count_if(unread)"
        )
        if not top_k.measures["n_unread"]:
            resolved.append(top_k.rows)
            return union_all(resolved).select("subject", "position", "tag", "score")
        unresolved = checkpoint(
            top_k.rows.where("unread").select("subject", "floor").distinct()
        )
        resolved.append(top_k.rows.join(unresolved.lookup, "subject", "left_anti"))
        pending = store(
            lookup_join(pending.rows.drop("floor"), unresolved, ["subject"])
        )
        depth *= _DEEPENING


def _top_candidates(
    model: DataFrame, known: Saved, depth: int, limit: int
) -> DataFrame:
    """Return each subject's top k from truncated lists. ``unread`` rows bound the omitted scores."""
    lookup_keys = _build_lookup_keys(known.rows).where("affinity IS NOT NULL")
    distinct_keys = known.bounding(lookup_keys.select("via").distinct())
    prefixes = checkpoint(
        _truncate_lists(lookup_join(model, distinct_keys, ["via"], "left_semi"), depth)
    )
    if "floor" in known.rows.columns:
        candidates = _score_candidates(known.rows, prefixes).where(
            "coalesce(score >= floor, true)"
        )
        return _best(candidates, ["subject"], limit)
    if depth + 1 >= MAP_SIDE_TOP_LIMIT:
        return _best(_score_candidates(known.rows, prefixes), ["subject"], limit)

    parallelism = model.sparkSession.sparkContext.defaultParallelism
    subject_sizes = known.rows.groupBy("subject").count()
    # Each subject also reads the ANY_TAG list, and each list adds an exclusion row for its own tag.
    n_tasks = max(
        ceil((known.count + subject_sizes.count()) * (depth + 2) / TASK_OFFERS),
        parallelism,
    )
    skewed = checkpoint(
        subject_sizes.where(f"count > {TASK_OFFERS // 2 // (depth + 1)}").select(
            "subject"
        )
    )
    non_skewed = (
        lookup_join(known.rows, skewed, ["subject"], "left_anti")
        if skewed.count
        else known.rows
    )
    top_k = _best(
        _score_candidates_by_block(non_skewed, prefixes, n_tasks),
        ["block", "subject"],
        limit,
    )
    if not skewed.count:
        return top_k
    # A skewed subject would fill a block on its own, so partition its candidates by tag as well.
    candidates = _score_candidates(
        lookup_join(known.rows, skewed, ["subject"], "left_semi"), prefixes
    )
    return top_k.union(
        _best(candidates.repartition(n_tasks, "subject", "tag"), ["subject"], limit)
    )


def _build_lookup_keys(known: DataFrame) -> DataFrame:
    """Rename ``tag`` to the join key ``via`` and add an ``ANY_TAG`` row for each subject."""
    subjects = known.drop("tag", "affinity").distinct()
    tag_keys = known.selectExpr(
        *subjects.columns, "tag AS via", "double(affinity) AS affinity"
    )
    return tag_keys.union(subjects.selectExpr("*", f"'{ANY_TAG}'", "1D"))


def _score_candidates(known: DataFrame, prefixes: Saved) -> DataFrame:
    """Score each subject's list prefixes as ``(subject, tag, unread, score)``, plus any ``floor``.

    Known tags get a null score, so one aggregation can both deduplicate and exclude candidates.
    """
    subject_cols = known.drop("tag", "affinity").columns
    candidates = lookup_join(
        _build_lookup_keys(known).where("affinity IS NOT NULL"), prefixes, ["via"]
    )
    return candidates.selectExpr(
        *subject_cols, "tag", "unread", "affinity * strength AS score"
    ).union(known.selectExpr(*subject_cols, "tag", "false", "double(NULL)"))


def _score_candidates_by_block(
    known: DataFrame, prefixes: Saved, n_blocks: int
) -> DataFrame:
    """Like ``_score_candidates``, but partition by ``block`` first to avoid shuffling candidates.

    Each list prefix is shuffled once to every block containing a subject that needs it.
    """
    subjects_by_list = (
        _build_lookup_keys(known)
        .groupBy("via", _balanced_block_expr(known, n_blocks).alias("block"))
        .agg(expr("collect_list(struct(subject, affinity)) AS readers"))
    )
    prefix_agg = expr(
        "collect_list(struct(tag, unread, double(strength) AS strength)) AS head"
    )
    exclusion_sql = (
        "array(struct(via AS tag, false AS unread, double(NULL) AS strength))"
    )
    return (
        subjects_by_list.join(
            prefixes.rows.groupBy("via").agg(prefix_agg), "via", "left"
        )
        .repartitionById(n_blocks, "block")
        .selectExpr(
            "block",
            "readers",
            f"inline(concat(coalesce(head, array()), {exclusion_sql}))",
        )
        .selectExpr("block", "tag", "unread", "strength", "inline(readers)")
        .where("affinity IS NOT NULL OR strength IS NULL")
        .selectExpr("block", "subject", "tag", "unread", "affinity * strength AS score")
    )


def _balanced_block_expr(known: DataFrame, n_blocks: int) -> Column:
    """Build an expression that assigns subjects to blocks, balancing list lookups per block."""
    n_buckets = n_blocks * _TASK_BUCKETS
    bucket = pmod(F.hash("subject"), lit(n_buckets))
    counts = dict(_build_lookup_keys(known).groupBy(bucket).count().collect())
    *offsets, total = accumulate(
        (counts.get(i, 0) for i in range(n_buckets)), initial=0
    )
    block_ids = " ".join(str(offset * n_blocks // (total + 1)) for offset in offsets)
    return split(lit(block_ids), " ").cast("array<int>")[bucket]


def _best(candidates: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Return each subject's top candidates as ``(subject, position, tag, unread, score, floor)``."""
    eligible = (
        candidates.groupBy(*keys, "tag", "unread")
        .agg(F.max("score").alias("score"), expr("bool_or(score IS NULL) AS vetoed"))
        .where("NOT vetoed")
    )
    order = [desc("score"), "tag", "unread"]
    top_by_status = top_per_group(
        eligible.drop("vetoed"), [*keys, "unread"], order, limit
    )
    kth_score = expr(f"max(if(position = {limit} AND NOT unread, score, NULL))")
    with_floor = top_by_status.withColumn(
        "floor", kth_score.over(Window.partitionBy(*keys))
    )
    top_k = top_per_group(with_floor.drop("position"), keys, order, limit)
    return top_k.select("subject", "position", "tag", "unread", "score", "floor")


def _truncate_lists(lists: DataFrame, depth: int) -> DataFrame:
    """Keep at least the top ``depth`` rows of each list, plus the next row flagged as ``unread``.

    Ranking a long prefix would pull it into a single task, so for large depths the cutoff comes
    from a histogram of the list's strengths instead.
    """
    order = [desc("strength"), "tag"]
    if depth + 1 < MAP_SIDE_TOP_LIMIT:
        ranked = top_per_group(lists, ["via"], order, depth + 1)
        return ranked.selectExpr(*lists.columns, f"position > {depth} AS unread")
    band_sql = "sign(strength) * pow(2, floor(log2(abs(strength) + 1e-300)))"
    binned = lists.withColumn("band", expr(band_sql))
    band_window = Window.partitionBy("via").orderBy(desc("band"))
    n_stronger = F.sum("count").over(band_window) - col("count")
    histogram = (
        binned.groupBy("via", "band").count().withColumn("unread", n_stronger >= depth)
    )
    flagged = lookup_join(binned, histogram, ["via", "band"]).select(
        *lists.columns, "unread"
    )
    first_unread = top_per_group(flagged.where("unread"), ["via"], order, 1)
    return flagged.where("NOT unread").union(first_unread.drop("position"))
