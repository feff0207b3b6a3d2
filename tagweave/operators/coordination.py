"""Detect accounts that repeatedly post the same tag sets at nearly the same time.

Two accounts *match* on a tag set if they post it at most one window apart, and are *linked* if they
match on two different sets. A self-join on a viral tag set would be quadratic, so four steps reduce
the candidate pairs first, without losing any links:

1. Bucket time into slots of one window. An account's posts of one tag set in one slot form a
   *span*, and per-slot aggregates determine whether a span has any match.
2. Merge accounts with identical normalized spans, such as those of a bot farm.
3. Exclude each account's most popular tag set from candidate generation. A linked pair still
   matches on another set, and only those candidate pairs are checked against the excluded set.
4. Also exclude all *hot* tag sets. Links on two hot sets are deferred to the next *level*, which
   processes only the hot sets. Accounts that are identical on those sets are merged there.

Accounts that post hot tag sets are therefore paired only if they differ in which ones, or when.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from tagweave.functions.times import HOUR, to_microseconds
from tagweave.operators.graph import ENDS, Graph, to_neighbours
from tagweave.operators.joins import lookup_join
from tagweave.operators.network.components import connected_components
from tagweave.operators.posts import with_tag_sets
from tagweave.operators.relational import set_digest, union_all
from tagweave.sources.scratch import Bounded, Saved, checkpoint, store

# A tag set is hot if it has more than this many spans in any slot. The threshold grows per level.
CROWD_SPANS = 200
_CROWD_GROWTH = 8

_CELL = ["tag_set", "slot"]
_SPAN = [*_CELL, "first", "last"]
# Times are offsets within a slot, so a post in the next slot matches if its offset is no greater.
_SPANS_MATCH = "shift = 0 OR if(shift > 0, dst_first <= last, first <= dst_last)"


@dataclass(frozen=True)
class _MergeLevel:
    """The output of ``_group_identical_accounts`` and the links between the merged accounts."""

    accounts: Saved
    links: Saved


def find_coordinated_accounts(
    posts: DataFrame, window: timedelta = HOUR, min_tags: int = 3
) -> DataFrame:
    """Return ``(user_id, n_sets, n_partners, group_id, n_accounts)`` for each account with a match.

    ``n_sets`` counts its matched tag sets and ``n_partners`` its linked accounts. ``group_id`` and
    ``n_accounts`` are the minimum id and size of its connected component. Rows with a null
    ``user_id`` or ``created_at``, or with fewer than ``min_tags`` distinct tags, are ignored.
    """
    if window <= timedelta(0):
        raise ValueError(f"window must be positive, not {window}")
    levels = list(_levels(find_matched_spans(posts, window, min_tags)))
    accounts = levels[0].accounts
    edge_dfs = [level.links.rows for level in levels]
    for level in levels[1:]:
        edge_dfs.append(
            level.accounts.rows.where("id <> user_id")
            .select("id", "user_id")
            .toDF(*ENDS)
        )
    graph = Graph(_get_eligible_representatives(accounts).rows, union_all(edge_dfs))
    components = accounts.bounding(
        connected_components(graph).select("id", "component")
    )
    grouped = checkpoint(
        lookup_join(
            _with_partner_counts(levels), components, ["id"], "left"
        ).selectExpr(
            "user_id",
            "n_sets",
            "n_partners",
            "coalesce(component, user_id) AS group_id",
        )
    )
    group_sizes = grouped.rows.groupBy("group_id").agg(count("*").alias("n_accounts"))
    return lookup_join(
        grouped.rows, grouped.bounding(group_sizes), ["group_id"]
    ).select(*grouped.rows.columns, "n_accounts")


def find_matched_spans(posts: DataFrame, window: timedelta, min_tags: int) -> Saved:
    """Return ``(user_id, tag_set, slot, first, last)`` for spans that match another account's.

    A span boundary that matches all or none of the adjacent slot is normalized to an equivalent
    constant. This makes the spans of one burst identical, regardless of exact post times.
    """
    width = to_microseconds(window)
    spans = store(_build_activity_spans(posts, width, min_tags))
    slot_stats_df = spans.rows.groupBy(*_CELL).agg(
        expr("count(1) AS n"),
        expr("struct(min(first) AS low, max(first) AS high) AS firsts"),
        expr("struct(min(last) AS low, max(last) AS high) AS lasts"),
        expr("min(user_id) AS dst"),
    )
    slot_stats = spans.save_part(slot_stats_df)
    adjacent_stats = (
        _replicate_to_adjacent_slots(slot_stats.rows)
        .groupBy(*_CELL)
        .agg(
            expr("max(if(shift = 0, n, NULL)) AS n"),
            expr("max(if(shift > 0, lasts, NULL)) AS before"),
            expr("max(if(shift < 0, firsts, NULL)) AS after"),
        )
    )
    # Only slots with a single span need to be checked for a match in the adjacent slots.
    singleton_slots = slot_stats.where("n = 1").select(
        *_CELL, "dst", "firsts.low AS dst_first", "lasts.low AS dst_last"
    )
    adjacent_pairs = lookup_join(
        _replicate_to_adjacent_slots(spans.rows).where("shift <> 0"),
        singleton_slots,
        _CELL,
    )
    matched_singletons = (
        adjacent_pairs.where("user_id <> dst").where(_SPANS_MATCH).select(*_CELL)
    )
    matched_slots = matched_singletons.distinct().union(
        slot_stats.rows.where("n > 1").select(*_CELL)
    )
    matched_spans = lookup_join(
        spans.rows, adjacent_stats.join(matched_slots, _CELL, "left_semi"), _CELL
    )
    normalized_spans = spans.save_part(
        matched_spans.selectExpr(
            "user_id",
            *_CELL,
            f"""CASE WHEN first > before.high THEN {width + 1}
                WHEN first > before.low THEN first ELSE 0 END AS first""",
            f"""CASE WHEN last < after.low THEN -1
                WHEN last < after.high THEN last ELSE {width} END AS last""",
        )
    )
    spans.release()
    slot_stats.release()
    return normalized_spans


def _build_activity_spans(posts: DataFrame, width: int, min_tags: int) -> DataFrame:
    """Aggregate posts into spans, keying tag sets by SHA-256 so each is shuffled as 32 bytes."""
    has_min_tags = size("tags") >= min_tags
    tag_sets = with_tag_sets(
        posts.dropna(subset=["user_id", "created_at"]).where(has_min_tags)
    )
    offset = f"pmod(unix_micros(created_at), {width})"
    slotted_posts = tag_sets.where(has_min_tags).selectExpr(
        "user_id",
        "unhex(sha2(to_json(tags), 256)) AS tag_set",
        f"(unix_micros(created_at) - {offset}) DIV {width} AS slot",
        f"{offset} AS offset",
    )
    return slotted_posts.groupBy("user_id", *_CELL).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )


def _replicate_to_adjacent_slots(rows: DataFrame) -> DataFrame:
    """Replicate each row to its own and both adjacent slots, with the slot delta as ``shift``."""
    shifted = rows.withColumn("shift", expr("explode(array(-1, 0, 1))"))
    return shifted.withColumn("slot", expr("slot + shift"))


def _levels(spans: Saved) -> Iterator[_MergeLevel]:
    """Merge and link accounts until none is deferred. Each link is found at exactly one level.

    ``weight`` is the number of original accounts that an account represents. Releases ``spans``.
    """
    weighted_spans = spans.rows.selectExpr("*", "1L AS weight")
    hot_threshold = CROWD_SPANS
    while True:
        accounts = _group_identical_accounts(weighted_spans)
        representative_spans = lookup_join(
            weighted_spans.selectExpr("user_id AS id", *_SPAN),
            _get_eligible_representatives(accounts),
            ["id"],
        )
        merged = spans.save_part(representative_spans)
        spans.release()
        spans = _with_pruning_flags(merged, hot_threshold)
        merged.release()
        yield _MergeLevel(accounts, _links(spans))
        if not spans.measures["n_put_off"]:
            spans.release()
            return
        deferred_spans = spans.rows.where("put_off AND left_out")
        weighted_spans = deferred_spans.selectExpr(
            "id AS user_id", *_SPAN, "n_twins AS weight"
        )
        hot_threshold *= _CROWD_GROWTH


def _group_identical_accounts(spans: DataFrame) -> Saved:
    """Group accounts with identical spans, returning ``(user_id, weight, n_sets, id, n_twins)``.

    ``id`` is the group's minimum user id and ``n_twins`` is its total weight.
    """
    accounts = checkpoint(
        spans.groupBy("user_id", "weight").agg(
            expr("count(DISTINCT tag_set) AS n_sets"),
            set_digest(*_SPAN).alias("digest"),
        )
    )
    account_groups = accounts.rows.groupBy("digest").agg(
        F.min("user_id").alias("id"), F.sum("weight").alias("n_twins")
    )
    merged = lookup_join(accounts.rows, accounts.bounding(account_groups), ["digest"])
    return checkpoint(merged.drop("digest"))


def _get_eligible_representatives(accounts: Saved) -> Bounded:
    """Return ``(id, n_twins)`` for group representatives with enough tag sets to form a link."""
    return accounts.where("user_id = id AND n_sets > 1").select("id", "n_twins")


def _with_pruning_flags(spans: Saved, hot_threshold: int) -> Saved:
    """Flag spans excluded from candidate generation (``left_out``) and deferred ids (``put_off``).

    For any two ids, the one with the lower ``cut`` excludes every shared tag set that the other
    excludes. If both have hot tag sets, the one with fewer hot spans has the lower ``cut``.
    """
    peak_counts = (
        spans.rows.groupBy(*_CELL)
        .count()
        .groupBy("tag_set")
        .agg(F.max("count").alias("peak"))
    )
    spans_with_peaks = lookup_join(
        spans.rows, spans.bounding(peak_counts), ["tag_set"]
    ).selectExpr("*", f"if(peak > {hot_threshold}, tag_set, NULL) AS crowded")
    cutoff_expr = f"if(count(crowded) > 0, {hot_threshold} + count(crowded), max(peak))"
    cutoffs = spans_with_peaks.groupBy("id").agg(
        expr(
            f"struct({cutoff_expr} AS height, max(struct(peak, tag_set)).tag_set AS top, id) AS cut"
        ),
        expr("NOT (min(crowded) <=> max(crowded)) AS put_off"),
    )
    flagged_spans = lookup_join(
        spans_with_peaks, spans.bounding(cutoffs), ["id"]
    ).selectExpr(
        *spans.rows.columns,
        "cut",
        "put_off",
        "crowded IS NOT NULL OR tag_set = cut.top AS left_out",
    )
    return store(flagged_spans, n_put_off="count_if(put_off)")


def _links(spans: Saved) -> Saved:
    """Return ``(src, dst)`` for id pairs that match on two tag sets, but not on two hot ones."""
    src_spans = spans.select("id AS src", *_SPAN, "cut", "put_off", "left_out")
    dst_columns = ["id AS dst", *_CELL, "first AS dst_first", "last AS dst_last"]
    span_pairs = lookup_join(
        _replicate_to_adjacent_slots(src_spans.rows.where("NOT left_out")),
        spans.where("NOT left_out").select(*dst_columns, "cut AS dst_cut"),
        _CELL,
    )
    candidates = store(
        span_pairs.where("cut < dst_cut")
        .where(_SPANS_MATCH)
        .groupBy(*ENDS, "put_off")
        .agg(expr("min(tag_set) <> max(tag_set) AS is_linked"))
    )
    unverified_pairs = candidates.rows.where("put_off OR NOT is_linked").select(*ENDS)
    probes = lookup_join(
        unverified_pairs, src_spans.where("left_out").select("src", *_SPAN), ["src"]
    )
    probe_results = lookup_join(
        _replicate_to_adjacent_slots(probes),
        spans.select(*dst_columns),
        ["dst", *_CELL],
    )
    confirmed = probe_results.where(_SPANS_MATCH).selectExpr(
        *ENDS, "true AS is_linked", "tag_set"
    )
    links = checkpoint(
        candidates.rows.unionByName(confirmed, allowMissingColumns=True)
        .groupBy(*ENDS)
        .agg(expr("bool_or(is_linked) AND min(tag_set) <=> max(tag_set) AS is_due"))
        .where("is_due")
        .select(*ENDS)
    )
    candidates.release()
    return links


def _with_partner_counts(levels: Sequence[_MergeLevel]) -> DataFrame:
    """Return the first level's accounts with ``n_partners`` summed over all levels."""
    level, *remaining_levels = levels
    partner_weights = to_neighbours(
        level.links.rows, _get_eligible_representatives(level.accounts)
    ).select("id", "n_twins")
    if remaining_levels:
        partner_weights = partner_weights.union(
            _with_partner_counts(remaining_levels).select("user_id", "n_partners")
        )
    partner_counts = level.accounts.bounding(
        partner_weights.groupBy("id").agg(F.sum("n_twins").alias("n_others"))
    )
    return lookup_join(level.accounts.rows, partner_counts, ["id"], "left").withColumn(
        "n_partners",
        expr("if(n_sets > 1, n_twins - weight + coalesce(n_others, 0), 0)"),
    )
