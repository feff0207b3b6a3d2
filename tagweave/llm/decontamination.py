"""Detect benchmark contamination with a prefix-filtered join, using only built-in functions.

Each run of ``window`` words in a benchmark item is a set of shingles at known offsets. A passage
containing enough of them must contain one of the window's rarest shingles (its prefix), so only
the prefix is joined to the corpus. Rarity is measured across all documents. Each match fixes a
candidate position for the window; if it fits in the document, the passage is verified word by word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tagweave.llm.expressions import (
    covered_length,
    lower_ascii,
    merge_spans,
    null_to_empty,
    collect_span_bounds,
    word_count,
)
from tagweave.llm.rows import ROW_KEY, select_with_row_key, exclude_by_row_key
from tagweave.operators.joins import bloom_filter_rows, lookup_join
from tagweave.sources.scratch import Saved, checkpoint, store

# A word consists of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a passage to a benchmark item.

    Each item is split into sliding windows of ``window`` words; a shorter item is a single window.
    A passage of the same length matches if at least a ``containment`` fraction of the window's
    ``shingle``-word shingles appear in it at the same offsets. A value of 1 requires an exact
    match. Comparison is case-insensitive for ASCII letters only.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if min(self.window, self.shingle) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "sizes must be positive, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Report each document's overlap with a ``benchmark`` of ``(item_id, text)`` rows.

    Returns ``(doc_id, n_words, n_hit, spans, item_ids)``. ``spans`` are the merged ranges of
    matched words (0-based, ``end`` exclusive), and ``n_hit`` is their total length. ``item_ids``
    are the distinct matched items, sorted. A text without words matches nothing. An item with a
    null id contributes to spans but is not listed, and rows that share an id count as one item.
    """
    windows = _build_benchmark_windows(benchmark, settings)
    occurrences = store(_find_occurrences(docs, windows, settings)).rows
    span_bounds = occurrences.groupBy(*ROW_KEY).agg(
        *collect_span_bounds("start", expr("start + length"))
    )
    spans = span_bounds.select(*ROW_KEY, merge_spans().alias("spans"))
    matched_windows = occurrences.select(*ROW_KEY, "window").distinct()
    items = lookup_join(matched_windows, windows, ["window"]).groupBy(*ROW_KEY)
    items = items.agg(sort_array(collect_set("item_id")).alias("item_ids"))

    word_counts = select_with_row_key(
        docs, "doc_id", word_count("text", WORD_PATTERN).alias("n_words")
    )
    matches = store(spans.join(items, list(ROW_KEY)))
    report = lookup_join(
        word_counts, matches, ROW_KEY, "left", keyed_like=select_with_row_key(docs)
    ).withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    n_hit = covered_length("spans").alias("n_hit")
    return report.select("doc_id", "n_words", n_hit, "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, preserving all columns."""
    occurrences = _find_occurrences(
        docs, _build_benchmark_windows(benchmark, settings), settings
    )
    return exclude_by_row_key(docs, store(occurrences.select(*ROW_KEY).distinct()))


def _build_benchmark_windows(benchmark: DataFrame, settings: OverlapSettings) -> Saved:
    """Build ``(item_id, window)`` rows and record the shingle ``widths`` they require."""
    items = benchmark.select("item_id", _extract_words().alias("words")).where(
        "size(words) > 0"
    )
    starts = items.withColumn("start", explode(_starts(col("words"), settings.window)))
    window = F.slice("words", col("start") + 1, settings.window).alias("window")
    return store(
        starts.select("item_id", window).distinct(),
        widths=f"collect_set(least(size(window), {settings.shingle}))",
    )


def _find_occurrences(
    docs: DataFrame, windows: Saved, settings: OverlapSettings
) -> DataFrame:
    """Return ``(ROW_KEY, start, length, window)`` for every verified window match."""
    window = col("window")
    passage = col("passage")
    candidates = _find_candidates(docs, windows, settings)
    candidate_spans = candidates.rows.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "length")).alias("places")
    )
    candidate_docs = lookup_join(
        select_with_row_key(docs, "text"), store(candidate_spans), ROW_KEY
    )
    passages = (
        candidate_docs.select(*ROW_KEY, _extract_words().alias("words"), "places")
        .select(*ROW_KEY, "words", inline_outer("places"))
        .withColumn("passage", F.slice("words", col("start") + 1, col("length")))
        .drop("words")
        .distinct()
    )
    matching_offsets = F.filter(
        _starts(window, settings.shingle),
        lambda offset: F.slice(window, offset + 1, settings.shingle)
        == F.slice(passage, offset + 1, settings.shingle),
    )
    pairs = candidates.rows.join(passages, [*ROW_KEY, "start", "length"])
    return pairs.where(size(matching_offsets) >= _min_matching_shingles(settings)).drop(
        "passage"
    )


def _find_candidates(
    docs: DataFrame, windows: Saved, settings: OverlapSettings
) -> Saved:
    """Return ``(ROW_KEY, start, length, window)`` for prefix matches whose window is in bounds."""
    window = col("window")
    start = col("start")
    length = col("length")
    offsets = explode(_starts(window, settings.shingle)).alias("offset")
    shingles = windows.rows.select(window).distinct().select(window, offsets)
    shingles = shingles.withColumn(
        "token", _hash_shingle(window, col("offset"), settings.shingle)
    )
    postings = _build_postings(
        docs, shingles, windows.measures["widths"] or [settings.shingle]
    )

    token_counts = postings.rows.groupBy("token").agg(count("*").alias("count"))
    by_frequency = Window.partitionBy(window).orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    max_mismatches = size(_starts(window, settings.shingle)) - _min_matching_shingles(
        settings
    )
    prefixes = (
        lookup_join(shingles, token_counts, ["token"], "left")
        .withColumn("rank", row_number().over(by_frequency))
        .where((col("rank") <= max_mismatches + 1) & col("count").isNotNull())
        .select("token", "offset", window, size(window).alias("length"))
    )
    candidates = store(
        lookup_join(postings.rows, prefixes, ["token"])
        .where(length <= col("n_words"))
        .withColumn("start", col("position") - col("offset"))
        .where(start.between(0, col("n_words") - length))
        .select(*ROW_KEY, start, length, window)
        .distinct()
    )
    postings.release()
    return candidates


def _build_postings(docs: DataFrame, shingles: DataFrame, widths: list[int]) -> Saved:
    """Build ``(token, ROW_KEY, n_words, position)`` for document shingles found in any window."""
    words = col("words")
    position = col("position")
    # Use explode_outer so Spark does not add a filter that would tokenize every text twice.
    positions = select_with_row_key(docs, _extract_words().alias("words")).select(
        "*", explode_outer(_starts(words, 1)).alias("position")
    )
    tokens = explode(
        array(*(_hash_shingle(words, position, width) for width in sorted(widths)))
    )
    postings = positions.select(
        *ROW_KEY, size(words).alias("n_words"), position, tokens.alias("token")
    )
    benchmark_tokens = checkpoint(shingles.select("token").distinct())
    if not benchmark_tokens.is_small:
        postings = bloom_filter_rows(postings, benchmark_tokens, ["token"])
    return store(lookup_join(postings, benchmark_tokens, ["token"], "left_semi"))


def _extract_words() -> Column:
    return regexp_extract_all(lower_ascii(null_to_empty("text")), lit(WORD_PATTERN), 0)


def _starts(words: Column, width: int) -> Column:
    """Return the 0-based start of each run of ``width`` words. Shorter input counts as one run."""
    return sequence(lit(0), greatest(size(words) - width, lit(0)))


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    return xxhash64(*(get(words, start + i) for i in range(width)))


def _min_matching_shingles(settings: OverlapSettings) -> Column:
    """Return the minimum number of the ``window`` column's shingles required for a match."""
    containment = lit(str(settings.containment)).cast("decimal(10, 9)")
    return greatest(
        ceil(size(_starts(col("window"), settings.shingle)) * containment), lit(1)
    )
