"""Column expressions for tag lists.

A *tag list* holds the raw values, preserving order, case and duplicates. A *tag* is one lowercased
element. No other normalisation is applied, so whitespace and accent encoding are significant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    get,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagweave.functions.binding import bind_once


def clean_tag_list(raw_tags: Column) -> Column:
    """Remove null elements from a tag list, treating a null array as empty."""
    return coalesce(array_compact(raw_tags), array().cast("array<string>"))


def sorted_distinct_tags(tags: Column) -> Column:
    """Return the distinct lowercased tags, sorted by code point."""
    return sort_array(array_distinct(transform(tags, lower)))


def tag_counts(tags: Column) -> Column:
    """Count the occurrences of each tag in a non-empty tag list.

    Returns ``(tag, times)`` structs in the same order as ``sorted_distinct_tags``.
    """

    def count_sorted_tags(sorted_tags: Column) -> Column:
        unit_counts = arrays_zip(sorted_tags, array_repeat(lit(1), size(sorted_tags)))
        return when(
            size(array_distinct(sorted_tags)) == size(sorted_tags),
            unit_counts.cast("array<struct<tag: string, times: bigint>>"),
        ).otherwise(run_length_encode(sorted_tags))

    def run_length_encode(values: Column) -> Column:
        positions = sequence(lit(1), size(values))
        run_ends = F.filter(
            positions, lambda i: ~get(values, i).eqNullSafe(values[i - 1])
        )
        return bind_once(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, idx: struct(
                    values[end - 1].alias("tag"),
                    (end - coalesce(get(ends, idx - 1), lit(0)))
                    .cast("long")
                    .alias("times"),
                ),
            ),
        )

    return bind_once(sort_array(transform(tags, lower)), count_sorted_tags)
