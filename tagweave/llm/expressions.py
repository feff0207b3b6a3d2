"""Column expressions for words and spans."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    zip_with,
)

from tagweave.functions.binding import bind_once

# Matches a word delimited by ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Count the matches of ``pattern`` in the text, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def evenly_spaced_excerpts(text: Column | str, width: int, max_excerpts: int) -> Column:
    """Extract up to ``max_excerpts`` excerpts of ``width`` bytes, evenly spaced across the text."""

    def extract_excerpts(data: Column) -> Column:
        max_offset = greatest(length(data) - width, lit(0))
        num_steps = least(ceil(max_offset / width), lit(max_excerpts - 1))
        stride = max_offset / greatest(num_steps, lit(1))
        return transform(
            sequence(lit(0), num_steps),
            lambda i: substring(data, (i * stride).cast("int") + 1, width),
        )

    return bind_once(null_to_empty(text).cast("binary"), extract_excerpts)


def collect_span_bounds(start: Column | str, end: Column | str) -> list[Column]:
    """Aggregate a group's spans into independently sorted ``starts`` and ``ends`` arrays."""
    bounds = {"starts": start, "ends": end}
    return [
        sort_array(collect_list(bound)).alias(name) for name, bound in bounds.items()
    ]


def merge_spans() -> Column:
    """Merge overlapping or adjacent half-open spans into a sorted array of ``(start, end)``.

    Expects the columns produced by ``collect_span_bounds``. A new merged span begins wherever a
    start is greater than the previous end.
    """
    starts, ends = col("starts"), col("ends")
    run_starts = F.filter(
        starts, lambda x, i: coalesce(x > get(ends, i - 1), lit(True))
    )
    run_ends = F.filter(ends, lambda x, i: coalesce(x < get(starts, i + 1), lit(True)))
    return zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
