"""Document fingerprints from closed syncmers. Uses built-in functions only.

A k-mer is ``k`` consecutive bytes of a text in UTF-8. It is a closed syncmer if, of all its
substrings of ``s`` bytes, the first or the last has the smallest hash (Edgar, 2021). That depends
on the k-mer alone, so a passage has the same anchors wherever it occurs. About two in ``k - s + 1``
k-mers are anchors, and any ``k - s`` consecutive k-mers include one.

Every text is padded with ``k - 1`` blank bytes at both ends. So each of its bytes lies in an
anchor, and texts of any length, however short, can match by how they begin or end.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    arrays_overlap,
    concat,
    concat_ws,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tagweave.functions.binding import bind_once
from tagweave.llm.expressions import null_to_empty

# No UTF-8 text has this byte.
BLANK = b"\xff"


@dataclass(frozen=True)
class SyncmerSettings:
    """The lengths in bytes of a k-mer and of its inner substrings."""

    k: int = 36
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def rank(self, substring: Column) -> Column:
        """The hash of an inner substring. A blank one has the greatest, which anchors both ends."""
        greatest_for_blank = F.hash(lit(BLANK * self.s)).bitwiseXOR(2**31 - 1)
        return F.hash(substring).bitwiseXOR(greatest_for_blank)

    def anchors(self, text: Column | str) -> Column:
        """The ``position`` and 32-bit ``hash`` of a text's syncmers, in order. Null is empty.

        The position is that of the k-mer's last byte, counted from the text's first one as 0.
        """
        return self._anchors_in(
            self._padded(null_to_empty(text).cast("binary")), lit(0)
        )

    def spliced(
        self, head: Column, anchors: Column, tail: Column, others: Column
    ) -> Column:
        """The ``anchors`` of ``head`` followed by ``tail``, with only the seam and the end read.

        ``head`` begins a text that has ``anchors``, and ``tail`` begins one that has ``others``.
        """

        def of_parts(parts: Column) -> Column:
            seam, end = parts["seam"], parts["end"]

            def read_at(position: Column) -> Column:
                data = F.substring(parts["data"], position + 1, 2 * (self.k - 1))
                return self._anchors_in(data, position)

            def between(found: Column, first: Column | int, last: Column) -> Column:
                return F.filter(
                    found, lambda a: (a["position"] < last) & (a["position"] >= first)
                )

            inner = between(others, self.k - 1, end - seam)
            return concat(
                between(anchors, 0, seam),
                between(read_at(seam), seam, end),
                transform(
                    inner, lambda a: _anchor_struct(a["position"] + seam, a["hash"])
                ),
                read_at(end),
            )

        whole = concat(head, tail).cast("binary")
        sizes = octet_length(head).alias("seam"), F.length(whole).alias("end")
        return bind_once(struct(self._padded(whole).alias("data"), *sizes), of_parts)

    def _padded(self, data: Column) -> Column:
        padding = lit(BLANK * (self.k - 1))
        return concat(padding, data, padding)

    def _anchors_in(self, padded: Column, first: Column) -> Column:
        """The anchors among some bytes, whose first k-mer has the position ``first``."""

        def of_bytes(data: Column) -> Column:
            def anchor(start: Column) -> Column:
                digest = shiftrightunsigned(
                    xxhash64(F.substring(data, start + 1, self.k)), 32
                )
                return _anchor_struct(first + start, digest)

            places = sequence(lit(1), F.length(data) - (self.s - 1))
            ranks = transform(
                places, lambda place: self.rank(F.substring(data, place, self.s))
            )
            return transform(bind_once(ranks, self._starts), anchor)

        return bind_once(padded, of_bytes)

    def _starts(self, ranks: Column) -> Column:
        """Where syncmers start, given the hash of every inner substring.

        Each k-mer covers a whole block of ranks. Few have an edge as low as that block's least,
        and only those are searched in full.
        """
        reach = self.k - self.s
        shift = (reach // 2 + 1).bit_length() - 1
        block = 1 << shift

        def closed(lows: Column) -> Column:
            def is_closed(start: Column) -> Column:
                edge = least(ranks[start], ranks[start + reach])
                is_low = edge <= lows[shiftright(start + (block - 1), shift)]
                return is_low & (
                    edge == array_min(F.slice(ranks, start + 1, reach + 1))
                )

            return F.filter(sequence(lit(0), size(ranks) - (reach + 1)), is_closed)

        blocks = sequence(lit(1), size(ranks), lit(block))
        return bind_once(
            transform(blocks, lambda at: array_min(F.slice(ranks, at, block))), closed
        )


def format_fingerprint(anchors: Column | str) -> Column:
    """Anchors as text: ``position:hash`` in hexadecimal, separated by spaces."""
    parts = transform(
        anchors, lambda a: concat_ws(":", F.hex(a["position"]), F.hex(a["hash"]))
    )
    return array_join(parts, " ")


def fingerprint_documents(
    docs: DataFrame, syncmers: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """``(doc_id, anchors, fingerprint)``. Equal texts, null and empty too, get equal results."""
    anchored = docs.select("doc_id", syncmers.anchors("text").alias("anchors"))
    return anchored.withColumn("fingerprint", format_fingerprint("anchors"))


def matching_positions(anchors: Column, others: Column) -> Column:
    """``(position, other_position)`` of each anchor that the other text has too, in order.

    The occurrences of a repeated anchor are paired in turn. A shared passage shows as a run of
    matches with the same *shift*, the difference between the two positions.
    """

    def tagged(side: Column, number: int) -> Column:
        """Each anchor as one number that sorts by hash, side and position."""
        return transform(
            side, lambda a: shiftleft(a["hash"], 32) + (number << 31) + a.position
        )

    def match(both: Column) -> Column:
        def hash_at(index: Column) -> Column:
            return shiftright(get(both, index), 32)

        places = sequence(lit(0), size(both))
        bounds = F.filter(places, lambda i: ~hash_at(i).eqNullSafe(hash_at(i - 1)))
        return bind_once(
            bounds, lambda at: flatten(transform(at, _make_run_matcher(both, at)))
        )

    both = sort_array(concat(tagged(anchors, 0), tagged(others, 1)))
    related = arrays_overlap(anchors["hash"], others["hash"])
    return when(related, sort_array(bind_once(both, match))).otherwise(array())


def anchor_similarity(anchors: Column, others: Column) -> Column:
    """The share of two texts' anchors that match in place, from 0 to 1.

    A match is in place if its shift is 0, or that of a neighbouring match. So a moved passage
    counts, and a phrase that both texts happen to use does not.
    """

    def share(shifts: Column) -> Column:
        def in_place(shift: Column, i: Column) -> Column:
            return shift.isin(lit(0), get(shifts, i - 1), get(shifts, i + 1))

        total = size(anchors) + size(others)
        return bind_once(
            size(F.filter(shifts, in_place)), lambda common: common / (total - common)
        )

    matches = matching_positions(anchors, others)
    return bind_once(
        transform(matches, lambda m: m["other_position"] - m["position"]), share
    )


def _anchor_struct(position: Column, digest: Column) -> Column:
    return struct(position.alias("position"), digest.alias("hash"))


def _make_run_matcher(
    both: Column, bounds: Column
) -> Callable[[Column, Column], Column]:
    """Pair our entries with theirs in the run of equal hashes that begins at a bound."""

    def pairs(run: Column) -> Column:
        ours = F.filter(run, lambda entry: entry.bitwiseAND(1 << 31) == 0)
        theirs = F.filter(run, lambda entry: entry.bitwiseAND(1 << 31) != 0)
        return F.filter(zip_with(ours, theirs, _position_pair), isnotnull)

    def matches(first: Column, number: Column) -> Column:
        length = get(bounds, number + 1) - first
        return when(length > 1, pairs(F.slice(both, first + 1, length))).otherwise(
            array()
        )

    return matches


def _position_pair(ours: Column, theirs: Column) -> Column:
    position, other = (
        entry.bitwiseAND(2**31 - 1).cast("int") for entry in (ours, theirs)
    )
    pair = struct(position.alias("position"), other.alias("other_position"))
    return when(ours.isNotNull() & theirs.isNotNull(), pair)
