"""Front coding, longest common prefix (LCP) merging and repeat detection for sorted suffix runs.

Implements the per-task part of a distributed string merge sort (Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting", 2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import Any

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, Any]

_EXHAUSTED: Entry = (-1, b"", None)


def common_prefix_length(left: bytes, right: bytes, known_lcp: int = 0) -> int:
    """Return the LCP length, assuming that the first ``known_lcp`` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known_lcp:end]) ^ int.from_bytes(
        right[known_lcp:end]
    )
    return end - (difference.bit_length() + 7) // 8


def front_encode(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each sorted string as its LCP length with the previous one and its remaining bytes."""
    lcps = [
        common_prefix_length(previous, string)
        for previous, string in pairwise([b"", *strings])
    ]
    return lcps, [string[lcp:] for lcp, string in zip(lcps, strings)]


def front_decode(
    lcps: Iterable[int], tails: Iterable[bytes], payloads: Iterable
) -> Iterator[Entry]:
    """Decode a front-coded run into entries."""
    string = b""
    for lcp, tail, payload in zip(lcps, tails, payloads):
        string = string[:lcp] + tail
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using an LCP-aware loser tree.

    Each node stores the losing run and the LCP length of its head with the winner's. All LCPs on
    the last winner's path are therefore relative to the same string. The head with the longer LCP
    sorts first, so bytes are only compared on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers: list[tuple[int, int] | None] = [None] * n_runs

    def sift_up(run: int) -> tuple[int, int] | None:
        """Sift a run's new head up the tree, stopping at an empty node during initialization."""
        lcp, node = heads[run][0], n_runs + run
        while node := node // 2:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp >= 0:
                key = heads[run][1]
                other_key = heads[other_run][1]
                pair_lcp = common_prefix_length(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = other_run, pair_lcp
        return run, lcp

    winner = 0, -1
    for run in range(n_runs):
        winner = sift_up(run) or winner
    while winner[1] >= 0:
        run, lcp = winner
        yield lcp, heads[run][1], heads[run][2]
        heads[run] = next(runs[run], _EXHAUSTED)
        winner = sift_up(run)


@dataclass(slots=True)
class _Match:
    """A suffix's location and the known backward and forward extent of a repeat around it."""

    before: bytes
    place: Any
    back: int = 0
    ahead: int = 0


def find_repeat_extents(
    suffixes: Iterable[Entry], core_length: int, min_length: int
) -> Iterator[tuple]:
    """Yield ``(place, back, ahead)`` for each suffix in a repeat of at least ``min_length`` bytes.

    Each sorted suffix has a ``(before, place)`` payload: its reversed left context and its
    location. Only suffixes that share their first ``core_length`` bytes are compared. Suffixes
    with a common prefix are adjacent, so a stack finds each LCP interval. Sorting an interval by
    ``before`` then puts every suffix next to its longest backward match.
    """
    group: list[_Match] = []
    intervals: list[tuple[int, int]] = []

    def close_intervals(lcp: int) -> Iterator[tuple]:
        start = len(group) - 1
        while intervals and intervals[-1][0] > lcp:
            interval_lcp, start = intervals.pop()
            _extend_backwards(group[start:], interval_lcp, min_length)
        if lcp < core_length:
            yield from (
                (match.place, match.back, match.ahead) for match in group if match.ahead
            )
            group.clear()
        elif not intervals or intervals[-1][0] < lcp:
            intervals.append((lcp, start))

    for suffix_lcp, _, (left_context, location) in suffixes:
        yield from close_intervals(suffix_lcp)
        group.append(_Match(left_context, location))
    yield from close_intervals(0)


def _extend_backwards(matches: list[_Match], lcp: int, min_length: int) -> None:
    candidates = [match for match in matches if len(match.before) + lcp >= min_length]
    for pair in pairwise(sorted(candidates, key=attrgetter("before"))):
        backward_lcp = common_prefix_length(pair[0].before, pair[1].before)
        if backward_lcp + lcp >= min_length:
            for match in pair:
                match.back, match.ahead = max(match.back, backward_lcp), max(
                    match.ahead, lcp
                )
