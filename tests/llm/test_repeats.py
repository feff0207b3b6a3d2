"""Tests for repeated-substring removal against a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from tagweave.llm.repeats import remove_repeats
from tagweave.llm.suffix_runs import front_encode, front_decode, merge_runs
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows_equal, side_by_side


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\x01" * length
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        yield doc_id, len(text), sum(repeat_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], retained_bytes


def test_remove_repeats_matches_brute_force(spark, any_size):
    rng = random.Random(3)
    passage = random_text(rng, 90)
    base = random_text(rng, 400)
    texts = [
        base,
        replace_random_words(rng, base, 6),
        "ab" * 150,
        "xyz " * 50,
        "xyz " * 49 + "xy",
    ]
    texts += [f"<{base[:size]}>" for size in (199, 200, 201)] + [
        base[900:1100],
        base[1300:1499],
    ]
    texts += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(60)
    ]
    for _ in range(60):
        start = rng.randrange(200)
        texts.append(
            random_text(rng, 5)
            + passage[start : start + rng.randint(150, 260)]
            + random_text(rng, 5)
        )
    binary_alphabet_rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(100)
    ]
    cases = [
        (list(enumerate(texts)) + edge_case_rows(long_words=3000), 200),
        (binary_alphabet_rows, 14),
        ([(1, "abc"), (2, "cde"), (3, "ff")], 1),
        ([], 200),
    ]

    def check_case(case_index):
        rows, length = cases[case_index]
        docs_df = make_docs_df(spark, rows, partitions=8)
        assert_rows_equal(
            remove_repeats(docs_df, length), brute_force_repeats(rows, length)
        )

    side_by_side(check_case, range(len(cases)))


def test_detects_repeat_across_slice_boundary(spark):
    text = random.Random(4).randbytes(1_200_000).hex()
    boundary = 1 << 20
    rows = [(1, text), (2, f"<{text[boundary - 150 : boundary + 150]}>")]
    spans_df = remove_repeats(make_docs_df(spark, rows, partitions=2)).select(
        "doc_id", "spans"
    )
    assert_rows_equal(
        spans_df, [(1, [(boundary - 150, boundary + 150)]), (2, [(1, 301)])]
    )


@given(st.lists(st.lists(st.text("ab\x00", max_size=6).map(str.encode)), max_size=9))
@settings(deadline=None)
def test_loser_tree_merge_returns_sorted_strings_with_lcp_lengths(runs):
    decoded = [front_decode(*front_encode(sorted(run)), sorted(run)) for run in runs]
    sorted_strings = sorted(string for run in runs for string in run)
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise([b"", *sorted_strings])]
    assert list(merge_runs(decoded)) == list(
        zip(lcp_lengths, sorted_strings, sorted_strings)
    )
