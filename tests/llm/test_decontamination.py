"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import random
import re
from fractions import Fraction

from tagweave.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support import assert_rows_equal, make_df, side_by_side

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def sliding_windows(words, width):
    return [
        words[i : i + width]
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    ]


def window_matches(window, passage, settings):
    window_shingles = sliding_windows(window, settings.shingle)
    passage_shingles = sliding_windows(passage, settings.shingle)
    num_matches = sum(a == b for a, b in zip(window_shingles, passage_shingles))
    return num_matches >= Fraction(str(settings.containment)) * len(window_shingles)


def brute_force_matches(rows, items, settings):
    windows = [
        (item_id, ngram)
        for item_id, text in items
        for ngram in sliding_windows(tokenize(text), settings.window)
    ]
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(
                len(words) - len(window) + 1 if set(window) & set(words) else 0
            ):
                if window_matches(window, words[start : start + len(window)], settings):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        yield doc_id, len(words), len(hit_positions), list(zip(starts, ends)), sorted(
            matched_ids - {None}
        )


def make_contaminated_corpus():
    rng = random.Random(5)
    long_text = random_text(rng, 24)
    medium_text = random_text(rng, 12)
    short_text = random_text(rng, 7)
    items = [
        (10, long_text),
        (9, long_text),
        (2, medium_text),
        (2, "Two, words"),
        (3, short_text),
        (3, short_text),
    ]
    items += [(4, "minus"), (None, "only text"), (5, None), (6, "?!"), (7, "la " * 11)]
    spans = [(0, 24), (3, 13), (3, 12), (14, 24)]
    texts = [
        f"{random_text(rng, 5)} {' '.join(long_text.split()[a:b])} stop"
        for a, b in spans
    ]
    texts += [
        long_text.upper().replace(" ", "_-\n"),
        f"{medium_text} {medium_text} gap {short_text}",
        short_text[:-2],
    ]
    texts += [replace_random_words(rng, long_text, 2) for _ in range(6)] + [
        "la " * 9,
        "la " * 30,
    ]
    return list(enumerate(texts)) + edge_case_rows(long_words=3000), items


def test_contamination_matches_brute_force(spark, any_size):
    rows, items = make_contaminated_corpus()
    cases = [
        (rows, items, OverlapSettings()),
        (rows, items, OverlapSettings(window=8, shingle=2, containment=0.7)),
        (rows, [], OverlapSettings()),
        ([], items, OverlapSettings()),
    ]

    def check(case_idx):
        docs, benchmark, settings = cases[case_idx]
        input_dfs = make_docs_df(spark, docs), make_df(spark, benchmark, ITEM_SCHEMA)
        assert_rows_equal(
            find_contamination(*input_dfs, settings),
            brute_force_matches(docs, benchmark, settings),
        )

    side_by_side(check, range(len(cases)))


def test_only_contaminated_rows_are_dropped(spark):
    rows, items = make_contaminated_corpus()
    docs_df = make_docs_df(spark, rows)
    clean_df = drop_contaminated(docs_df, make_df(spark, items, ITEM_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row
        for row, report in zip(
            rows, brute_force_matches(rows, items, OverlapSettings())
        )
        if not report[2]
    ]
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)
