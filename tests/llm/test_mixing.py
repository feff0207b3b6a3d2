"""Tests for source mixing: targets against iterative reallocation, samples against inclusion probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from tagweave.llm.mixing import MixtureSettings, mix_documents, plan_mixture
from tests.llm.corpus import make_docs_df, edge_case_rows, random_text
from tests.support import assert_rows_equal, collect_rows, side_by_side

SCHEMA = "doc_id bigint, text string, source string"


def expected_allocation(sizes, weights, total, max_copies):
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        scale = (
            (total - sum(capped.values())) / uncapped_weight if uncapped_weight else 0
        )
        targets = {
            source: capped.get(source, scale * weights[source]) for source in sizes
        }
        newly_capped = {
            name: max_copies * size
            for name, size in sizes.items()
            if targets[name] > max_copies * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sampled_size_is_close_to_target_for_each_source(spark, any_size):
    rng = random.Random(11)
    doc_counts = {
        "": 9,
        "Z": 2,
        "big": 400,
        "blank": 3,
        "\uffff": 30,
        "\N{SNAKE}": 20,
        None: 40,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, None if source == "blank" else random_text(rng, rng.randrange(80)), source)
        for i, source in enumerate(sources)
    ]

    def check(case):
        mixture, weights = case
        by_source = defaultdict(list)
        for row in plan_mixture(make_docs_df(spark, rows, SCHEMA), mixture).collect():
            assert row.size == len((rows[row.doc_id][1] or "").split())
            assert (
                row.taken == row.size * row.copies
                and 0 <= row.copies <= mixture.max_copies
            )
            by_source[sources[row.doc_id]].append(row)
        sizes = {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
        total = mixture.total * sum(sizes.values())
        targets = expected_allocation(
            sizes, dict(zip(doc_counts, weights)), total, mixture.max_copies
        )
        for source, source_rows in by_source.items():
            assert len(source_rows) == doc_counts[source]
            assert {row.source_size for row in source_rows} == {sizes[source]}
            assert [row.target for row in source_rows] == pytest.approx(
                [targets[source]] * len(source_rows)
            )
            deviation = sum(row.taken for row in source_rows) - targets[source]
            assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 1e-6

    cases = [
        (MixtureSettings((1, 2, 3)), [1, 2, 3, 1, 2, 3, 1]),
        (
            MixtureSettings({"big": 0.7, None: 0.1, "gone": 5}, total=0.4),
            [0, 0, 0.7, 0, 0, 0, 0.1],
        ),
        (MixtureSettings((1,), total=9, max_copies=2), [1] * 7),
        (
            MixtureSettings((1,), total=0.3, priority="if(size > 70, 1e6, size % 2)"),
            [1] * 7,
        ),
    ]
    side_by_side(check, cases)


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [(i, "often" if i % 2 else "seldom", "only") for i in range(6000)]
    mixture = MixtureSettings((1,), total=0.4, priority="if(text = 'often', 3, 1)")
    plan = plan_mixture(make_docs_df(spark, rows, SCHEMA), mixture).collect()
    assert sum(row.taken for row in plan) == 2400
    for parity, prob in ((1, 0.6), (0, 0.2)):
        group_rows = [row for row in plan if row.doc_id % 2 == parity]
        assert group_rows[0].inclusion == pytest.approx(prob)
        assert sum(row.copies for row in group_rows) / len(group_rows) == pytest.approx(
            prob, abs=0.03
        )


def test_sample_matches_full_sort_by_pareto_rank(spark):
    rng = random.Random(12)
    rows = [
        (i, random_text(rng, rng.randint(1, 60)), rng.choice("aaabbc"))
        for i in range(900)
    ]
    docs_df = make_docs_df(spark, rows, SCHEMA)
    mixture = MixtureSettings((1, 2, 3), total=0.8, seed=5)
    hashes = dict(
        collect_rows(docs_df.select("doc_id", xxhash64(lit(5), "doc_id", "text")))
    )

    def compute_pareto_rank(row):
        draw = hashes[row.doc_id] % 2**64 / 2**64
        return (draw / (1 - draw)) / (row.inclusion / (1 - row.inclusion))

    cumulative_sizes = Counter()
    for row in sorted(
        plan_mixture(docs_df, mixture).collect(), key=compute_pareto_rank
    ):
        (base_copies, remainder), source = (
            divmod(row.target, row.source_size),
            rows[row.doc_id][2],
        )
        assert row.copies == base_copies + (
            cumulative_sizes[source] + row.size / 2 <= remainder
        )
        cumulative_sizes[source] += row.size


def test_mixture_matches_plan_regardless_of_row_order_and_partitioning(spark):
    rows = [
        (*row, ["a", "b", None][len(row[1] or "") % 3])
        for row in edge_case_rows(long_words=300)
    ]
    mixture = MixtureSettings((1, 2, 3), total=1.5)
    planned_copies = Counter()
    for row in plan_mixture(make_docs_df(spark, rows, SCHEMA), mixture).collect():
        planned_copies[row.doc_id, row.size] += row.copies
    docs_df = make_docs_df(spark, rows[::-1], SCHEMA, partitions=5)
    mixed_df = mix_documents(docs_df, mixture)
    assert mixed_df.dtypes == docs_df.dtypes
    sampled_rows = collect_rows(mixed_df.select("doc_id", "text"))
    assert (
        Counter((i, len((text or "").encode().split())) for i, text in sampled_rows)
        == +planned_copies
    )


def test_empty_input_produces_empty_plan(spark):
    assert_rows_equal(
        plan_mixture(make_docs_df(spark, [], SCHEMA), MixtureSettings((1,))), []
    )
