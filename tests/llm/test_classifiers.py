"""Tests for the language and quality classifiers on held-out texts."""

import random
from dataclasses import replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest

from tagweave.llm.batches import Texts, Windows
from tagweave.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tagweave.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_low_quality,
    fit_quality_model,
    extract_passage_features,
    score_quality,
)
from tests.llm.corpus import SYLLABLES, make_docs_df, edge_case_rows, random_text
from tests.support import assert_rows_equal, make_df, collect_rows

LANG_SCHEMA = "doc_id bigint, text string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_multilingual_docs(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1], k=count)
    return [
        (i, random_text(rng, rng.randint(4, 90), lang), lang)
        for i, lang in enumerate(languages)
    ]


def make_noisy_docs(seed, count, sizes=(1, 12)):
    """Generate documents where every third is low quality, with one randomly placed noisy passage."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        passages = [random_text(rng, 40) for _ in range(rng.randint(*sizes))]
        if i % 3 == 0:
            passages[rng.randrange(len(passages))] = (
                random_text(rng, 30).upper().replace(" ", "$$$ ")
            )
        rows.append((i, "\n".join(passages)))
    return rows


def make_texts(rows):
    return Texts.of(pa.array([text for _, text, *_ in rows], pa.string()))


def reference_windows(text, width):
    """Yield each window and its number of new bytes, shifting the last window back to fill it."""
    for start in range(0, max(len(text), 1), width):
        end = min(start + width, len(text))
        yield text[max(end - width, 0) : end], end - start


def assert_gradients(weights, gradients, loss_fn):
    """Check each layer's largest-magnitude gradient against a finite-difference estimate."""
    for name, gradient in gradients.items():
        max_idx = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = loss_fn()
        weights[name][max_idx] += 1e-6
        assert (loss_fn() - base_loss) / 1e-6 == pytest.approx(
            gradient[max_idx], rel=0.01
        ), name


@pytest.fixture(scope="module")
def language_model(spark):
    rows = (
        make_multilingual_docs(1, 300)
        + [(*row, None) for row in edge_case_rows()]
        + [(1, "123", "digits")]
    )
    settings = LanguageSettings(texts_per_language=80, steps=120)
    return fit_language_model(make_docs_df(spark, rows, LANG_SCHEMA), settings)


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = [(i, int(i % 3 > 0)) for i in range(240)]
    labels += [(1, 1), (1, 0), (2, None), (None, 0), (777, 0), (4, 5), (9000, 1)]
    docs_df = make_docs_df(spark, make_noisy_docs(2, 300) + edge_case_rows())
    return fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))


def test_identifies_languages_of_held_out_texts(spark, language_model):
    rows = make_multilingual_docs(3, 200)
    result_df = identify_languages(
        make_docs_df(spark, [row[:2] for row in rows]), language_model
    )
    assert language_model.languages == ("east", "north", "south")
    assert sum(rows[i][2] == lang for i, lang, _ in collect_rows(result_df)) >= 196


def test_language_prediction_uses_full_text(spark, language_model):
    rng = random.Random(4)
    rows = [
        (1, random_text(rng, 2000, "north") + random_text(rng, 6000, "south")),
        *edge_case_rows(),
    ]
    result = collect_rows(identify_languages(make_docs_df(spark, rows), language_model))
    assert len(result) == len(rows) and all(0 <= score <= 1 for _, _, score in result)
    assert [lang for i, lang, _ in result if i == 1] == ["south"]
    expected_undetermined = [
        (i, "und", 0) for i, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert_rows_equal([row for row in result if row[1] == "und"], expected_undetermined)


@pytest.mark.parametrize(
    "taught, answer", [([], "und"), ([(1, "la mi", "south")], "south")]
)
def test_model_trained_on_zero_or_one_language(spark, taught, answer):
    model = fit_language_model(make_docs_df(spark, taught, LANG_SCHEMA))
    assert (
        identify_languages(make_docs_df(spark, [(1, "text")]), model).first().lang_pred
        == answer
    )
    assert identify_languages(make_docs_df(spark, []), model).count() == 0


def test_language_probabilities_match_reference_forward_pass(language_model):
    weights = language_model.weights
    settings = language_model.settings
    widths = np.repeat(settings.widths, settings.filters_per_width)

    def predict_proba(window):
        embedded = weights["embedding"][list(window.ljust(settings.window + 3, b"\0"))]
        activations = [
            [
                embedded[pos : pos + width].ravel() @ kernel[: width * 8]
                for pos in range(settings.window)
            ]
            for kernel, width in zip(weights["filters"].T, widths)
        ]
        exp_logits = np.exp(
            np.max(activations, axis=1).clip(0) @ weights["output"] + weights["bias"]
        )
        return exp_logits / exp_logits.sum()

    rows = [*make_multilingual_docs(9, 6), (0, "La MI skvor dalhei жи")]
    for (_, text, *_), actual in zip(
        rows, language_model.probabilities(make_texts(rows))
    ):
        windows, new_byte_counts = zip(
            *reference_windows(text.encode().lower(), settings.window)
        )
        expected = np.average(
            list(map(predict_proba, windows)), axis=0, weights=new_byte_counts
        )
        assert actual == pytest.approx(expected, abs=1e-4)


def test_language_ties_break_by_sort_order(spark, language_model):
    overrides = {
        "output": language_model.weights["output"] * 0,
        "bias": np.log([1, 2, 2]),
    }
    tied_model = replace(language_model, weights=language_model.weights | overrides)
    assert_rows_equal(
        identify_languages(make_docs_df(spark, [(1, "la mi")]), tied_model),
        [(1, "north", 0.4)],
    )


def test_quality_scores_match_reference_forward_pass(quality_model):
    weights = {
        name: value.astype(float) for name, value in quality_model.weights.items()
    }

    def encode(passage):
        data = np.frombuffer(passage.ljust(256, b"\0"), np.uint8)
        length = np.array([len(passage)])
        (features,) = extract_passage_features(
            Windows(data[None], None, length, length)
        )
        embedding = np.maximum(
            features @ weights["encoder"] + weights["encoder_bias"], 0
        )
        gated = np.tanh(embedding @ weights["content"]) / (
            1 + np.exp(-embedding @ weights["gate"])
        )
        return embedding, np.exp(gated @ weights["attention"])

    rows = make_noisy_docs(10, 9) + edge_case_rows(long_words=15_000)
    for (_, text), score in zip(rows, quality_model.scores(make_texts(rows))):
        passages = reference_windows((text or "").encode(), 256)
        embeddings, attention = zip(*(encode(passage) for passage, _ in passages))
        logit = (
            np.average(embeddings, axis=0, weights=attention) @ weights["output"]
            + weights["bias"]
        )
        assert score == pytest.approx(1 / (1 + np.exp(-logit[0])))


def test_learns_to_detect_one_noisy_passage_in_long_documents():
    train_rows, test_rows = (
        make_noisy_docs(seed, 60, sizes=(190, 210)) for seed in (11, 12)
    )
    labels = np.array([int(i % 3 > 0) for i in range(60)])
    model = QualityModel.trained(
        make_texts(train_rows), labels, 2 / 3, QualitySettings()
    )
    assert ((model.scores(make_texts(test_rows)) >= 0.7) == labels).sum() >= 58


def test_sampling_drops_whole_texts_and_resolves_label_ties_as_positive(
    spark, monkeypatch
):
    def capture_sample(texts, labels, *_):
        sample.extend(zip(labels.tolist(), texts.lengths.tolist()))

    sample = []
    rows = [(0, "long" * 2000), *((i, f"{i:5000}") for i in range(1, 7))]
    labels = [(0, 1), (1, 1), *((i, 0) for i in range(1, 7))]
    monkeypatch.setattr(QualityModel, "trained", capture_sample)
    settings = QualitySettings(bytes_per_label=17_000, longest_text=6000)
    fit_quality_model(
        make_docs_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA), settings
    )
    assert sample == [(0, 5000)] * 3 + [(1, 5000)]


def test_attention_detects_single_noisy_passage(spark, quality_model):
    scores = collect_rows(
        score_quality(make_docs_df(spark, make_noisy_docs(5, 150)), quality_model)
    )
    assert sum((score >= 0.7) == (i % 3 > 0) for i, score in scores) >= 147


def test_edge_case_rows_are_scored_and_filtered_consistently(spark, quality_model):
    rows = edge_case_rows() + make_noisy_docs(6, 9)
    scores = quality_model.scores(Texts.of(pa.array([text for _, text in rows])))
    assert ((scores >= 0) & (scores <= 1)).all()
    docs_df = make_docs_df(spark, rows)
    assert_rows_equal(
        score_quality(docs_df, quality_model), zip((i for i, _ in rows), scores)
    )
    filtered_df = drop_low_quality(docs_df, quality_model, 0.7)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), compress(rows, scores >= 0.7)
    )


@pytest.mark.parametrize(
    "labels, passes", [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_quality_model_trained_on_zero_or_one_class(spark, labels, passes):
    docs_df = make_docs_df(spark, [(1, "text")])
    model = fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert (score_quality(docs_df, model).first().score >= 0.7) == passes


def test_language_gradients_match_finite_differences(spark):
    docs_df = make_docs_df(spark, make_multilingual_docs(7, 30), LANG_SCHEMA)
    model = fit_language_model(docs_df, LanguageSettings(steps=1))
    model.weights.update(
        {name: value.astype(float) for name, value in model.weights.items()}
    )
    texts = Texts.of(pa.array(["lami nope", "skvor dalhei"]))
    labels = np.array([1, 0])
    (windows,) = texts.windows(model.settings.window, 2)
    assert_gradients(
        model.weights,
        model.gradients(windows.data, labels),
        lambda: -np.log(model.probabilities(texts)[[0, 1], labels]).mean(),
    )


def test_quality_gradients_match_finite_differences(spark):
    rows = make_noisy_docs(8, 2)
    labels = np.array([0, 1])
    input_dfs = make_docs_df(spark, rows), make_df(
        spark, enumerate(labels), LABEL_SCHEMA
    )
    model = fit_quality_model(*input_dfs, QualitySettings(steps=5))
    model.weights.update(
        {name: value.astype(float) for name, value in model.weights.items()}
    )
    texts = Texts.of(pa.array([text for _, text in rows]))
    (passages,) = texts.windows(model.settings.passage_bytes, 100)
    assert_gradients(
        model.weights,
        model.gradients(
            extract_passage_features(passages), np.bincount(passages.owners), labels
        ),
        lambda: -np.log(np.abs(1 - labels - model.scores(texts))).mean(),
    )
