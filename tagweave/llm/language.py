"""Language identification with a byte-level convolutional neural network.

Each window is classified using byte embeddings, convolution filters of several widths, global max
pooling and a softmax layer. Fixed-length windows cover the whole text, and their probabilities are
combined in a length-weighted average.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tagweave.llm.batches import Texts, iter_text_slices
from tagweave.llm.expressions import null_to_empty, evenly_spaced_excerpts
from tagweave.llm.neural import Weights, optimize_adamw, init_layer_weights, softmax
from tagweave.llm.rows import select_with_row_key, sample_by_label

UNDETERMINED = "und"

_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageSettings:
    """Network hyperparameters and training sample limits.

    Training uses at most ``texts_per_language`` texts per language and at most
    ``windows_per_text`` evenly spaced windows per text. Prediction reads every byte.
    """

    texts_per_language: int = 1000
    windows_per_text: int = 8
    window: int = 128
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its output labels."""

    languages: tuple[str, ...]
    weights: Weights
    settings: LanguageSettings

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return per-language probabilities for each text, or zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        for windows in texts.lower_ascii().windows(
            self.settings.window, _WINDOW_BATCH_SIZE
        ):
            _, feature_maps = self._convolve(self._patches(windows.data))
            window_probs = self._classify(np.maximum(feature_maps.max(axis=0), 0))
            np.add.at(totals, windows.owners, window_probs * windows.fresh[:, None])
        return totals / np.maximum(texts.lengths, 1)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss for a batch of labeled windows."""
        patches = self._patches(windows)
        inputs, feature_maps = self._convolve(patches)
        rows = np.arange(len(windows))
        max_idx = feature_maps.argmax(axis=0), rows[:, None]
        pooled = np.maximum(feature_maps.max(axis=0), 0)
        d_logits = self._classify(pooled)
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)

        d_pooled = d_logits @ self.weights["output"].T * (pooled > 0)
        d_inputs = d_pooled[:, :, None] * self.weights["filters"].T
        d_embedding = np.zeros_like(self.weights["embedding"])
        np.add.at(
            d_embedding,
            patches[max_idx].ravel(),
            d_inputs.reshape(-1, d_embedding.shape[1]),
        )
        return {
            "embedding": d_embedding,
            "filters": np.einsum("wfi,wf->if", inputs[max_idx], d_pooled)
            * _receptive_field_mask(self.settings),
            "output": pooled.T @ d_logits,
            "bias": d_logits.sum(axis=0),
        }

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Extract byte patches the size of the widest filter, indexed by position and window."""
        max_width = max(self.settings.widths)
        padded = np.concatenate(
            [windows.T, np.zeros((max_width - 1, len(windows)), np.uint8)]
        )
        return np.lib.stride_tricks.sliding_window_view(padded, max_width, axis=0)

    def _convolve(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and their feature maps, computed in one matrix product."""
        inputs = (
            self.weights["embedding"]
            .take(patches, axis=0)
            .reshape(*patches.shape[:2], -1)
        )
        return inputs, inputs @ self.weights["filters"]

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(
            pooled.astype(np.float64) @ self.weights["output"] + self.weights["bias"]
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on a bounded sample of the ``text`` and ``lang`` columns of ``docs``.

    Rows with a null language or no letters are skipped, and duplicate texts count once.
    If there are no valid rows, the returned model has no languages.
    """
    valid_docs = docs.where(col("lang").isNotNull() & _has_letter())
    labels = select_with_row_key(valid_docs, col("lang").alias("label")).drop("id_hash")
    excerpts = evenly_spaced_excerpts(
        "text", settings.window, settings.windows_per_text
    )
    sample = sample_by_label(docs, labels, settings.texts_per_language)
    table = sample.select("label", explode(excerpts).alias("window")).toArrow()
    table = table.sort_by([("label", "ascending"), ("window", "ascending")])
    languages, classes = np.unique(table["label"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(settings.seed)
    filter_mask = _receptive_field_mask(settings)
    weights = {
        "embedding": rng.normal(0, 0.5, (256, settings.embedding)).astype(np.float32),
        "filters": init_layer_weights(rng, *filter_mask.shape) * filter_mask,
        "output": init_layer_weights(rng, filter_mask.shape[1], len(languages)),
        "bias": np.zeros(len(languages), np.float32),
    }
    model = LanguageModel(tuple(languages), weights, settings)
    if len(languages) > 1:
        _train(model, Texts.of(table["window"]).lower_ascii(), classes, rng)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)``: each text's predicted language and its probability.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    if not model.languages:
        default_cols = lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        return docs.select("doc_id", *default_cols)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            probabilities = model.probabilities(texts)
            predictions = np.array(model.languages)[probabilities.argmax(axis=1)]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "lang_pred": np.where(texts.lengths > 0, predictions, UNDETERMINED),
                    "score": probabilities.max(axis=1).clip(0, 1),
                }
            )

    valid_text = when(_has_letter(), col("text")).alias("text")
    return docs.select(col("doc_id").cast("long"), valid_text).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _train(
    model: LanguageModel, excerpts: Texts, classes: np.ndarray, rng: np.random.Generator
) -> None:
    width = model.settings.window
    (windows,) = excerpts.windows(width, len(excerpts))

    def compute_gradients() -> Weights:
        idx = rng.integers(len(classes), size=_WINDOW_BATCH_SIZE)
        # Truncate about half of the windows so that the network also learns short texts.
        lengths = rng.integers(width // 8, 2 * width, size=(len(idx), 1))
        return model.gradients(
            windows.data[idx] * (np.arange(width) < lengths), classes[idx]
        )

    optimize_adamw(
        model.weights, compute_gradients, model.settings.steps, rate=0.02, decay=0.01
    )


def _receptive_field_mask(settings: LanguageSettings) -> np.ndarray:
    """Return each filter's input mask. Narrow filters are zero-padded to the maximum width."""
    taps = np.repeat(np.arange(max(settings.widths)), settings.embedding)
    return taps[:, None] < np.repeat(settings.widths, settings.filters_per_width)


def _has_letter() -> Column:
    return null_to_empty("text").rlike(r"\p{L}")
