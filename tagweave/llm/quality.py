"""Document quality classifier trained with attention-based multiple instance learning.

Each document is a bag of passages with a single label. Passages are encoded and pooled with gated
attention (Ilse, Tomczak and Welling, 2018), and a logistic layer scores the pooled embedding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, octet_length

from tagweave.llm.batches import (
    Texts,
    Windows,
    enumerate_parts,
    counts_to_offsets,
    iter_text_slices,
)
from tagweave.llm.neural import Weights, optimize_adamw, init_layer_weights, sigmoid
from tagweave.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_with_row_key,
    sample_by_label,
    exclude_by_row_key,
)
from tagweave.operators.joins import lookup_join
from tagweave.sources.scratch import store

_PASSAGE_BATCH_SIZE = 512
_BAG_BATCH_SIZE = 64

# ASCII character classes. Two extra classes cover the remaining ASCII and all non-ASCII bytes.
_BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " \t", "\r\n", ".,;:?'\"()-")
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            len(_BYTE_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_FEATURES = 256 + _NUM_BYTE_CLASSES**2 + 2


@dataclass(frozen=True)
class QualitySettings:
    """Model hyperparameters and training sample limits.

    Training uses at most ``texts_per_label`` texts and ``bytes_per_label`` bytes per label. Texts
    are never truncated, and those longer than ``longest_text`` bytes are skipped.
    Scoring always reads every passage of every text.
    """

    texts_per_label: int = 1000
    bytes_per_label: int = 6 << 20
    longest_text: int = 256 << 10
    passage_bytes: int = 256
    encoding: int = 32
    attention: int = 16
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A passage encoder with gated attention pooling and a logistic output layer."""

    weights: Weights
    settings: QualitySettings

    @classmethod
    def trained(
        cls,
        texts: Texts,
        labels: np.ndarray,
        positive_rate: float,
        settings: QualitySettings,
    ) -> "QualityModel":
        """Train on sampled ``texts``. ``positive_rate`` is the rate of label 1 before sampling."""
        rng = np.random.default_rng(settings.seed)
        model = cls(_init_weights(positive_rate, settings, rng), settings)
        if len(set(labels)) < 2:
            return model
        bag_sizes = np.maximum(-(-texts.lengths // settings.passage_bytes), 1)
        bag_offsets = counts_to_offsets(bag_sizes)
        features = np.empty((bag_offsets[-1], _NUM_FEATURES), np.float32)
        for batch_idx, passages in enumerate(
            texts.windows(settings.passage_bytes, _PASSAGE_BATCH_SIZE)
        ):
            features[batch_idx * _PASSAGE_BATCH_SIZE :][:_PASSAGE_BATCH_SIZE] = (
                extract_passage_features(passages)
            )
        # Sample bags to match the class distribution of the full labelled dataset.
        sample_probs = (
            np.array([1 - positive_rate, positive_rate])[labels]
            / np.bincount(labels)[labels]
        )

        def compute_batch_gradients() -> Weights:
            batch = rng.choice(len(labels), _BAG_BATCH_SIZE, p=sample_probs)
            bag_idx, passage_idx = enumerate_parts(bag_sizes[batch])
            batch_features = features[bag_offsets[batch][bag_idx] + passage_idx]
            return model.gradients(
                batch_features, bag_sizes[batch], labels[batch].astype(np.float32)
            )

        optimize_adamw(
            model.weights,
            compute_batch_gradients,
            settings.steps,
            rate=0.01,
            decay=0.05,
        )
        return model

    def scores(self, texts: Texts) -> np.ndarray:
        """Return each text's probability of being high quality, keeping only running sums."""
        weighted_sums = np.zeros((len(texts), self.settings.encoding))
        attention_sums = np.zeros(len(texts))
        for passages in texts.windows(self.settings.passage_bytes, _PASSAGE_BATCH_SIZE):
            embeddings, _, _, attention = self._encode(
                extract_passage_features(passages).astype(np.float64)
            )
            text_idx, starts = np.unique(passages.owners, return_index=True)
            weighted_sums[text_idx] += np.add.reduceat(
                embeddings * attention[:, None], starts
            )
            attention_sums[text_idx] += np.add.reduceat(attention, starts)
        return self._score(weighted_sums / attention_sums[:, None])

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the mean log loss gradients for bags of ``bag_sizes`` consecutive passages."""
        weights = self.weights
        bag_starts = counts_to_offsets(bag_sizes)[:-1]
        bag_idx = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        embeddings, content, gate, attention = self._encode(features)
        attention_probs = attention / np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(embeddings * attention_probs[:, None], bag_starts)
        grad_logits = (self._score(pooled) - labels) / len(bag_sizes)

        grad_passage_logits = grad_logits[bag_idx] * attention_probs
        grad_attention = grad_passage_logits * (
            (embeddings - pooled[bag_idx]) @ weights["output"]
        )
        grad_gated = np.outer(grad_attention, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_embeddings = np.outer(grad_passage_logits, weights["output"])
        grad_embeddings += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_embeddings *= embeddings > 0
        return {
            "encoder": features.T @ grad_embeddings,
            "encoder_bias": grad_embeddings.sum(axis=0),
            "content": embeddings.T @ grad_content,
            "gate": embeddings.T @ grad_gate,
            "attention": (content * gate).T @ grad_attention,
            "output": pooled.T @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }

    def _encode(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return passage embeddings, content and gate activations, and unnormalised attention."""
        weights = self.weights
        embeddings = np.maximum(
            features @ weights["encoder"] + weights["encoder_bias"], 0
        )
        content = np.tanh(embeddings @ weights["content"])
        gate = sigmoid(embeddings @ weights["gate"])
        return (
            embeddings,
            content,
            gate,
            np.exp((content * gate) @ weights["attention"]),
        )

    def _score(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(pooled @ self.weights["output"] + self.weights["bias"])


def extract_passage_features(passages: Windows) -> np.ndarray:
    """Compute byte and byte-class bigram frequencies, 4-gram repetition rate and fill ratio."""
    data, lengths = passages.data, passages.lengths
    positions = np.arange(data.shape[1])
    valid_mask = positions < lengths[:, None]
    byte_classes = _BYTE_TO_CLASS[data]
    class_bigrams = byte_classes[:, :-1] * _NUM_BYTE_CLASSES + byte_classes[:, 1:]

    fourgrams = np.lib.stride_tricks.sliding_window_view(data, 4, axis=1).view("<u4")[
        :, :, 0
    ]
    fourgrams = np.sort(
        np.where(valid_mask[:, 3:], fourgrams, positions[3:].astype(np.uint32)), axis=1
    )
    repetition_rate = (fourgrams[:, 1:] == fourgrams[:, :-1]).sum(axis=1) / np.maximum(
        lengths, 1
    )
    features = [
        _sqrt_frequencies(data, valid_mask, 256),
        _sqrt_frequencies(class_bigrams, valid_mask[:, 1:], _NUM_BYTE_CLASSES**2),
        repetition_rate,
        lengths / len(positions),
    ]
    return np.column_stack(features).astype(np.float32)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a bounded sample of the documents listed in ``labels`` (``doc_id, quality``).

    Labels other than 0 and 1 are ignored, as are those with unknown or null ids. Multiple labels
    for an id are resolved by majority vote, with ties going to 1. Training is skipped unless both
    classes are present; the model then accepts every text unless it saw only negative examples.
    """
    votes = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    majority_labels = votes.agg((avg("quality") >= 0.5).cast("int").alias("label"))
    labelled = store(
        lookup_join(
            select_with_row_key(docs, "doc_id"), majority_labels, ["doc_id"]
        ).select("text_hash", "label"),
        good_share="coalesce(avg(label), 1D)",
    )
    sample = _collect_training_sample(docs, labelled.rows, settings)
    labelled.release()
    texts = Texts.of(sample["text"])
    labels = sample["label"].to_numpy()
    return QualityModel.trained(
        texts, labels, labelled.measures["good_share"], settings
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` quality probabilities. Empty text counts as one blank passage."""
    return _score_with_row_key(docs, model).select("doc_id", "score")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns."""
    rejected = _score_with_row_key(docs, model).where(col("score") < threshold)
    return exclude_by_row_key(docs, store(rejected.select(*ROW_KEY).distinct()))


def _score_with_row_key(docs: DataFrame, model: QualityModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            yield rows.drop_columns("text").append_column(
                "score", pa.array(model.scores(texts))
            )

    return select_with_row_key(docs, col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, f"{ROW_KEY_SCHEMA}, doc_id long, score double"
    )


def _collect_training_sample(
    docs: DataFrame, labelled: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Collect untruncated ``(label, text)`` rows within the sample limits, in deterministic order."""
    text_bytes = coalesce(octet_length("text"), lit(0))
    sort_cols = ["label", "text_hash"]
    texts = sample_by_label(docs, labelled, settings.texts_per_label)
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("label").orderBy("text_hash")
    )
    eligible = texts.where(text_bytes <= settings.longest_text).withColumn(
        "so_far", cumulative_bytes
    )
    sample = eligible.where(col("so_far") <= settings.bytes_per_label).select(
        *sort_cols, "text"
    )
    return sample.toArrow().sort_by([(name, "ascending") for name in sort_cols])


def _init_weights(
    positive_rate: float, settings: QualitySettings, rng: np.random.Generator
) -> Weights:
    """Initialise the weights so that the model predicts the class prior for every text."""
    prior = np.clip(positive_rate, 0.001, 0.999)
    return {
        "encoder": init_layer_weights(rng, _NUM_FEATURES, settings.encoding),
        "encoder_bias": np.zeros(settings.encoding, np.float32),
        "content": init_layer_weights(rng, settings.encoding, settings.attention),
        "gate": init_layer_weights(rng, settings.encoding, settings.attention),
        "attention": init_layer_weights(rng, settings.attention),
        "output": np.zeros(settings.encoding, np.float32),
        "bias": np.log([prior / (1 - prior)], dtype=np.float32),
    }


def _sqrt_frequencies(
    values: np.ndarray, valid_mask: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the square root of each row's normalised histogram over ``n_bins`` values."""
    flat_bins = values + np.arange(0, len(values) * n_bins, n_bins)[:, None]
    counts = np.bincount(flat_bins[valid_mask], minlength=len(values) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
