"""Numerical routines for a context-mixing model that predicts text one bit at a time.

Each n-gram is packed into an integer, with the target byte in the low eight bits and the preceding
bytes above it. For each target bit, several predictors look up how often 0 and 1 followed the same
context bytes and bit prefix. Their log odds are mixed with a weight set selected by their
confidence, then calibrated by an adaptive probability map (Mahoney, "Data Compression Explained").
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tagweave.llm.batches import Texts, sliding_uint64, mask_low_bytes
from tagweave.llm.neural import sigmoid

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 5)

# This byte never occurs in UTF-8, so it serves as the end-of-text marker and as start padding.
BOUNDARY = 0xFF

_PSEUDOCOUNT = np.float32(0.25)
_CONFIDENCE_LEVELS = 8
_MAP_CELLS = 24
_BIT_POSITIONS = np.arange(8)


def extract_ngrams(texts: Texts) -> np.ndarray:
    """Return one packed n-gram per byte of each text, plus one for its end-of-text marker."""
    max_order = max(ORDERS)
    padded = np.insert(texts.data, np.repeat(texts.offsets, max_order), BOUNDARY)
    grams = mask_low_bytes(sliding_uint64(padded[::-1])[-2::-1], max_order + 1)
    run_lengths = np.column_stack(
        [texts.lengths + 1, np.full(len(texts), max_order - 1)]
    ).ravel()
    return grams[max_order:][
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]


def factorize_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in order of first occurrence and each input's index into them."""
    encoded = pa.array(grams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().copy()


def unpack_target_bits(grams: np.ndarray) -> np.ndarray:
    """Return the eight bits of each n-gram's target byte, most significant first."""
    return np.unpackbits(grams.astype(np.uint8)[:, None], axis=1)


def build_counter_keys(grams: np.ndarray) -> np.ndarray:
    """Build a key per (n-gram, order): the truncated n-gram, with the order in the high byte.

    Dropping the low byte of a key gives its context key.
    """
    keys = [
        mask_low_bytes(grams, order + 1) | np.uint64(order << 56) for order in ORDERS
    ]
    return np.column_stack(keys).view(np.int64)


@dataclass(frozen=True)
class Mixer:
    """Mixing weights (one row per gate) and adaptive probability map corrections."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer that averages the predictors."""
        weights = np.full(
            (_CONFIDENCE_LEVELS**2, len(ORDERS)), 1 / len(ORDERS), np.float32
        )
        return cls(weights, np.zeros(8 * _MAP_CELLS, np.float32))

    def flat(self) -> np.ndarray:
        """Return all parameters as a flat array."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def with_values(self, params: np.ndarray) -> "Mixer":
        """Return a mixer of the same shape built from a flat parameter array."""
        weights, corrections = np.split(params.astype(np.float32), [self.weights.size])
        return Mixer(weights.reshape(self.weights.shape), corrections)

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """Return the terms that sum to the log odds of a 1: one per predictor, plus the correction.

        ``counts`` holds the counts of 0 and 1, indexed by n-gram, bit and order.
        """
        log_odds, gates = _predict_log_odds(counts)
        terms = log_odds * self.weights.take(gates, axis=0)
        correction = self.corrections.take(
            _map_cell_indices(_sum_over_predictors(terms))
        )
        return np.concatenate([terms, correction[:, :, None]], axis=2)

    def gradient(
        self, counts: np.ndarray, bits: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Compute the weighted log-loss gradient for a batch of n-grams, laid out like ``flat``."""
        log_odds, gates = _predict_log_odds(counts)
        logits = _sum_over_predictors(log_odds * self.weights.take(gates, axis=0))
        cells = _map_cell_indices(logits)
        errors = (
            sigmoid(logits + self.corrections.take(cells)) - bits
        ) * sample_weights[:, None]
        weight_indices = gates[:, :, None] * len(ORDERS) + np.arange(len(ORDERS))
        grad_terms = log_odds * errors[:, :, None]
        weight_grads = np.bincount(
            weight_indices.ravel(), grad_terms.ravel(), self.weights.size
        )
        correction_grads = np.bincount(
            cells.ravel(), errors.ravel(), self.corrections.size
        )
        return np.concatenate([weight_grads, correction_grads])


class OnlineMixer:
    """Final mixing layer, trained online for each text during scoring.

    Each text has one weight set per bit position, with every vote's weight initialized to 1. The
    weights take a gradient step after each block of bytes. A prediction therefore depends only on
    earlier bytes of the same text, so the result is still a valid probability.
    """

    _RATE = np.float32(0.0015)
    # Keep probabilities away from 0 and 1, which caps the cost of one bit at about 20 bits.
    _SUREST = np.float32(1 - 2**-19)

    def __init__(self, n_texts: int):
        bit_mask = np.repeat(np.eye(8, dtype=np.float32), len(ORDERS) + 1, axis=0)
        self._rates = self._RATE * bit_mask
        self._half_weights = np.tile(bit_mask / 2, (n_texts, 1, 1))

    def read(self, votes: np.ndarray, text_offset: int = 0) -> np.ndarray:
        """Return twice the probability of each bit in the next block, and update the weights.

        ``votes`` covers consecutive texts starting at ``text_offset``. It is indexed by text, byte
        and vote (across all eight bits), and is signed so that positive favours the observed bit.
        """
        weights = self._half_weights[text_offset : text_offset + len(votes)]
        activations = np.tanh(votes @ weights)
        weights += self._rates * (votes.transpose(0, 2, 1) @ (1 - activations))
        return activations * self._SUREST + 1


def _predict_log_odds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log odds and gate indices from the two longest contexts' counts."""
    zeros, ones = counts[..., 0], counts[..., 1]
    gates = 0
    for predictor in (-1, -2):
        _, exponents = np.frexp(zeros[..., predictor] + ones[..., predictor])
        gates = gates * _CONFIDENCE_LEVELS + np.minimum(
            exponents + 1 >> 1, _CONFIDENCE_LEVELS - 1
        )
    return np.log((ones + _PSEUDOCOUNT) / (zeros + _PSEUDOCOUNT)), gates


def _sum_over_predictors(terms: np.ndarray) -> np.ndarray:
    return sum(terms[..., predictor] for predictor in range(len(ORDERS)))


def _map_cell_indices(logits: np.ndarray) -> np.ndarray:
    return (logits + _MAP_CELLS // 2).clip(0, _MAP_CELLS - 1).astype(
        np.int64
    ) + _BIT_POSITIONS * _MAP_CELLS
