"""Shared activations, weight initialization and optimizer for the small neural networks."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def init_layer_weights(
    rng: np.random.Generator, fan_in: int, *output_dims: int
) -> np.ndarray:
    """Sample LeCun normal weights, which keep a layer's output scale close to its input scale."""
    return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims)).astype(np.float32)


def optimize_adamw(
    weights: Weights,
    gradient_fn: Callable[[], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> None:
    """Update ``weights`` in place with AdamW, decaying ``rate`` linearly to zero over ``steps``."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        lr = rate * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denom = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= lr * (
                first_moments[name] / (1 - 0.9**step) / denom + decay * weights[name]
            )
