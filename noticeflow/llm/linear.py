"""Linear models over hashed features, small enough to fit in one task and to send to all."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def proportions(buckets: np.ndarray, texts: np.ndarray, n_texts: int, dims: int) -> np.ndarray:
    """How often each text has each feature, by its number of features."""
    counts = np.bincount(texts * dims + buckets, minlength=n_texts * dims).reshape(n_texts, dims)
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit(
    x: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], steps: int = 200, rate: float = 0.05, decay: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise a loss, given its slope at the rows' scores (Adam over all rows at once)."""
    weights, moment, spread = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        slopes = slope(x @ weights[:-1].astype(np.float32) + weights[-1])
        gradient = np.append(slopes.astype(np.float32) @ x, slopes.sum()) + decay * weights
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1].astype(np.float32), float(weights[-1])


def probability(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
