"""Linear classifiers over sparse binary features, fitted on a bounded sample."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

DIMENSIONS = 1 << 17


def hashed(tokens) -> np.ndarray:
    """Sorted distinct feature indices of a collection of byte strings."""
    return np.unique(np.fromiter((zlib.crc32(t) % DIMENSIONS for t in tokens), dtype=np.int32))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) + self.bias

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.margin(r) for r in rows])


def fit_logistic(
    rows: list[np.ndarray], labels: np.ndarray, steps: int = 200, penalty: float = 1e-4, min_deviation: float = 5.0
) -> Logistic:
    """Logistic regression by Adam over all rows at once.

    Only features whose count among the positive rows lies ``min_deviation``
    standard deviations from what chance gives get a weight. Others, rare words
    above all, would learn single rows by heart and leave the telling words
    nothing to explain.
    """
    row_of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.concatenate(rows) if len(rows) else np.empty(0, dtype=np.int32)
    counts = np.bincount(columns, minlength=DIMENSIONS)
    rate = labels.mean() if len(labels) else 0.0
    surplus = np.bincount(columns, labels[row_of], DIMENSIONS) - rate * counts
    used = np.flatnonzero(np.abs(surplus) > min_deviation * np.sqrt(counts * rate * (1 - rate) + 1))
    place = np.full(DIMENSIONS, -1)
    place[used] = np.arange(len(used))
    columns = place[columns]
    row_of, columns = row_of[columns >= 0], columns[columns >= 0]
    w = np.zeros(len(used) + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = np.bincount(row_of, w[columns], len(rows)) + w[-1]
        error = (sigmoid(margin) - labels) / max(len(rows), 1)
        gradient = np.append(np.bincount(columns, error[row_of], len(used)) + penalty * w[:-1], error.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(DIMENSIONS, dtype=np.float32)
    weights[used] = w[:-1]
    return Logistic(weights, float(w[-1]))


def fit_svm(x: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared hinge loss; labels are -1 and 1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    balance = np.where(labels > 0, 0.5 / max((labels > 0).mean(), 1e-9), 0.5 / max((labels < 0).mean(), 1e-9))
    w = np.zeros(x.shape[1], dtype=x.dtype)
    ahead = w
    rate = 0.25 / max(balance.max(), 1.0)
    for step in range(steps):
        slack = np.maximum(1 - labels * (x @ ahead), 0)
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (balance * labels * slack).astype(x.dtype) / len(x))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w
