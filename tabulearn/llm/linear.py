"""Hashed byte n-gram features and logistic regression for bounded samples of labelled rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabulearn.llm.batches import get_binary_buffers, offsets_to_row_indices

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_ngrams(
    values: pa.Array, size: int, bits: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``bits``-bit hash of every ``size``-byte n-gram in each value."""
    data, offsets = get_binary_buffers(values)
    rows = offsets_to_row_indices(offsets)
    n_windows = max(len(data) - size + 1, 0)
    hashes = np.full(n_windows, (seed * 256 + size) << 16, np.uint32)
    for shift in range(size):
        hashes ^= hashes >> np.uint32(15)
        hashes += data[shift : shift + n_windows]
        hashes *= _HASH_MULTIPLIER
    is_within_row = rows[:n_windows] == rows[size - 1 :]
    return rows[:n_windows][is_within_row], hashes[is_within_row] >> np.uint32(
        32 - bits
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    def log_odds(self, features) -> np.ndarray:
        return (features @ self.weights).astype(np.float64) + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features,
    labels: np.ndarray,
    penalty: float,
    sample_weights=1.0,
    prior_weight: float = 0.0,
) -> LinearModel:
    """Fit logistic regression on dense or sparse features by minimising the summed log loss.

    Each weight has an L2 penalty of ``penalty / 2`` times its squared distance from
    ``prior_weight``. A small penalty on the intercept keeps it finite when one class is absent.
    """
    transposed = features.transpose()
    prior = np.append(np.full(features.shape[1], prior_weight), 0.0)
    l2_strength = np.append(np.full(features.shape[1], penalty), 0.01)

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(params[:-1].astype(np.float32), float(params[-1]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = build_model(params).log_odds(features)
        errors = sample_weights * (sigmoid(log_odds) - labels)
        loss = np.sum(sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds))
        l2_gradient = l2_strength * (params - prior)
        gradient = np.append(transposed @ errors.astype(np.float32), errors.sum())
        return loss + l2_gradient @ (params - prior) / 2, gradient + l2_gradient

    return build_model(_minimise_lbfgs(loss_and_gradient, prior))


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise the objective using L-BFGS with a backtracking line search.

    Following standard notation, ``s`` is a change in parameters and ``y`` the change in gradient.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1.0)
        for (s, y), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + (alpha - y @ direction / (s @ y)) * s

        for step in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(params + step * direction)
            if new_loss <= loss + 1e-4 * step * (gradient @ direction):
                break
        else:
            return params
        if direction @ (new_gradient - gradient) > 0:
            history.append((step * direction, new_gradient - gradient))
        has_converged = loss - new_loss <= _TOLERANCE * max(loss, 1.0)
        params = params + step * direction
        loss = new_loss
        gradient = new_gradient
        if has_converged:
            break
    return params
