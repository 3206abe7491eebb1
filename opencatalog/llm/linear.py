"""Logistic regression on a bounded sample, fitted on Spark's driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 25) -> np.ndarray:
    """Weights of the columns and, last, the constant, by Newton's method; ``labels`` may lie between 0 and 1."""
    x = np.concatenate([rows, np.ones((len(rows), 1))], axis=1)
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = logistic(x @ weights)
        step = np.linalg.solve(
            (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * weights
        )
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
