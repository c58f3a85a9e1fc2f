"""Small logistic models fitted with numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 300) -> np.ndarray:
    """Weights, the last one constant, that minimise mean log loss plus ``penalty`` times half their
    squared length.  Labels may be probabilities.  Accelerated gradient steps."""
    if not len(labels):
        return np.zeros(features.shape[1] + 1)
    # the largest curvature of the loss, by power iteration
    direction = np.ones(features.shape[1], np.float32)
    for _ in range(20):
        direction = features.T @ (features @ direction)
        size = float(np.linalg.norm(direction)) or 1.0
        direction /= size
    step = 1 / (0.25 * (size / len(labels) + 1) + penalty)
    weights = ahead = np.zeros(features.shape[1] + 1)
    for i in range(rounds):
        error = sigmoid(features @ ahead[:-1].astype(np.float32) + ahead[-1]) - labels
        slope = np.append(error.astype(np.float32) @ features, error.sum()) / len(labels)
        slope[:-1] += penalty * ahead[:-1]
        last, weights = weights, ahead - step * slope
        ahead = weights + i / (i + 3) * (weights - last)
    return weights


def fit_few(features: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 25) -> np.ndarray:
    """The same for up to some hundred features, by Newton's method: exact even for rare ones."""
    x = np.column_stack((features, np.ones(len(features), features.dtype)))
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty * max(len(x), 1))
    ridge[-1] = 1e-6
    for _ in range(rounds if len(x) else 0):
        p = sigmoid(x @ weights.astype(x.dtype))
        curvature = (x.T @ (x * (p * (1 - p))[:, None].astype(x.dtype))).astype(float) + np.diag(ridge + 1e-6)
        step = np.linalg.solve(curvature, (labels - p) @ x - ridge * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-3:
            break
    return weights


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into log odds, from rows the model has not seen."""
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    slope, intercept = fit_few(scores[:, None].astype(float), labels, penalty=1e-3)
    return float(slope), float(intercept)
