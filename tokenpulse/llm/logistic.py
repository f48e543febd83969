"""Logistic regression on sparse rows, for models small enough to fit on the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_sparse(slots: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int,
               steps: int = 80, rate: float = 0.5, decay: float = 1e-5) -> np.ndarray:
    """Weights of ``size`` slots and a last bias, fitted by AdaGrad on all rows at once.

    Row ``i`` holds the entries from ``starts[i]`` up to the next start. Both
    classes carry the same total weight, so a rare class is not drowned.
    """
    weights, squares = np.zeros(size + 1), np.full(size + 1, 1e-8)
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(slots))))
    positive = labels == 1
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    for _ in range(steps):
        logits = np.bincount(row, weights=values * weights[slots], minlength=len(starts)) + weights[-1]
        error = (sigmoid(logits) - labels) * share
        gradient = np.bincount(slots, weights=values * error[row], minlength=size + 1) + decay * weights
        gradient[-1] = error.sum()
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities (Platt scaling, Newton steps).

    Labels are softened by the class counts, so separable scores stay finite.
    """
    positive = labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    fit = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ fit)
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2)
        fit -= np.clip(np.linalg.solve(hessian, x.T @ (p - target)), -5, 5)
    return float(fit[0]), float(fit[1])
