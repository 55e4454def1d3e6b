"""Logistic regression on a small table, by Newton steps."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus ``penalty`` times half their squares."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        given = sigmoid(features @ weights)
        slope = features.T @ (labels - given) / len(labels) - penalty * weights
        bend = (features * (given * (1.0 - given))[:, None]).T @ features / len(labels)
        weights = weights + np.linalg.solve(bend + penalty * np.eye(len(weights)), slope)
    return weights
