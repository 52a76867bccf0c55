"""A small logistic regression for classifiers that are fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Coefficients, the constant last, of a ridge-penalised logistic regression (Newton's
    method). Without rows of both labels, the constant alone gives the share of ones."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(float)
    w = np.ones(len(x)) if weights is None else weights
    beta = np.zeros(x.shape[1])
    share = (float((w * labels).sum()) + 0.5) / (float(w.sum()) + 1.0)
    beta[-1] = np.log(share / (1 - share))
    if len(np.unique(labels)) < 2:
        return beta
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = probability(features, beta)
        gradient = x.T @ (w * (labels - p)) - penalty * beta
        hessian = (x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def probability(features: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(features @ beta[:-1] + beta[-1], -30, 30)))
