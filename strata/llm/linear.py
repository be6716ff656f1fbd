"""Linear classifiers trained on a bounded number of examples in memory."""

from __future__ import annotations

import numpy as np


def linear_svm(x: np.ndarray, positive: np.ndarray, cost: float = 100.0, steps: int = 400) -> np.ndarray:
    """Weights, the last one for a constant, that separate ``positive`` rows from the others.

    Minimises half the squared weights plus ``cost`` times the mean squared
    hinge loss, where both classes count alike, by accelerated gradient steps.
    Rows of ``x`` should be no longer than 1.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        slope = ahead - 2 * cost * ((share * y * short) @ x)
        new = ahead - slope / (1 + 4 * cost)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights
