"""Labelled samples of bounded size, and logistic models fitted on them in the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """`docs` with the columns of `labels`, for at most `most` labelled ids, chosen by their hash.

    The labels that are sent to all tasks are no more than `most` rows.
    """
    chosen = labels.dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(chosen), id_col)


@dataclass
class Sparse:
    """A matrix by its non-zero entries."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def turned_times(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * rows[self.row], self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ridge(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 12) -> np.ndarray:
    """Weights of the columns of `x` and an intercept after them that fit `y` (0 or 1), by Newton's method.

    ridge: penalty on the mean loss per row, also on the intercept, where it is slight.
    """
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6) * max(len(y), 1)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        found = sigmoid(x @ weights)
        slope = x.T @ (found - y) + penalty * weights
        curve = (x.T * (found * (1 - found))) @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_lasso(x: Sparse, y: np.ndarray, lasso: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights, most of them 0, and intercept that fit `y` (0 or 1), by accelerated proximal gradient steps.

    lasso: penalty on the mean loss per row; the intercept has none.
    """
    n = max(len(y), 1)
    weights, base = np.zeros(x.shape[1]), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    curve = 0.25 * (np.bincount(x.row, x.value**2, x.shape[0]).max(initial=0) + 1)
    fast, fast_base, pace = weights, base, 1.0
    for _ in range(steps):
        slope = (sigmoid(x.times(fast) + fast_base) - y) / n
        moved = fast - x.turned_times(slope) / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - lasso / curve, 0)
        new_base = fast_base - slope.sum() / curve
        if (new - weights) @ (fast - new) > 0:  # the momentum leads astray
            pace = 1.0
        after = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        push = (pace - 1) / after
        fast, fast_base = new + push * (new - weights), new_base + push * (new_base - base)
        weights, base, pace = new, new_base, after
    return weights, base
