"""A small gradient-boosted tree classifier for numeric features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.3


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> tuple:
    """(feature, threshold, lower branch, upper branch), or the value of a leaf."""
    value = gradient.sum() / (weight.sum() + 1.0)
    best = (1e-6, None)
    if depth and len(x) > 20:
        base = gradient.sum() ** 2 / (weight.sum() + 1.0)
        for feature in range(x.shape[1]):
            for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0.05, 0.95, 19))):
                low = x[:, feature] <= threshold
                g, w = gradient[low].sum(), weight[low].sum()
                gain = g ** 2 / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0) - base
                if gain > best[0] and 5 <= low.sum() <= len(x) - 5:
                    best = (gain, (feature, float(threshold), low))
    if best[1] is None:
        return (float(RATE * value),)
    feature, threshold, low = best[1]
    return feature, threshold, _grow(x[low], gradient[low], weight[low], depth - 1), _grow(x[~low], gradient[~low], weight[~low], depth - 1)


def _leaf(tree: tuple, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    feature, threshold, low, high = tree
    return np.where(x[:, feature] <= threshold, _leaf(low, x), _leaf(high, x))


def fit_trees(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Trees whose summed leaves are the log-odds of ``y`` (0 or 1), by second-order boosting of the logistic loss."""
    trees, odds = [], np.zeros(len(x))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, y - p, p * (1 - p), DEPTH))
        odds += _leaf(trees[-1], x)
    return trees


def log_odds(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    return sum((_leaf(tree, x) for tree in trees), np.zeros(len(x)))
