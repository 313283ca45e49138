"""Gradient-boosted trees of depth two for small tables of numeric features."""

from __future__ import annotations

import numpy as np

ROUNDS, RATE = 60, 0.3


def _best_split(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The (feature, threshold) whose two sides gain most from a step of their own."""
    best = (0.0, 0, np.inf)
    for feature in range(x.shape[1]):
        for threshold in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= threshold
            gain = sum(gradient[side].sum() ** 2 / (weight[side].sum() + 1) for side in (left, ~left))
            if gain > best[0]:
                best = (gain, feature, threshold)
    return best[1:]


def fit_trees(x: np.ndarray, y: np.ndarray) -> list[tuple]:
    """Trees as (root split, left split, right split, four leaf values), fitted to labels 0 and 1."""
    trees, score = [], np.zeros(len(y))
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = y - chance, chance * (1 - chance)
        root = _best_split(x, gradient, weight)
        left = x[:, root[0]] <= root[1]
        splits = [_best_split(x[side], gradient[side], weight[side]) for side in (left, ~left)]
        leaf = _leaves(x, root, *splits)
        steps = np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1)
        trees.append((root, *splits, RATE * steps))
        score += RATE * steps[leaf]
    return trees


def _leaves(x: np.ndarray, root: tuple, left: tuple, right: tuple) -> np.ndarray:
    goes_right = x[:, root[0]] > root[1]
    below = np.where(goes_right, x[:, right[0]] > right[1], x[:, left[0]] > left[1])
    return 2 * goes_right + below


def probability(trees: list[tuple], x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum(steps[_leaves(x, *splits)] for *splits, steps in trees)))
