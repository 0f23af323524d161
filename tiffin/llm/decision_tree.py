"""A binary decision tree classifier, trained on in-memory data using Gini impurity."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node: rows with ``feature <= threshold`` go to ``below``, the rest to ``above``."""

    feature: int
    threshold: float
    below: "Tree"
    above: "Tree"


type Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_samples_leaf: int = 3
) -> Tree:
    """Fit a tree to boolean ``labels``, with at least ``min_samples_leaf`` rows on each side of a split.

    Ties between splits are broken by the lowest feature index.
    """
    positives = int(labels.sum())
    candidates = [
        (round(split[0], 9), feature, split[1])
        for feature, values in enumerate(features.T)
        if depth
        and 0 < positives < len(labels)
        and (split := _find_best_split(values, labels, min_samples_leaf))
    ]
    if not candidates:
        return 2 * positives >= len(labels)
    _, feature, threshold = min(candidates)
    is_below = features[:, feature] <= threshold
    below, above = (
        fit_tree(features[mask], labels[mask], depth - 1, min_samples_leaf)
        for mask in (is_below, ~is_below)
    )
    return below if below == above else Split(feature, threshold, below, above)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    labels = np.empty(len(features), bool)
    is_below = features[:, tree.feature] <= tree.threshold
    labels[is_below] = predict(tree.below, features[is_below])
    labels[~is_below] = predict(tree.above, features[~is_below])
    return labels


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the best split on ``values``, or None if no split is valid."""
    order = np.argsort(values)
    values = values[order]
    positives = np.cumsum(labels[order])
    splits = np.flatnonzero(np.diff(values))
    splits = splits[
        (splits + 1 >= min_samples_leaf)
        & (splits + 1 <= len(values) - min_samples_leaf)
    ]
    if not len(splits):
        return None
    children = (positives[splits], splits + 1), (
        positives[-1] - positives[splits],
        len(values) - splits - 1,
    )
    impurity = sum(
        num_positive * (1 - num_positive / size) for num_positive, size in children
    )
    best_index = splits[impurity.argmin()]
    return float(impurity.min()), float(values[best_index] + values[best_index + 1]) / 2
