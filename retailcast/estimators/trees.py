"""Regression trees for a single series. MLlib trains one model per call, not one per group."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from retailcast.settings import Boosting


class Tree(NamedTuple):
    """A regression tree stored as parallel node arrays, with the root at index 0.

    A sample goes to node ``child``, or to ``child + 1`` if its ``feature`` exceeds
    ``threshold``. A leaf is its own child and has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample (column) of ``features``."""
        samples = np.arange(features.shape[1])
        node = np.zeros_like(samples)
        while (self.child[node] != node).any():
            node = self.child[node] + (
                features[self.feature[node], samples] > self.threshold[node]
            )
        return self.value[node]


def _grow_tree(
    features: np.ndarray, order: np.ndarray, target: np.ndarray, max_depth: int
) -> Tree:
    """Grow a tree level by level, using exact greedy splits that minimise squared error.

    ``order`` holds the training sample indices sorted by each feature, ascending. It is regrouped
    by node after each level, so a node occupies the same slice for every feature.
    """
    feature_ids = np.arange(len(features))[:, None]
    sizes = np.array([order.shape[1]])
    first_id = 0
    levels = []
    min_gain = (1e-12 * np.abs(target).max()) ** 2 * len(target)
    while len(sizes):
        node_ids = first_id + np.arange(len(sizes))
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(target[order[0]], starts) / sizes
        if len(levels) == max_depth:
            levels.append(
                (0 * node_ids, np.full(len(node_ids), np.inf), node_ids, means)
            )
            break
        node = np.repeat(np.arange(len(sizes)), sizes)
        n_left = np.arange(len(node)) - starts[node] + 1
        n_right = sizes[node] - n_left
        values = features.take(order + feature_ids * features.shape[1])
        gains = np.cumsum(target.take(order) - means[node], axis=1) ** 2
        gains *= (n_right > 0) * sizes[node] / (n_left * np.maximum(n_right, 1))
        gains[:, :-1] *= values[:, :-1] < values[:, 1:]

        best_gains = gains.max(axis=0)
        gain = np.maximum.reduceat(best_gains, starts)
        split_idx = np.maximum.reduceat(
            np.arange(len(node)) * (best_gains == gain[node]), starts
        )
        feature = gains[:, split_idx].argmax(axis=0)
        is_split = gain > min_gain
        midpoint = (
            values[feature, split_idx] + values[feature, split_idx + is_split]
        ) / 2
        threshold = np.where(is_split, midpoint, np.inf)
        child_offset = 2 * (np.cumsum(is_split) - is_split)
        first_id += len(sizes)
        child = np.where(is_split, first_id + child_offset, node_ids)
        levels.append((feature, threshold, child, means))

        order = order[:, is_split[node]]
        node = node[is_split[node]]
        samples = order[0]
        next_node = np.zeros(len(target), dtype=np.min_scalar_type(2 * len(sizes)))
        next_node[samples] = child_offset[node] + (
            features[feature[node], samples] > threshold[node]
        )
        sizes = np.bincount(next_node[samples])
        if len(levels) == max_depth:
            order = order[:1]
        permutation = np.argsort(next_node.take(order), axis=1, kind="stable")
        order = order.take(permutation + feature_ids[: len(order)] * order.shape[1])
    return Tree(*(np.concatenate(arrays) for arrays in zip(*levels)))


def fit_boosted_trees(
    features: np.ndarray, target: np.ndarray, settings: Boosting
) -> Iterator[Tree]:
    """Yield gradient-boosted trees (Friedman, 2001) whose predictions sum to the forecast.

    Boosting starts from the target mean and is deterministic. ``features`` has one row per feature.
    """
    order = np.argsort(features, axis=1, kind="stable")
    offset = target.mean()
    residuals = target - offset
    for _ in range(settings.n_rounds):
        tree = _grow_tree(features, order, residuals, settings.max_depth)
        residuals = residuals - settings.learning_rate * tree.predict(features)
        yield tree._replace(value=offset + settings.learning_rate * tree.value)
        offset = 0.0
