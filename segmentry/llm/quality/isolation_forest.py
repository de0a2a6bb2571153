"""An isolation forest (Liu, Ting and Zhou, 2008): points that random splits isolate early are anomalous."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(n_points: int) -> float:
    """Return the average path length in a random tree built on ``n_points`` points."""
    return (
        2 * (math.log(n_points - 1) + np.euler_gamma - (n_points - 1) / n_points)
        if n_points > 2
        else max(n_points - 1.0, 0.0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as arrays, with one row per tree and nodes in binary heap order.

    An internal node splits one ``feature`` at ``split``; ``low`` and ``high`` give that feature's range over the node's
    training points. A leaf has feature -1 and stores the expected ``remaining`` path length of its points.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    remaining: np.ndarray
    tree_points: int

    @classmethod
    def fit(
        cls, points: np.ndarray, trees: int = 200, tree_points: int = 256, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on its own random subsample of at most ``tree_points`` rows."""
        rng = np.random.default_rng(seed)
        tree_points = min(tree_points, len(points))
        n_nodes = 2 ** (math.ceil(math.log2(max(tree_points, 2))) + 1) - 1
        feature, (split, low, high, remaining) = np.full(
            (trees, n_nodes), -1
        ), np.zeros((4, trees, n_nodes))
        for tree in range(trees):
            stack = [(0, points[rng.choice(len(points), tree_points, replace=False)])]
            while stack:
                node, samples = stack.pop()
                if len(samples) < 2 or 2 * node + 1 >= n_nodes:
                    remaining[tree, node] = average_path_length(len(samples))
                    continue
                idx = (tree, node)
                feature[idx] = rng.integers(points.shape[1])
                values = samples[:, feature[idx]]
                low[idx], high[idx] = values.min(), values.max()
                split[idx] = rng.uniform(low[idx], high[idx])
                stack += [
                    (2 * node + 1, samples[values <= split[idx]]),
                    (2 * node + 2, samples[values > split[idx]]),
                ]
        return cls(feature, split, low, high, remaining, tree_points)

    def scores(self, points: np.ndarray, resolution: float) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where about 0.5 or less is normal.

        The points are treated as unseen. Had a point outside a node's range been in the training data, the split could
        have fallen in the gap and isolated it immediately, so path lengths are discounted by that probability. Ranges
        are widened by ``resolution``, so a negligible deviation from a constant feature does not isolate a point.
        """
        rows = np.arange(len(points))
        path_lengths = np.zeros(len(points))
        for tree, feature in enumerate(self.feature):
            node = np.zeros(len(points), np.int64)
            reach_prob = np.ones(len(points))
            while reach_prob.any():
                is_internal = feature[node] >= 0
                values = points[rows, feature[node]]
                low = self.low[tree][node]
                high = self.high[tree][node]
                path_lengths += reach_prob * np.where(
                    is_internal, 1, self.remaining[tree][node]
                )
                span = high - low + resolution
                gap = np.maximum(np.maximum(low - values, values - high), 0)
                reach_prob *= is_internal * span / (span + gap)
                node = np.where(
                    is_internal, 2 * node + 1 + (values > self.split[tree][node]), node
                )
        return 2 ** (
            -path_lengths
            / len(self.feature)
            / max(average_path_length(self.tree_points), 1)
        )
