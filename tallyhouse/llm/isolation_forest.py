"""Isolation forests (Liu, Ting and Zhou, 2008): samples isolated by few random splits are anomalies."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array; the children of node `n` are `2n` and `2n + 1`.

    For each node, `sizes` holds the training sample count, `features` the split feature and `cuts` the split
    threshold, drawn uniformly between that feature's minimum (`lows`) and maximum (`highs`) over those samples.
    """

    sizes: np.ndarray
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, num_trees: int, samples_per_tree: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        samples_per_tree = min(samples_per_tree, len(samples))
        inner_nodes = 2 ** math.ceil(math.log2(max(samples_per_tree, 2)))
        forest = cls(
            *np.zeros((2, num_trees, 2 * inner_nodes), np.int32),
            *np.zeros((3, num_trees, 2 * inner_nodes))
        )
        for tree in range(num_trees):
            stack = [
                (1, samples[rng.choice(len(samples), samples_per_tree, replace=False)])
            ]
            while stack:
                node, subset = stack.pop()
                forest.sizes[tree, node] = len(subset)
                if len(subset) > 1 and node < inner_nodes:
                    feature = forest.features[tree, node] = rng.integers(
                        samples.shape[1]
                    )
                    values = subset[:, feature]
                    low, high = forest.lows[tree, node], forest.highs[tree, node] = (
                        values.min(),
                        values.max(),
                    )
                    threshold = forest.cuts[tree, node] = rng.uniform(low, high)
                    stack += [
                        (2 * node, subset[values <= threshold]),
                        (2 * node + 1, subset[values > threshold]),
                    ]
        return forest

    def anomaly_scores(self, samples: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1. The score is 0.5 for an average path length, or if fit on under two samples."""
        if self.sizes[0, 1] < 2:
            return np.full(len(samples), 0.5)
        return 2 ** (
            -self.path_lengths(samples).mean(axis=1)
            / _average_path_length(self.sizes[0, 1])
        )

    def path_lengths(self, samples: np.ndarray) -> np.ndarray:
        """Return the number of splits needed to isolate each sample in each tree.

        A sample outside a node's range would have widened it, and been isolated there with probability equal to the
        fraction of the range it adds. Using the expected path length ranks far outliers above the training extremes.
        """
        trees = np.arange(len(self.sizes))
        nodes = np.ones((len(samples), len(trees)), np.int64)
        lengths = np.zeros(nodes.shape)
        reach_prob = np.ones(nodes.shape)
        for _ in range(int(math.log2(self.sizes.shape[1])) - 1):
            has_split = self.sizes[trees, nodes] > 1
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            lows = self.lows[trees, nodes]
            highs = self.highs[trees, nodes]
            spans = np.maximum(highs, values) - np.minimum(lows, values)
            lengths += reach_prob * has_split
            reach_prob *= np.divide(
                highs - lows,
                spans,
                out=np.ones(nodes.shape),
                where=has_split & (spans > 0),
            )
            nodes = np.where(
                has_split, 2 * nodes + (values > self.cuts[trees, nodes]), nodes
            )
        return lengths + reach_prob * _average_path_length(self.sizes[trees, nodes])


def _average_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the average number of further splits needed to isolate a sample in nodes of the given sizes."""
    n = np.maximum(sizes, 2)
    return np.where(
        sizes > 2, 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n), sizes == 2
    )
