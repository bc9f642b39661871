"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `l2` regularises leaf values; `min_weight` is the minimum leaf hessian."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_weight: float = 0.25


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, with nodes in heap order.

    Node `i` routes a sample to `2i + 2` if its feature exceeds the threshold, else to `2i + 1`.
    Nodes without a split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def from_lists(
        cls, prior: float, features: list, thresholds: list, leaves: list
    ) -> "Forest":
        """Build a forest from nested lists. Empty lists produce a forest with no trees."""
        shape = len(leaves), -1 if leaves else 0
        splits = np.array(features, np.intp).reshape(shape), np.reshape(
            thresholds, shape
        )
        return cls(prior, *splits, np.reshape(leaves, shape))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, vectorising each level over all samples and trees."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - num_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Minimise logistic loss with Newton steps. Empty input gives an empty forest predicting 0.5."""
    num_trees = params.trees if len(samples) else 0
    num_internal = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((num_trees, num_internal), np.intp),
        thresholds=np.full((num_trees, num_internal), np.inf),
        leaves=np.zeros((num_trees, num_internal + 1)),
    )
    bin_edges = np.stack(
        [_compute_bin_edges(values, params.bins) for values in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, samples.T)]
    )
    margin = np.full(len(samples), forest.prior)
    for tree in range(num_trees):
        probs = _sigmoid(margin)
        residual, hessian = labels - probs, probs * (1 - probs)
        node = np.zeros(len(samples), np.intp)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, 2**level, residual, hessian, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes] = feature
            forest.thresholds[tree, level_nodes] = bin_edges[feature, split_bin]
            node = 2 * node + (
                binned[feature[node], np.arange(len(samples))] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, values, num_internal + 1)
            for values in (residual, hessian)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.l2)
        )
        margin += forest.leaves[tree, node]
    return forest


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints of adjacent values at quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    midpoints = (sorted_values[:-1] + sorted_values[1:]) / 2
    gap_indices = np.argsort(-np.diff(sorted_values), kind="stable")[: num_bins // 4]
    num_quantiles = num_bins - num_bins // 4
    quantile_indices = (np.arange(1, num_quantiles) * len(midpoints) // num_quantiles)[
        : num_quantiles * len(midpoints)
    ]
    edges = np.unique(midpoints[np.concatenate([quantile_indices, gap_indices])])
    return np.append(edges, np.full(num_bins - len(edges), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    num_bins = params.bins
    histogram_indices = binned + node * num_bins

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
            for row in histogram_indices
        ]
        left = np.stack(histograms, axis=1).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    (left_residual, right_residual), (left_hessian, right_hessian) = compute_split_sums(
        residual
    ), compute_split_sums(hessian)
    score = left_residual**2 / (left_hessian + params.l2) + right_residual**2 / (
        right_hessian + params.l2
    )
    is_valid = np.minimum(left_hessian, right_hessian) >= params.min_weight
    gain = np.where(is_valid, score - score[:, :, -1:], 0).reshape(num_nodes, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), num_bins - 1), num_bins
    )
