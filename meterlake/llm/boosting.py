"""Histogram-based gradient-boosted decision trees for binary classification."""

from dataclasses import dataclass

import numpy as np

_HISTOGRAM_BINS = 32


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (samples[row, self.features[tree, node]] > self.cuts[tree, node])
            )
        return sigmoid(self.leaves[tree, node - num_internal_nodes].sum(axis=1))


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit an ensemble by minimizing logistic loss with Newton steps, growing trees level-wise."""
    num_samples, num_features = samples.shape
    bin_edges = np.quantile(
        samples,
        np.arange(1, _HISTOGRAM_BINS + 1) / _HISTOGRAM_BINS,
        axis=0,
        method="lower",
    ).T
    binned = np.stack(
        [np.searchsorted(bin_edges[f], samples[:, f]) for f in range(num_features)],
        axis=1,
    )
    flat_bins = binned + np.arange(num_features) * _HISTOGRAM_BINS
    features = np.zeros((num_trees, 2**depth - 1), np.int64)
    thresholds = np.zeros((num_trees, 2**depth - 1))
    leaves = np.zeros((num_trees, 2**depth))
    logits = np.zeros(num_samples)

    for tree in range(num_trees):
        probs = sigmoid(logits)
        neg_grad, hess = labels - probs, probs * (1 - probs)
        hist_weights, node = [
            np.repeat(values, num_features) for values in (neg_grad, hess)
        ], np.zeros(num_samples, np.int64)
        for level in range(depth):
            num_nodes = 2**level
            hist_indices = (
                flat_bins + (node * num_features * _HISTOGRAM_BINS)[:, None]
            ).ravel()
            cum_grad, cum_hess = (
                np.bincount(
                    hist_indices, weights, num_nodes * num_features * _HISTOGRAM_BINS
                )
                .reshape(num_nodes, num_features, -1)
                .cumsum(2)
                for weights in hist_weights
            )
            gain = cum_grad**2 / (cum_hess + l2_penalty)
            gain += (cum_grad[..., -1:] - cum_grad) ** 2 / (
                cum_hess[..., -1:] - cum_hess + l2_penalty
            )
            split_feature, split_bin = np.divmod(
                gain.reshape(num_nodes, -1).argmax(axis=1), _HISTOGRAM_BINS
            )
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = split_feature
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            node = 2 * node + (
                binned[np.arange(num_samples), split_feature[node]] > split_bin[node]
            )
        newton_step = np.bincount(node, neg_grad, 2**depth) / (
            np.bincount(node, hess, 2**depth) + l2_penalty
        )
        leaves[tree] = learning_rate * newton_step
        logits += leaves[tree][node]
    return BoostedTrees(features, thresholds, leaves)
