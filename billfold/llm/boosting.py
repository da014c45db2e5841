"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. `penalty` is the L2 regularization strength for leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.25
    penalty: float = 1.0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row, where node n has children 2n + 1 and 2n + 2.

    Values above the threshold go to the right child. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability. Traversal is vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        row = np.arange(len(samples))[:, np.newaxis]
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return sigmoid(self.base + self.leaves[tree, node - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, weights: np.ndarray, params: BoostingParams
) -> Forest:
    """Fit the trees by minimizing weighted log loss with Newton steps. With no samples, the model predicts 0.5."""
    n_splits = 2**params.depth - 1
    features = np.zeros((params.trees, n_splits), np.intp)
    thresholds = np.full((params.trees, n_splits), np.inf)
    leaves = np.zeros((params.trees, n_splits + 1))
    if not len(labels):
        return Forest(0.0, features, thresholds, leaves)

    weights = weights / weights.mean()
    base_logit = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            col_edges.searchsorted(column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    logits = np.full(len(labels), base_logit)
    row = np.arange(len(labels))
    for tree in range(params.trees):
        predicted = sigmoid(logits)
        gradient, hessian = weights * (predicted - labels), weights * predicted * (
            1 - predicted
        )
        node = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _best_splits(
                binned, node, n_nodes, gradient, hessian, params
            )
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], row] > split_bin[node])
        grad_sum, hess_sum = (
            np.bincount(node, stat, n_splits + 1) for stat in (gradient, hessian)
        )
        leaves[tree] = -params.learning_rate * grad_sum / (hess_sum + params.penalty)
        logits += leaves[tree, node]
    return Forest(base_logit, features, thresholds, leaves)


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each midway between the bin's maximum and the next larger value."""
    sorted_values = np.append(np.sort(column), np.inf)
    bin_maxima = sorted_values[(np.arange(1, n_bins + 1) * len(column) - 1) // n_bins]
    return (
        bin_maxima + sorted_values[sorted_values.searchsorted(bin_maxima, "right")]
    ) / 2


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and highest left-child bin for each node in a level. The last bin means no split."""
    hist_indices = node * params.bins + binned
    hist_size = n_nodes * params.bins
    cum_grad, cum_hess = (
        np.stack(
            [
                np.bincount(idx, stat, hist_size).reshape(n_nodes, -1)
                for idx in hist_indices
            ],
            axis=1,
        ).cumsum(axis=2)
        for stat in (gradient, hessian)
    )
    left_score = cum_grad**2 / (cum_hess + params.penalty)
    right_score = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + params.penalty
    )
    return np.divmod(
        (left_score + right_score).reshape(n_nodes, -1).argmax(axis=1), params.bins
    )
