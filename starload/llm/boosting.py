"""Gradient-boosted trees for binary classification, and probability calibration."""

from dataclasses import dataclass

import numpy as np

# Features are small counts and flags; larger values are clipped to the last bin.
_NUM_BINS = 64
_RATE, _SHRINKAGE = 0.3, 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 5
    ) -> "BoostedTrees":
        """Fit the ensemble, growing each tree level-wise as a Newton step on the logistic loss."""
        samples = np.minimum(samples, _NUM_BINS - 1)
        num_splits = (1 << depth) - 1
        features, thresholds = np.zeros((2, trees, num_splits), np.int64)
        leaves = np.zeros((trees, num_splits + 1))
        margins = np.zeros(len(samples))
        for tree in range(trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for level in range(depth):
                feature, threshold = _find_best_splits(
                    samples, nodes, 1 << level, residuals, hessians
                )
                level_slice = slice((1 << level) - 1, (2 << level) - 1)
                features[tree, level_slice], thresholds[tree, level_slice] = (
                    feature,
                    threshold,
                )
                nodes = 2 * nodes + (
                    samples[np.arange(len(samples)), feature[nodes]] > threshold[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, v, num_splits + 1) for v in (residuals, hessians)
            )
            leaves[tree] = _RATE * residual_sum / (hessian_sum + _SHRINKAGE)
            margins += leaves[tree, nodes]
        return cls(features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample."""
        samples, (num_trees, num_splits) = (
            np.minimum(samples, _NUM_BINS - 1),
            self.features.shape,
        )
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


def _find_best_splits(
    samples: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the feature and threshold with the highest gain for each node, using histograms."""
    gains = np.empty((num_nodes, samples.shape[1], _NUM_BINS))
    for feature, values in enumerate(samples.T):
        bins = nodes * _NUM_BINS + values
        cum_residual, cum_hessian = (
            np.bincount(bins, weights, num_nodes * _NUM_BINS)
            .reshape(num_nodes, _NUM_BINS)
            .cumsum(axis=1)
            for weights in (residuals, hessians)
        )
        right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
            cum_hessian[:, -1:] - cum_hessian + _SHRINKAGE
        )
        gains[:, feature] = cum_residual**2 / (cum_hessian + _SHRINKAGE) + right_gain
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities) - coefficients
        )
    return coefficients


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision`` on held-out data, or inf."""
    for threshold in np.linspace(0.5, 1, 51):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf
