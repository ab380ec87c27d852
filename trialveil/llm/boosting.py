"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

MAX_BINS = 256


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_weight`` is the minimum sum of Hessians in a leaf."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in which node ``i`` has children ``2i + 1``, ``2i + 2``.

    A sample goes right when its ``feature`` value exceeds ``threshold``. Unsplit nodes have an
    infinite threshold. ``leaf`` holds each leaf's contribution to the log-odds.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, traversing all trees level by level."""
        n_trees, n_internal = self.feature.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                features[rows, self.feature[trees, node]] > self.threshold[trees, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.bias + self.leaf[trees, node - n_internal].sum(axis=1))

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> Forest:
        fields = json.loads(text)
        return cls(
            fields.pop("bias"),
            **{name: np.array(value) for name, value in fields.items()},
        )


def fit_forest(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees with logistic loss on labels in [0, 1]. With no rows, the model predicts 0.5."""
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(bin_edges, features.T)]
    )
    thresholds = np.full((len(bin_edges), MAX_BINS), np.inf)
    for row, edges in zip(thresholds, bin_edges):
        row[: len(edges)] = edges

    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), bias)
    trees = []
    for _ in range(params.n_trees):
        probs = _sigmoid(log_odds)
        gradient, hessian = probs - labels, probs * (1 - probs)
        feature, split_bin, leaf_indices = _grow_tree(bins, gradient, hessian, params)
        sums = [
            np.bincount(leaf_indices, stat, 2**params.depth)
            for stat in (gradient, hessian)
        ]
        leaf_values = -params.learning_rate * sums[0] / (sums[1] + params.l2)
        log_odds += leaf_values[leaf_indices]
        trees.append((feature, thresholds[feature, split_bin], leaf_values))
    return Forest(bias, *map(np.array, zip(*trees)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent observed values."""
    values, counts = np.unique(column.astype(np.float64), return_counts=True)
    midpoints = (values[1:] + values[:-1]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    quantile = np.cumsum(counts[:-1]) * MAX_BINS // len(column)
    return midpoints[np.diff(quantile, prepend=0) > 0]


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each node's feature and last left bin, and each row's leaf."""
    rows = np.arange(bins.shape[1])
    node = np.zeros(len(rows), np.int64)
    levels = []
    for level in range(params.depth):
        n_nodes = 2**level
        histograms = np.zeros((2, n_nodes, len(bins), MAX_BINS))
        node_offsets = node * MAX_BINS
        for feature_index, column in enumerate(bins):
            flat_bins = node_offsets + column
            for histogram, stat in zip(histograms, (gradient, hessian)):
                sums = np.bincount(flat_bins, stat, n_nodes * MAX_BINS)
                histogram[:, feature_index] = sums.reshape(n_nodes, MAX_BINS)
        feature, split_bin = _find_best_splits(histograms, params)
        node = 2 * node + (bins[feature[node], rows] > split_bin[node])
        levels.append((feature, split_bin))
    return *map(np.concatenate, zip(*levels)), node


def _find_best_splits(
    histograms: np.ndarray, params: BoostingParams
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's highest-gain split. Ties across empty bins resolve to the middle edge."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2)

    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left
    is_valid_split = np.minimum(left[1], right[1]) >= params.min_weight
    gains = np.where(is_valid_split, score(left) + score(right) - score(parent), 0)

    feature = gains.max(axis=2).argmax(axis=1)
    gain = gains[np.arange(len(gains)), feature]
    first = gain.argmax(axis=1)
    last = MAX_BINS - 1 - gain[:, ::-1].argmax(axis=1)
    middle = (first + last) // 2
    best_bin = np.where(
        gain[np.arange(len(gain)), middle] == gain.max(axis=1), middle, first
    )
    return feature, np.where(gain.max(axis=1) > 0, best_bin, MAX_BINS - 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
