"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat NumPy arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Node arrays for all trees. A row goes `right` if its `feature` exceeds `threshold`; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is level by level, vectorized over rows and trees."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_right = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = np.where(goes_right, self.right[nodes], self.left[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class Booster:
    """Trains a `TreeEnsemble` using Newton steps on the logistic loss and histogram-based split finding."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.15
    min_leaf_rows: int = 5
    min_gain: float = 4.0

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        monotone_constraints: Sequence[int],
    ) -> TreeEnsemble:
        """Fit to 0/1 `labels`. Predictions are non-decreasing in features constrained to 1, non-increasing for -1.

        With no training rows the model always predicts 0.5; with a single class, it predicts that class.
        """
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _EnsembleBuilder(self, features, np.array(monotone_constraints), bias)
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return TreeEnsemble(
            *map(np.array, zip(*builder.nodes, strict=True)),
            np.array(roots),
            self.depth,
            bias
        )


class _EnsembleBuilder:
    """Training state of an ensemble: the nodes built so far and the current margin of each training row."""

    def __init__(
        self,
        booster: Booster,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        bias: float,
    ):
        self._booster = booster
        self._directions = monotone_constraints[:, None]
        self._cuts = [_split_thresholds(column) for column in features.T]
        self._bins = np.column_stack(list(map(np.searchsorted, self._cuts, features.T)))
        self._margins = np.full(len(features), bias)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        predictions = _sigmoid(self._margins)
        grad_stats = np.stack(
            [
                labels - predictions,
                predictions * (1 - predictions),
                np.ones(len(labels)),
            ]
        )
        return self._grow(
            np.arange(len(labels)), grad_stats, self._booster.depth, -np.inf, np.inf
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Add a subtree with bounded leaf values. `grad_stats` holds each row's residual, hessian and a count of 1."""
        split = self._best_split(rows, grad_stats, lower, upper) if depth else None
        if split is None:
            value = (
                self._booster.learning_rate
                * _newton_step(grad_stats.sum(axis=1), lower, upper)[0]
            )
            self._margins[rows] += value
            self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1

        feature, split_bin, midpoint = split
        lower_range = (lower, midpoint)
        upper_range = (midpoint, upper)
        full_range = (lower, upper)
        bounds = {
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
            0: (full_range, full_range),
        }[self._directions[feature, 0]]
        goes_right = self._bins[rows, feature] > split_bin
        left = self._grow(
            rows[~goes_right], grad_stats[:, ~goes_right], depth - 1, *bounds[0]
        )
        right = self._grow(
            rows[goes_right], grad_stats[:, goes_right], depth - 1, *bounds[1]
        )
        self.nodes.append((feature, self._cuts[feature][split_bin], left, right, 0.0))
        return len(self.nodes) - 1

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, lower: float, upper: float
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and midpoint of child values for the highest-gain split, or None if none qualifies."""
        histograms = np.array(
            [
                [np.bincount(bins, stat, _BINS) for bins in self._bins[rows].T]
                for stat in grad_stats
            ]
        )
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = _newton_step(
            left, lower, upper
        ), _newton_step(right, lower, upper)
        gains = (
            left_gain
            + right_gain
            - _newton_step(grad_stats.sum(axis=1), lower, upper)[1]
        )
        gains[np.minimum(left[2], right[2]) < self._booster.min_leaf_rows] = -np.inf
        gains[self._directions * (right_value - left_value) < 0] = -np.inf
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < self._booster.min_gain:
            return None
        return int(best[0]), int(best[1]), (left_value[best] + right_value[best]) / 2


def _newton_step(
    grad_sums: np.ndarray, lower: float, upper: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value for summed residuals and hessians, and twice the loss reduction."""
    residual = grad_sums[0]
    hessian = grad_sums[1] + _L2_PENALTY
    value = np.clip(residual / hessian, lower, upper)
    return value, value * (2 * residual - hessian * value)


def _split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return the midpoint of the widest gap between values in each quantile, to leave a margin on both sides."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    widest = [
        bucket[gaps[bucket].argmax()]
        for bucket in np.array_split(np.arange(len(gaps)), _BINS - 1)
        if len(bucket)
    ]
    return distinct[widest] + gaps[widest] / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
