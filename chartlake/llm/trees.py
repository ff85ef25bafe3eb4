"""Decision tree utilities shared by the isolation forest, the boosted models and the block classifier."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal tree node. Rows whose `feature` is at most `threshold` go to `low`, others to `high`. Leaves are floats."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    predictions = np.empty(len(features))
    stack = [(tree, np.arange(len(features)))]
    while stack:
        node, row_indices = stack.pop()
        if isinstance(node, float):
            predictions[row_indices] = node
        elif len(row_indices):
            low_mask = features[row_indices, node.feature] <= node.threshold
            stack += [
                (node.low, row_indices[low_mask]),
                (node.high, row_indices[~low_mask]),
            ]
    return predictions


@dataclass(frozen=True)
class Binning:
    """Bin edges for each feature, in ascending order."""

    edges: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, features: np.ndarray, max_bins: int) -> "Binning":
        """Compute bin edges, half quantile-based and half uniform. Each is the midpoint of two adjacent values."""
        return cls(tuple(_compute_bin_edges(column, max_bins) for column in features.T))

    def apply(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        ).T


def fit_tree(
    bins: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    depth: int,
    l2_reg: float = 1.0,
) -> Tree:
    """Fit a least-squares tree on binned features, with leaf values `sum(targets) / (sum(weights) + l2_reg)`.

    With residuals as targets and Hessians as weights, this is a Newton boosting step. With labels of -1 and 1 and unit
    weights, it is a classification tree using Gini impurity. L2 regularisation also suppresses splits that separate
    only a few rows. Ties between splits go to the first feature and the lowest bin.
    """
    target, weight = targets.sum(), weights.sum()
    best_split = None
    best_score = target**2 / (weight + l2_reg) + 1e-9
    for feature in range(bins.shape[1] if depth and len(bins) else 0):
        low_target, low_weight = (
            np.bincount(bins[:, feature], values).cumsum()
            for values in (targets, weights)
        )
        scores = low_target**2 / (low_weight + l2_reg) + (
            target - low_target
        ) ** 2 / (weight - low_weight + l2_reg)
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return float(target / (weight + l2_reg))
    low_mask = bins[:, best_split[0]] <= best_split[1]
    children = (
        fit_tree(bins[mask], targets[mask], weights[mask], depth - 1, l2_reg)
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, *children)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, with add-one smoothing so that the result is finite for any sample."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def residuals(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row negative gradient and Hessian of the logistic loss."""
    probs = probability(log_odds)
    return labels - probs, probs * (1 - probs)


def _compute_bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    fractions = np.linspace(0, 1, max_bins // 2 + 1)[1:-1]
    candidates = np.concatenate(
        [
            np.quantile(column, fractions),
            values[0] + fractions * (values[-1] - values[0]),
        ]
    )
    return np.unique(midpoints[np.searchsorted(values[1:-1], candidates, side="right")])
