"""Gradient-boosted trees over small integer features, evaluated as plain Spark SQL."""

from dataclasses import dataclass

import numpy as np

# Larger feature values are clipped to the last bin.
_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes rows with ``feature`` <= ``limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int, rate: float
) -> list[Tree]:
    """Fit trees that sum to the positive-class log-odds, each a Newton step on the log loss."""
    binned = np.clip(features, 0, _NUM_BINS - 1)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        predicted = sigmoid(margins)
        trees.append(
            _grow_tree(
                binned, labels - predicted, predicted * (1 - predicted), depth, rate
            )
        )
        margins += predict_tree(trees[-1], features)
    return trees


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the tree's leaf value for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, predict_tree(tree.low, features), predict_tree(tree.high, features)
    )


def tree_to_sql(tree: Tree, features_col: str) -> str:
    """Compile a tree to a SQL expression over a feature array."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = tree_to_sql(tree.low, features_col)
    high = tree_to_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.limit}, {low}, {high})"


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping holdout margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        predicted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
    return float(coefficients[0]), float(coefficients[1])


def best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Return the decision threshold that minimises misclassification cost.

    A false negative costs ``fn_cost`` and a false positive costs 1. Ties go to the threshold
    closest to the break-even point for calibrated probabilities.
    """
    break_even = 1 / (1 + fn_cost)
    thresholds = sorted(
        [break_even, *np.linspace(0.01, 0.99, 99)], key=lambda t: abs(t - break_even)
    )
    costs = np.where(labels, fn_cost, 1.0)
    return float(
        min(thresholds, key=lambda t: costs[(probabilities >= t) != labels].sum())
    )


def _grow_tree(
    binned: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Tree:
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    leaf_value = float(rate * total_residual / (total_hessian + _L2_PENALTY))
    if not depth:
        return leaf_value
    num_features = binned.shape[1]
    bin_idx = (binned + _NUM_BINS * np.arange(num_features)).ravel()
    low_residual, low_hessian = (
        np.bincount(bin_idx, np.repeat(values, num_features), num_features * _NUM_BINS)
        .reshape(num_features, -1)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    gains = (
        low_residual**2 / (low_hessian + _L2_PENALTY)
        + (total_residual - low_residual) ** 2
        / (total_hessian - low_hessian + _L2_PENALTY)
        - total_residual**2 / (total_hessian + _L2_PENALTY)
    )
    if gains.max() < _MIN_GAIN:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), _NUM_BINS)
    is_low = binned[:, feature] <= threshold
    low, high = (
        _grow_tree(binned[mask], residuals[mask], hessians[mask], depth - 1, rate)
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, low, high)
