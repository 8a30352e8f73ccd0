"""A generalised additive model with pairwise interactions (Lou et al., 2013).

A row's log-odds are a sum of table lookups, one per feature and one per selected feature pair. The
tables are learned by cyclic boosting: terms are updated round-robin, each adding one shallow tree
over its own bins. A small learning rate spreads the effect across correlated features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from termloom.llm.boosted_trees import sigmoid

_FEATURE_BINS, _PAIR_BINS = 128, 16
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds for one or two ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.edges, self.features, strict=True)
        bins = [np.searchsorted(edges, values[:, feature]) for edges, feature in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of feature values."""
        margins = np.full(len(values), self.intercept)
        for term in self.terms:
            margins += term.table.ravel()[term.cells(values)]
        return sigmoid(margins)


def fit_additive_model(
    values: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    cycles: int = 60,
    rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the ``pairs`` interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    margins = np.full(len(labels), intercept)
    features = range(values.shape[1])

    def init_terms(degree: int, num_bins: int) -> list[Term]:
        edges = [_bin_edges(column, num_bins) for column in values.T]
        return [
            Term(
                subset,
                tuple(edges[f] for f in subset),
                np.zeros([len(edges[f]) + 1 for f in subset]),
            )
            for subset in combinations(features, degree)
        ]

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        predicted = sigmoid(margins)
        residuals, hessians = (
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in (labels - predicted, predicted * (1 - predicted))
        )
        return _fit_shallow_tree(residuals, hessians)

    def boost(terms: list[Term]) -> list[Term]:
        cells_per_term = [term.cells(values) for term in terms]
        for _ in range(cycles):
            for term, cells in zip(terms, cells_per_term, strict=True):
                step = rate * fit_tree(term, cells)[1]
                term.table[...] += step
                margins[:] += step.ravel()[cells]
        return terms

    main_effects = boost(init_terms(1, _FEATURE_BINS))
    interactions = sorted(
        init_terms(2, _PAIR_BINS), key=lambda t: -fit_tree(t, t.cells(values))[0]
    )
    return AdditiveModel(intercept, main_effects + boost(interactions[:pairs]))


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and the widest gaps."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, num_bins) * len(column) / num_bins
    )
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _fit_shallow_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split per axis and return its gain and table of Newton steps."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        leaves = histogram[None]
        for axis in range(histogram.ndim, 0, -1):
            left_sums = leaves.cumsum(axis)
            leaves = np.concatenate([left_sums, left_sums.take([-1], axis) - left_sums])
        return leaves

    leaf_residuals = sum_by_leaf(residuals)
    leaf_hessians = sum_by_leaf(hessians) + _L2_PENALTY
    gains = (leaf_residuals**2 / leaf_hessians).sum(axis=0)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    steps = (leaf_residuals / leaf_hessians)[:, *splits].reshape((2,) * residuals.ndim)
    leaf_idx = [
        (np.arange(size) > split).astype(int)
        for size, split in zip(residuals.shape, splits)
    ]
    return float(gains.max()), steps[np.ix_(*leaf_idx)]
