"""A generalized additive model with pairwise interactions, for binary classification.

The log odds are a sum of lookup table entries, with one table per feature and per selected feature
pair. The tables are learned by cyclic gradient boosting of shallow trees, one feature at a time.
Pairs are ranked by the residual gain from a single split on each of the two features (Lou, Caruana,
Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tillhouse.llm.training import sigmoid

NUM_BINS = 128

# Interaction tables are coarser: this many adjacent bins of a feature share a row or column.
BINS_PER_PAIR_CELL = 4

TREE_DEPTH = 2
LEARNING_RATE = 0.05

# Added to a leaf's Hessian to shrink the updates of leaves with few examples.
L2_PENALTY = 1.0

# The indices of the one or two features that a lookup table covers.
Term = tuple[int, ...]


@dataclass(frozen=True, eq=False)
class AdditiveModel:
    """A fitted model, with bin edges per feature and a log-odds lookup table per term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Map an (examples, features) matrix to bin indices of shape (features, examples)."""
        return np.array(
            [
                np.searchsorted(*edges_and_values)
                for edges_and_values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table.take(_cell_indices(bins, term))
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_cycles: int,
    num_pairs: int,
) -> AdditiveModel:
    """Boost the main effects, then the top `num_pairs` interactions, for `num_cycles` cycles each.

    `sample_weights` has one weight per example. With no examples, every probability is 0.5.
    """
    intercept = np.log(
        (sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 1)
    )
    model = AdditiveModel(
        intercept, [_compute_bin_edges(values) for values in features.T], {}
    )
    bins = model.bins(features)
    log_odds = model.log_odds(bins)

    def build_histograms(term: Term) -> np.ndarray:
        """Sum the log likelihood's gradient and negative Hessian per cell of the term's table."""
        predicted = sigmoid(log_odds)
        shape = _term_shape(term)
        sums = [
            np.bincount(
                _cell_indices(bins, term), values * sample_weights, np.prod(shape)
            )
            for values in (labels - predicted, predicted * (1 - predicted))
        ]
        return np.reshape(sums, (2, *shape))

    def boost(terms: list[Term]) -> None:
        for term in terms * num_cycles:
            sums = build_histograms(term)
            tree = (
                _fit_tree(sums, TREE_DEPTH)
                if len(term) == 1
                else _fit_quadrant_tree(sums)
            )
            model.tables[term] = model.tables.get(term, 0) + LEARNING_RATE * tree
            log_odds[:] += LEARNING_RATE * tree.take(_cell_indices(bins, term))

    boost([(feature_index,) for feature_index in range(len(bins))])
    candidates = combinations(range(len(bins)), 2)
    boost(
        sorted(
            candidates, key=lambda pair: -_quadrant_gains(build_histograms(pair)).max()
        )[:num_pairs]
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between quantiles, so that no frequent value falls on a bin edge."""
    if not len(values):
        return values
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, NUM_BINS), method="nearest")
    )
    return (quantiles[:-1] + quantiles[1:]) / 2


def _term_shape(term: Term) -> tuple[int, ...]:
    return (NUM_BINS,) if len(term) == 1 else (NUM_BINS // BINS_PER_PAIR_CELL,) * 2


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each example's index in the term's flattened table."""
    if len(term) == 1:
        return bins[term[0]]
    return np.ravel_multi_index(
        bins[list(term)] // BINS_PER_PAIR_CELL, _term_shape(term)
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + L2_PENALTY)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    """Return the Newton step for a leaf, repeated for each of its cells."""
    gradient, hessian = sums
    return np.full(gradient.shape, gradient.sum() / (hessian.sum() + L2_PENALTY))


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree over one feature's bins and return the leaf value for each bin."""
    if depth == 0 or sums.shape[1] == 1:
        return _leaf_value(sums)
    cumulative = sums.cumsum(axis=1)
    left = cumulative[:, :-1]
    split = 1 + np.argmax(_gain(left) + _gain(cumulative[:, -1:] - left))
    return np.append(
        _fit_tree(sums[:, :split], depth - 1), _fit_tree(sums[:, split:], depth - 1)
    )


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting an interaction table into quadrants at each (row, column)."""
    cumulative = sums.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    top = cumulative[:, :-1, -1:]
    left = cumulative[:, -1:, :-1]
    bottom_right = cumulative[:, -1:, -1:] - top - left + top_left
    return (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(bottom_right)
    )


def _fit_quadrant_tree(sums: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per feature of a pair and return each cell's leaf value."""
    gains = _quadrant_gains(sums)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(sums, [row + 1], axis=1)
    return np.block(
        [
            list(map(_leaf_value, np.split(half, [column + 1], axis=2)))
            for half in halves
        ]
    )
