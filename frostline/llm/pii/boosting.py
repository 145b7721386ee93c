"""Gradient-boosted trees evaluated as a single Column expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index. Unlike an MLlib model, they can score array elements, so a document's
candidates can be scored within its row instead of being exploded and joined back.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit

from frostline.functions.columns import let
from frostline.llm.expressions import nested_literal

LEARNING_RATE = 0.3
# The L2 penalty on leaf values.
REGULARISATION = 1.0


class Tree(NamedTuple):
    """An oblivious tree: one (feature index, threshold) split per level, and the leaf values."""

    splits: list[tuple[int, int]]
    leaves: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_ids = np.zeros(len(features), np.int64)
        for feature, threshold in self.splits:
            leaf_ids = 2 * leaf_ids + (features[:, feature] > threshold)
        return np.array(self.leaves)[leaf_ids]


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    features: np.ndarray, labels: np.ndarray, count: int, depth: int
) -> list[Tree]:
    """Fit trees by Newton boosting on log loss. Features must be small non-negative integers."""
    margins, trees = np.zeros(len(labels)), []
    for _ in range(count):
        probs = logistic(margins)
        trees.append(_fit_tree(features, labels - probs, probs * (1 - probs), depth))
        margins += trees[-1].predict(features)
    return trees


def _fit_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    leaf_ids, splits = np.zeros(len(features), np.int64), []
    for level in range(depth):
        gains = [
            _split_gains(column, leaf_ids, 2**level, residuals, hessians)
            for column in features.T
        ]
        best_feature = int(np.argmax([gain.max() for gain in gains]))
        splits.append((best_feature, int(gains[best_feature].argmax())))
        leaf_ids = 2 * leaf_ids + (features[:, best_feature] > splits[-1][1])
    residual_sums, hessian_sums = (
        np.bincount(leaf_ids, values, 2**depth) for values in (residuals, hessians)
    )
    return Tree(
        splits,
        (LEARNING_RATE * residual_sums / (hessian_sums + REGULARISATION)).tolist(),
    )


def _split_gains(
    column: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the split gain at each threshold of a feature, summed over all leaves."""
    num_bins = column.max() + 1
    residual_sums, hessian_sums = (
        np.bincount(leaf_ids * num_bins + column, values, num_leaves * num_bins)
        .reshape(num_leaves, num_bins)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    right_gains = (residual_sums[:, -1:] - residual_sums) ** 2 / (
        hessian_sums[:, -1:] - hessian_sums + REGULARISATION
    )
    return (residual_sums**2 / (hessian_sums + REGULARISATION) + right_gains).sum(
        axis=0
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # X^T X / 4 is an upper bound on the Hessian, so no step can increase the loss.
    step_matrix = np.linalg.pinv(design_matrix.T @ design_matrix / 4) @ design_matrix.T
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step_matrix @ (targets - logistic(design_matrix @ coefficients))
    return float(coefficients[0]), float(coefficients[1])


def predict_margin(trees: Sequence[Tree], features: Column) -> Column:
    """Return the raw margin (the sum of tree predictions) for a feature array column."""
    ensemble = nested_literal(
        [tree._asdict() for tree in trees],
        "array<struct<splits: array<array<int>>, leaves: array<double>>>",
    )

    def sum_predictions(values: Column) -> Column:
        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (values[split[0]] > split[1]).cast("int")

        def add_prediction(acc: Column, tree: Column) -> Column:
            return acc + tree["leaves"][aggregate(tree["splits"], lit(0), apply_split)]

        return aggregate(ensemble, lit(0.0), add_prediction)

    return let(features, sum_predictions)
