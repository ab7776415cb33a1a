"""Gradient-boosted decision trees, fitted to a small sample and applied as a SQL expression."""

from collections.abc import Sequence

import numpy as np

from quayside.llm.calibration import sigmoid

_MIN_GAIN = 1.0
_L2 = 1.0


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    feature_exprs: Sequence[str],
    n_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> tuple[str, np.ndarray]:
    """Minimize logistic loss on the ``train_mask`` rows, fitting one tree per Newton step.

    Candidate split thresholds are the feature values observed in the training rows.

    Args:
        feature_exprs: The SQL expression for each column of the integer ``features`` matrix.

    Returns:
        A SQL expression for the sum of the trees (the log-odds), and its value for every row.
    """
    # Deduplicate rows, weighting each by its number of occurrences in the training set.
    unique_rows, inverse = np.unique(
        np.column_stack([features, labels]), axis=0, return_inverse=True
    )
    features, labels, weights = (
        unique_rows[:, :-1],
        unique_rows[:, -1],
        np.bincount(inverse, train_mask),
    )
    splits = [
        (column, threshold)
        for column, values in enumerate(features[weights > 0].T)
        for threshold in np.unique(values)[:-1]
    ]
    split_masks = np.column_stack(
        [features[:, column] <= threshold for column, threshold in splits]
    )
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray, derivatives: np.ndarray, remaining_depth: int
    ) -> str:
        node_sums = derivatives[:, rows].sum(axis=1)
        left_sums = np.einsum("dr,rc->dc", derivatives[:, rows], split_masks[rows])
        gains = (
            _leaf_gain(left_sums)
            + _leaf_gain(node_sums[:, None] - left_sums)
            - _leaf_gain(node_sums)
        )
        best_split = gains.argmax()
        if not remaining_depth or gains[best_split] < _MIN_GAIN:
            leaf_value = round(-learning_rate * node_sums[0] / (node_sums[1] + _L2), 5)
            margins[rows] += leaf_value
            return f"{leaf_value:.5f}D"
        column, threshold = splits[best_split]
        left_mask = split_masks[rows, best_split]
        left_sql, right_sql = (
            grow_tree(rows[mask], derivatives, remaining_depth - 1)
            for mask in (left_mask, ~left_mask)
        )
        return f"if({feature_exprs[column]} <= {threshold}, {left_sql}, {right_sql})"

    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        derivatives = np.array([probs - labels, probs * (1 - probs)]) * weights
        trees.append(grow_tree(np.arange(len(labels)), derivatives, max_depth))
    return " + ".join(trees), margins[inverse]


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    """Return twice a leaf's loss reduction, given its gradient and Hessian sums."""
    return sums[0] ** 2 / (sums[1] + _L2)
