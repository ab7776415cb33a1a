"""Probability calibration and threshold selection from a model's scores on held-out examples."""

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate ``sigmoid(slope * margin + intercept)``.

    Follows Platt (1999), whose smoothed targets keep the slope finite for separable classes.
    """
    n_pos, n_neg = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    features = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, features.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def find_threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that achieves at least the given precision.

    Scores are probabilities. The threshold is the midpoint between the lowest accepted score and
    the highest rejected one, and is at least 0.5. If none qualifies, the result is greater than 1.
    """
    negated_scores, score_indices = np.unique(-scores, return_inverse=True)
    true_positives = np.cumsum(np.bincount(score_indices, labels))
    [qualifying] = np.nonzero(
        true_positives >= precision * np.cumsum(np.bincount(score_indices))
    )
    if not len(qualifying):
        return 2.0
    bounds = np.append(-negated_scores, 0.0)
    return max(float(bounds[qualifying[-1]] + bounds[qualifying[-1] + 1]) / 2, 0.5)
