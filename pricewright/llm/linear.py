"""Linear classifiers for training samples of bounded size, fitted by Newton's method."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's margin. Results are bitwise identical however the rows are batched."""
        return (features * self.weights).sum(axis=1) + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit a logistic regression to targets in the range [0, 1]."""

    def log_loss(margins: np.ndarray) -> tuple:
        probabilities = sigmoid(margins)
        losses = np.logaddexp(0, margins) - targets * margins
        return losses, probabilities - targets, probabilities * (1 - probabilities)

    return _minimize(features, log_loss, ridge)


def fit_svm(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit a support vector machine to 0/1 labels using the squared hinge loss."""
    signs = 2.0 * labels - 1

    def squared_hinge_loss(margins: np.ndarray) -> tuple:
        slack = np.maximum(0, 1 - signs * margins)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _minimize(features, squared_hinge_loss, ridge)


def calibrate(
    scores: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> LinearModel:
    """Map score columns to log odds (Platt, 1999), smoothing labels to avoid overconfidence."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(scores, targets, ridge)


def _minimize(features: np.ndarray, loss_fn: Callable, ridge: float) -> LinearModel:
    """Minimise a convex loss with an L2 penalty.

    ``loss_fn`` takes the margins and returns the losses and their first and second derivatives.
    """
    design = np.column_stack([features, np.ones(len(features))])

    def objective(params: np.ndarray) -> float:
        return loss_fn(design @ params)[0].sum() + ridge * (params @ params) / 2

    params = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        _, first_derivs, second_derivs = loss_fn(design @ params)
        weighted_design = design[second_derivs > 0]
        weighted_design *= np.sqrt(second_derivs[second_derivs > 0, None])
        gradient = design.T @ first_derivs + ridge * params
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(params)), gradient
        )
        current_objective = objective(params)
        if gradient @ step <= _TOLERANCE * current_objective:
            break
        while objective(params - step) > current_objective:
            step /= 2
        params -= step
    return LinearModel(params[:-1], float(params[-1]))
