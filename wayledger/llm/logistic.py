"""Logistic regression on a bounded sample, for models that tasks then use to score every row."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MatVec = Callable[[np.ndarray], np.ndarray]

_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    matvec: MatVec, rmatvec: MatVec, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimize the logistic loss plus `l2_penalty / 2` times their squared norm.

    The feature matrix is accessed through `matvec` (X @ v) and `rmatvec` (X.T @ v), so it may be
    sparse. `targets` are probabilities. Newton's method runs until the loss stops decreasing.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = matvec(weights)
        log_loss = np.logaddexp(0, log_odds) - targets * log_odds
        return log_loss.sum() + l2_penalty / 2 * weights @ weights

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        predicted = sigmoid(matvec(weights))
        curvature = predicted * (1 - predicted)
        return _solve_conjugate_gradient(
            lambda vector: rmatvec(curvature * matvec(vector)) + l2_penalty * vector,
            rmatvec(targets - predicted) - l2_penalty * weights,
        )

    weights = np.zeros(len(rmatvec(targets)))
    prev_loss, loss = np.inf, compute_loss(weights)
    while prev_loss - loss > _TOLERANCE * (1 + loss):
        prev_loss = loss
        step = compute_newton_step(weights)
        while (loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
    return weights


def _solve_conjugate_gradient(matvec: MatVec, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.01."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_sq := residual @ residual) > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_sq * direction
    return solution
