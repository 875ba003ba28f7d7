"""L2-regularized (ridge) logistic regression for fitting classifiers on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 200
_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_dense(features: np.ndarray, labels: np.ndarray, ridge: float) -> LinearModel:
    """Fit a model on a dense feature matrix with one row per example."""
    dtype = features.dtype
    targets = smoothed_targets(np.sum(labels == 0), np.sum(labels == 1))

    def sum_gradient_and_loss(model: LinearModel) -> np.ndarray:
        logits = (features @ model.weights.astype(dtype)).astype(
            np.float64
        ) + model.bias
        losses, residuals = losses_and_gradients(logits, targets[labels])
        return np.append(
            residuals.astype(dtype) @ features, [residuals.sum(), losses.sum()]
        )

    return fit_logistic(sum_gradient_and_loss, features.shape[1], ridge)


def smoothed_targets(n_negative: int, n_positive: int) -> np.ndarray:
    """Return Platt-smoothed targets for both classes, keeping weights finite on separable data."""
    return np.array([1 / (n_negative + 2), (n_positive + 1) / (n_positive + 2)])


def losses_and_gradients(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's log loss and its gradient with respect to the logit."""
    return np.logaddexp(0, logits) - logits * targets, sigmoid(logits) - targets


def fit_logistic(
    sum_gradient_and_loss: Callable[[LinearModel], np.ndarray],
    n_features: int,
    ridge: float,
) -> LinearModel:
    """Fit a model on local or distributed examples. With no examples, every logit is 0.

    ``sum_gradient_and_loss`` returns one array holding the weight gradients, the bias gradient and
    the loss, in that order, each summed over all examples.
    """

    def compute_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        sums = sum_gradient_and_loss(LinearModel(weights, params[-1]))
        return sums[-1] + ridge / 2 * weights @ weights, sums[:-1] + np.append(
            ridge * weights, 0
        )

    solution = _minimize(compute_objective, np.zeros(n_features + 1))
    return LinearModel(solution[:-1], float(solution[-1]))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = _newton_step(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
            if np.abs(step).max() < 1e-10:
                return params
        improvement = loss - trial[0]
        grad_delta = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if improvement <= _TOLERANCE * loss or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return params


def _newton_step(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -grad / max(1.0, np.linalg.norm(grad))
    direction, alphas = -grad, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
