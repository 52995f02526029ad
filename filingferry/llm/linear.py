"""Utilities for fitting linear models to a size-limited sample."""

from collections.abc import Callable, Iterator

import numpy as np

_N_FOLDS = 3
_LBFGS_HISTORY_SIZE = 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, targets: np.ndarray) -> float:
    """Return the negative log-likelihood of targets in [0, 1] under a logistic model."""
    return float(np.sum(np.logaddexp(0, margins) - targets * margins))


def iter_fold_masks(n_rows: int) -> Iterator[np.ndarray]:
    """Yield a row mask for each cross-validation fold. Assumes the sample is already shuffled."""
    return (np.arange(n_rows) % _N_FOLDS == fold for fold in range(_N_FOLDS))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    params, history = np.zeros(n_params), []
    value, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_diff = trial[1] - gradient
        improvement = value - trial[0]
        params, (value, gradient) = params + step, trial
        if improvement <= 1e-6 * abs(value) or step @ grad_diff <= 0:
            break
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, grad_diff)]
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
