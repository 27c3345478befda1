"""In-memory logistic regression on sparse features, fitted with L-BFGS."""

from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize log loss with an L2 penalty on the weights.

    The feature matrix is given in sparse coordinate (COO) format. Both classes must be present,
    and samples are weighted to balance them.
    """
    n_features = int(col_indices.max(initial=-1)) + 1
    sample_weights = (len(labels) / 2 / np.bincount(labels))[labels]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = (
            np.bincount(row_indices, values * weights[col_indices], len(labels)) + bias
        )
        loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        errors = sample_weights * (sigmoid(margins) - labels)
        weight_gradient = (
            np.bincount(col_indices, values * errors[row_indices], n_features)
            + penalty * weights
        )
        return loss + penalty / 2 * (weights @ weights), np.append(
            weight_gradient, errors.sum()
        )

    solution = minimize(objective, np.zeros(n_features + 1))
    return solution[:-1], float(solution[-1])


def minimize(
    objective: Callable, params: np.ndarray, iterations: int = 80
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history = []
    value, gradient = objective(params)
    for _ in range(iterations):
        if _dot(gradient, gradient) < 1e-12:
            break
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
            step = step / 2
        if value - new_value < 1e-7:
            break
        history = [*history, (step, new_gradient - gradient)][-_LBFGS_HISTORY_SIZE:]
        params = params + step
        value = new_value
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: list) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff))
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads would contend with Spark for cores."""
    return np.einsum("i,i", a, b)
