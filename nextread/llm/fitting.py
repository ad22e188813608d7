"""Numerical routines for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_HALVINGS = 30


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the per-row binary cross-entropy from logits."""
    return np.logaddexp(0, logits) - targets * logits


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Find a local minimum with L-BFGS. ``objective`` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_HALVINGS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step = step / 2
        else:
            break
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result = result - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result = result * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result = result + step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
