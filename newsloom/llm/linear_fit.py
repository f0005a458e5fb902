"""Logistic regression on soft labels, for a sample that fits in memory.

MLlib's solver scales each feature by its standard deviation. Word frequencies differ so much in
variance that this makes it stop far from the optimum.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from newsloom.llm.label_model import logistic

MAX_ITERATIONS = 40
_LBFGS_HISTORY_SIZE = 10


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from previous steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], dimension: int
) -> np.ndarray:
    weights = np.zeros(dimension)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(weights)
    for _ in range(MAX_ITERATIONS):
        step = _compute_lbfgs_direction(gradient, history)
        if -(step @ gradient) < 1e-9:
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def fit_logistic(
    row_sizes: np.ndarray,
    indices: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    num_features: int,
    intercept: float,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights to the soft labels ``targets``, with a fixed intercept and L2 regularisation.

    Features are sparse: example ``i`` uses the next ``row_sizes[i]`` entries of ``indices`` and
    ``values``, and must have at least one entry.
    """
    row_starts, indices = np.cumsum(row_sizes) - row_sizes, indices.astype(np.intp)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.add.reduceat(weights[indices] * values, row_starts) + intercept
        errors = (logistic(logits) - targets) / len(targets)
        gradient = np.bincount(indices, errors.repeat(row_sizes) * values, num_features)
        loss = np.mean(np.logaddexp(0, logits) - targets * logits) + l2_penalty / 2 * (
            weights @ weights
        )
        return loss, gradient + l2_penalty * weights

    return _minimize(objective, num_features)
