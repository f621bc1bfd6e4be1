"""Gradient descent for small models fitted on samples of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise_with_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    n_steps: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Minimise a loss with Adam and linear learning rate decay, given its gradient for each parameter array."""
    params = [np.array(param, float) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        for param, grad, first_moment, second_moment in zip(
            params, gradient_fn(*params), first_moments, second_moments
        ):
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.05 * (grad * grad - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
            param -= (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * first_moment
                / (1 - 0.8**step)
                / scale
            )
    return params


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - np.asfortranarray(logits).max(axis=1, keepdims=True))
    return exp_logits / (exp_logits @ np.ones((logits.shape[1], 1), exp_logits.dtype))
