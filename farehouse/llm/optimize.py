"""Optimiser for fitting this package's sparse linear models on bounded training samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.95


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    l1: np.ndarray | float,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimise a smooth loss plus ``sum(l1 * abs(weights))`` using proximal Adam with linear learning rate decay."""
    weights = initial_weights.astype(np.float64)
    first_moment = np.zeros(initial_weights.shape)
    second_moment = np.zeros(initial_weights.shape)
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _VARIANCE_MEMORY) * (gradient**2 - second_moment)
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - _VARIANCE_MEMORY**step)) + 1e-3)
        )
        updated_weights = weights - step_size * first_moment / (1 - _MOMENTUM**step)
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * l1, 0
        )
    return weights
