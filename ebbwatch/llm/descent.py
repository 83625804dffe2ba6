"""Gradient descent for small linear models with smooth convex losses."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def nesterov_descent(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    rate: float,
    steps: int,
) -> np.ndarray:
    """Run gradient descent with Nesterov momentum, restarting the momentum whenever it points in an ascent direction.

    The step size is capped at `rate` and reduced where the observed change in the gradient indicates high curvature.
    """
    params = initial
    velocity = np.zeros_like(initial)
    steps_since_restart = 0
    step_size = rate
    prev_lookahead = None
    prev_grad = None
    for _ in range(steps):
        velocity = velocity * steps_since_restart / (steps_since_restart + 3)
        lookahead = params + velocity
        grad = grad_fn(lookahead)
        if (
            prev_grad is not None
            and (grad_change := np.linalg.norm(grad - prev_grad)) > 0
        ):
            step_size = min(
                rate,
                1.2 * step_size,
                np.linalg.norm(lookahead - prev_lookahead) / grad_change,
            )
        prev_lookahead, prev_grad = lookahead, grad
        velocity = velocity - step_size * grad
        params = params + velocity
        steps_since_restart = 0 if grad @ velocity > 0 else steps_since_restart + 1
    return params
