"""Newton's method for the models' convex loss functions.

Each objective evaluation is a full pass over the data. Newton's method needs about five passes,
whereas MLlib's L-BFGS needs about a hundred for the same models.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_STEPS = 200

# Convergence tolerances for `last_step`. They give weight errors of about 1e-10 and 1e-4.
STRICT_TOLERANCE = 1e-5
SCORING_TOLERANCE = 0.02

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def minimise(
    objective: Objective, initial_weights: np.ndarray, last_step: float
) -> np.ndarray:
    """Find the weights that minimise `objective`, which returns the loss, gradient and Hessian.

    Leading axes index independent models. A step that increases the loss is halved. Full steps
    converge quadratically, so a step smaller than `last_step` is applied without another pass.
    """
    weights = initial_weights
    step = np.zeros_like(initial_weights)
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        loss, gradient, hessian = objective(weights + step)
        if loss <= best_loss + 1e-12 * abs(best_loss):
            weights, best_loss = weights + step, loss
            step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        else:
            step = step / 2
        if np.abs(step).max() < last_step:
            return weights + step
    raise ArithmeticError(f"The model did not converge in {MAX_STEPS} steps")
