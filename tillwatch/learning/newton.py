"""Newton's method for fitting low-dimensional models to data already aggregated by Spark."""

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

MAX_STEPS = 200
MIN_STEP_SIZE = 1e-10
ROUNDING_TOLERANCE = 1e-12
BOUND_TOLERANCE = 1e-6


def maximise(
    objective: Objective,
    initial_point: np.ndarray,
    lower: float = -np.inf,
    upper: float = np.inf,
) -> np.ndarray:
    """Find a local maximum from ``initial_point``, keeping each parameter in ``[lower, upper]``.

    ``objective`` returns the value, gradient and Hessian at a point.
    """
    point = np.clip(initial_point, lower, upper)
    for _ in range(MAX_STEPS):
        value, gradient, hessian = objective(point)
        distance_to_bound = np.where(gradient > 0, upper - point, point - lower)
        step = _newton_step(gradient, hessian, free=distance_to_bound > BOUND_TOLERANCE)
        min_accepted_value = value - ROUNDING_TOLERANCE * (1 + abs(value))
        while objective(np.clip(point + step, lower, upper))[0] < min_accepted_value:
            step /= 2
        previous = point
        point = np.clip(point + step, lower, upper)
        if np.abs(point - previous).max() < MIN_STEP_SIZE:
            break
    return point


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, free: np.ndarray
) -> np.ndarray:
    """Return a Newton step of at most 1 per free parameter, moving the rest to their bounds."""
    step = np.sign(gradient) * BOUND_TOLERANCE
    # Absolute eigenvalues ensure an ascent direction even where the objective is not concave.
    eigenvalues, eigenvectors = np.linalg.eigh(hessian[np.ix_(free, free)])
    step[free] = eigenvectors @ (
        eigenvectors.T
        @ gradient[free]
        / np.maximum(np.abs(eigenvalues), ROUNDING_TOLERANCE)
    )
    return step / max(1.0, np.abs(step).max())
