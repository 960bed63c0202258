"""Limited-memory BFGS (Nocedal, 1980) for callers that evaluate the objective themselves.

This lets several optimizers share each pass over the data.
"""

import math
from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 40

# Relative differences in the objective below this threshold are treated as rounding error.
_NOISE_TOLERANCE = 1e-12


class DescentOptimizer:
    """Evaluate the objective at ``point`` and call :meth:`advance`, until ``done``."""

    def __init__(
        self,
        start: np.ndarray,
        tolerance: float,
        precondition: Callable[[np.ndarray], np.ndarray] = np.copy,
    ) -> None:
        """Initialise the optimizer at ``start``. The objective must be positive.

        It converges once a step's predicted relative decrease is at most ``tolerance``.
        ``precondition`` multiplies a vector by an approximation of the inverse Hessian.
        """
        self.point = start
        self.done = False
        self._tolerance = tolerance
        self._precondition = precondition
        self._history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_HISTORY_SIZE
        )
        self._best = start, math.inf, None

    def advance(self, objective: float, gradient: np.ndarray) -> None:
        """Take a quasi-Newton step, or backtrack by half if the objective increased."""
        best_point, best_objective, best_gradient = self._best
        if not objective <= best_objective * (1 + _NOISE_TOLERANCE):
            self.point = (self.point + best_point) / 2
            return
        if best_gradient is not None:
            point_delta = self.point - best_point
            grad_delta = gradient - best_gradient
            if point_delta @ grad_delta > 0:
                self._history.append((point_delta, grad_delta))
        self._best = self.point, objective, gradient
        step = self._inverse_hessian_times(gradient)
        self.point = self.point - step
        self.done = gradient @ step <= self._tolerance * objective

    def _inverse_hessian_times(self, vector: np.ndarray) -> np.ndarray:
        alphas = []
        for point_delta, grad_delta in reversed(self._history):
            alphas.append(point_delta @ vector / (point_delta @ grad_delta))
            vector = vector - alphas[-1] * grad_delta
        vector = self._precondition(vector)
        if self._history:
            point_delta, grad_delta = self._history[-1]
            vector *= (
                point_delta @ grad_delta / (grad_delta @ self._precondition(grad_delta))
            )
        for point_delta, grad_delta in self._history:
            vector += (
                alphas.pop() - grad_delta @ vector / (point_delta @ grad_delta)
            ) * point_delta
        return vector
