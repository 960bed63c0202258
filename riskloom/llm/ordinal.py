"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and ``P(grade <= k) = sigmoid(threshold[k] - score)``.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.models.descent import DescentOptimizer
from riskloom.operators.batches import sigmoid

_MAX_STEPS = 2000
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_totals(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the column sums, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of every grade for each score."""
    return np.diff(
        sigmoid(thresholds - scores[:, None]), axis=1, prepend=0.0, append=1.0
    )


def fit_ordinal(
    features: SparseRows,
    num_features: int,
    grades: np.ndarray,
    row_weights: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximising the L2-penalised likelihood.

    ``grades`` must be consecutive integers starting at 0. Thresholds are parameterised as the first
    threshold and the logarithms of the gaps, which keeps them ordered.
    """

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        scores = features.times(weights)
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        d_lower = row_weights * (sigmoid(lower) + 1 / gap_factor - 1)
        d_upper = row_weights * (sigmoid(upper) - 1 / gap_factor)
        d_cutpoints = (
            np.bincount(grades, d_lower)[1:] + np.bincount(grades, d_upper)[:-1]
        )
        d_gaps = np.cumsum(d_cutpoints[::-1])[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        d_weights = l2 * weights - features.column_totals(
            d_lower + d_upper, num_features
        )
        return row_weights @ losses + l2 / 2 * weights @ weights, np.append(
            d_weights, d_gaps
        )

    optimizer = DescentOptimizer(
        np.zeros(num_features + grades.max()),
        _TOLERANCE,
        lambda v: v / row_weights.sum(),
    )
    for _ in range(_MAX_STEPS):
        # A step that overshoots may overflow; the optimizer then halves it.
        with np.errstate(all="ignore"):
            optimizer.advance(*objective(optimizer.point))
        if optimizer.done:
            return optimizer.point[:num_features], compute_thresholds(optimizer.point)
    raise RuntimeError(f"ordinal regression did not converge in {_MAX_STEPS} steps")
