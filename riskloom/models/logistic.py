"""L2-penalised logistic regression, with many models fitted in the same passes over the rows.

Each model minimises ``C * (sum of log losses) + |w|^2 / 2`` with an unpenalised intercept. Spark
sums the loss and gradient of every model at once, so a pass is linear in the number of features.
A first pass sketches the feature covariance to precondition L-BFGS, so it converges quickly even
with highly correlated features. The solver and stopping rule are the same for any feature count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError
from riskloom.models.base import TrainingSet
from riskloom.models.descent import DescentOptimizer
from riskloom.operators.batches import (
    map_matrix,
    pack_array,
    sigmoid,
    sum_batches,
    to_matrix,
)
from riskloom.schema import LABEL
from riskloom.sources import files
from riskloom.sources.scratch import cached

DEFAULT_C = 1e-4

# Number of random projections in the covariance sketch.
_SKETCH_RANK = 192

# A model has converged once the predicted relative decrease in its objective falls below this
# threshold, which leaves its coefficients accurate to about twelve digits.
_TOLERANCE = 1e-24
MAX_PASSES = 1000


@dataclass(frozen=True)
class ModelSpec:
    """One model to fit: its held-out fold, its ``c``, and its features (default: all)."""

    fold: int
    c: float = DEFAULT_C
    features: Collection[str] | None = None


@dataclass(frozen=True)
class LogisticModels:
    """Fitted coefficients, one row per model: feature weights (0 if unused), then the intercept."""

    coefficients: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probabilities``: each model's probability of default."""
        weights = self.coefficients[:, :-1].copy()
        intercepts = self.coefficients[:, -1]

        def predict_proba(matrix: np.ndarray) -> np.ndarray:
            # Unlike a blocked matrix product, einsum is bitwise reproducible for any batching.
            return sigmoid(np.einsum("ij,kj->ik", matrix, weights) + intercepts)

        return df.withColumn("probabilities", map_matrix(predict_proba)).drop(
            "features"
        )

    def importances(self) -> None:
        """Logistic models have no importances; read their coefficients instead."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the coefficients as JSON."""
        files.write_json(
            spark, f"{folder}/coefficients.json", self.coefficients.tolist()
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression on imputed, scaled features. ``c`` is inverse regularisation strength."""

    model_type: ClassVar[str] = "logreg"
    needs_scaling: ClassVar[bool] = True

    c: float = DEFAULT_C

    def fit(self, training: TrainingSet) -> LogisticModels:
        """Fit one model per fold."""
        return fit_logistic(
            training, [ModelSpec(fold, self.c) for fold in training.class_counts]
        )

    def load(self, spark: SparkSession, folder: str) -> LogisticModels:
        """Read saved models."""
        return LogisticModels(
            np.array(files.read_json(spark, f"{folder}/coefficients.json"))
        )


def fit_logistic(
    training: TrainingSet, specs: Sequence[ModelSpec], max_passes: int = MAX_PASSES
) -> LogisticModels:
    """Fit one model per spec. Raise if any has single-class training data or does not converge."""
    for spec in specs:
        if spec.c <= 0:
            raise InputError(f"c must be positive, not {spec.c}")
        if 0 in training.class_counts[spec.fold]:
            raise InputError(
                f"the training rows outside fold {spec.fold} hold only one class"
            )
    n_features = len(training.features.names)
    with cached(
        training.features.rows.select(pack_array(), LABEL, "fold")
    ) as packed_df:
        covariance = _CovarianceSketch.measure(packed_df, n_features, training.rows)
        states = [_FitState(spec, training, covariance) for spec in specs]
        passes = 0
        while active_states := [state for state in states if not state.descent.done]:
            if (passes := passes + 1) > max_passes:
                raise RuntimeError(
                    f"logistic regression did not converge in {max_passes} passes"
                )
            folds = np.array([state.problem.fold for state in active_states])
            points = np.array([state.coefficients() for state in active_states])
            sums = sum_batches(
                packed_df,
                partial(_compute_loss_and_gradient, folds, points),
                points.size + len(folds),
            )
            for state, loss_and_gradient in zip(
                active_states, sums.reshape(len(folds), -1)
            ):
                state.advance(loss_and_gradient[0], loss_and_gradient[1:])
    return LogisticModels(np.array([state.coefficients() for state in states]))


@dataclass(frozen=True)
class _CovarianceSketch:
    """Feature means, and the covariance approximated as ``factor @ factor.T + diag(rest)``.

    This is a Nyström sketch (Frangella, Tropp and Udell, 2023). It is only used for
    preconditioning, so computing it over all folds does not change any fitted model.
    """

    means: np.ndarray
    factor: np.ndarray
    rest: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, n_features: int, n_rows: int) -> _CovarianceSketch:
        probes, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(n_features, _SKETCH_RANK))
        )

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            x = to_matrix(batch["features"])
            return np.vstack(
                [x.sum(axis=0), (x * x).sum(axis=0), (x @ probes).T @ x]
            ).ravel()

        moments = (
            sum_batches(df, compute_batch_sums, probes.size + 2 * n_features).reshape(
                -1, n_features
            )
            / n_rows
        )
        if not np.isfinite(moments).all():
            raise InputError("the features hold infinite values")
        means, mean_squares = moments[:2]
        sketch = moments[2:].T - np.outer(means, means @ probes)
        eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
        above_cutoff = eigenvalues > 1e-12 * mean_squares.sum()
        factor = (
            sketch @ eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        )
        return cls(
            means,
            factor,
            np.maximum(mean_squares - means**2 - (factor**2).sum(axis=1), 0),
        )

    def inverse_hessian(
        self, columns: np.ndarray, curvature: float
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the approximate inverse Hessian, via Woodbury's identity.

        Assumes every row contributes equally to the total ``curvature``.
        """
        means = self.means[columns]
        factor = self.factor[columns] * math.sqrt(curvature)
        diagonal = 1 + curvature * self.rest[columns]
        scaled_factor = factor / diagonal[:, None]
        inner_inverse = np.linalg.inv(
            np.eye(factor.shape[1]) + factor.T @ scaled_factor
        )

        def matvec(vector: np.ndarray) -> np.ndarray:
            centred = vector[:-1] - means * vector[-1]
            weights = centred / diagonal - scaled_factor @ (
                inner_inverse @ (centred @ scaled_factor)
            )
            return np.append(weights, vector[-1] / curvature - means @ weights)

        return matvec


class _FitState:
    """Optimizer state for one model, with the intercept initialised to the training log odds."""

    def __init__(
        self, spec: ModelSpec, training: TrainingSet, covariance: _CovarianceSketch
    ) -> None:
        names = training.features.names
        selected_names = set(names if spec.features is None else spec.features)
        self._used = np.array([*(name in selected_names for name in names), True])
        columns = np.flatnonzero(self._used[:-1])
        n_repaid, n_defaults = training.class_counts[spec.fold]
        start = np.append(np.zeros(len(columns)), math.log(n_defaults / n_repaid))
        preconditioner = covariance.inverse_hessian(
            columns, spec.c * n_repaid * n_defaults / (n_repaid + n_defaults)
        )
        self.problem = spec
        self.descent = DescentOptimizer(start, _TOLERANCE, preconditioner)

    def coefficients(self) -> np.ndarray:
        """Return a weight for every feature (0 if unused), followed by the intercept."""
        coefficients = np.zeros(len(self._used))
        coefficients[self._used] = self.descent.point
        return coefficients

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        """Take one step, given the summed log loss and its gradient at :meth:`coefficients`."""
        c = self.problem.c
        weights = np.append(self.descent.point[:-1], 0.0)
        self.descent.advance(
            c * loss + weights @ weights / 2, c * gradient[self._used] + weights
        )


def _compute_loss_and_gradient(
    folds: np.ndarray, points: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Sum each model's log loss and gradient over a batch, excluding its held-out fold."""
    x = to_matrix(batch["features"])
    labels = batch[LABEL].to_numpy()
    train_mask = batch["fold"].to_numpy() != folds[:, None]
    margins = points[:, :-1] @ x.T + points[:, -1:]
    losses = train_mask * np.logaddexp(0.0, np.where(labels, -margins, margins))
    residuals = train_mask * (sigmoid(margins) - labels)
    return np.column_stack(
        [losses.sum(axis=1), residuals @ x, residuals.sum(axis=1)]
    ).ravel()
