"""Learner and fitted model interfaces used by cross-validation."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.vectors import Features
from riskloom.schema import APPLICANT_ID

# Enough partitions to saturate a large cluster. Beyond this, partition size grows before count.
_TARGET_MAX_PARTITIONS = 4096
_MAX_GROWTH = 16

# Minimum row width assumed when sizing partitions, which bounds the number of rows per task.
_MIN_ROW_CELLS = 100


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors with an id and a ``fold``, plus the folds to fit models for.

    ``class_counts`` maps each of those folds to the (repaid, defaulted) row counts outside it.
    """

    features: Features
    rows: int
    class_counts: dict[int, tuple[int, int]]

    def only_folds(self, folds: Collection[int]) -> TrainingSet:
        """Return a training set with the same rows that fits models for only the given folds."""
        counts = {fold: n for fold, n in self.class_counts.items() if fold in folds}
        return TrainingSet(self.features, self.rows, counts)

    def in_fixed_partitions(self, df: DataFrame, cells_per_partition: int) -> DataFrame:
        """Repartition one row per application to about ``cells_per_partition`` feature values.

        Partitioning and row order depend only on the ids. Random numbers are drawn per partition,
        so this makes them reproducible across clusters, input orders and task retries.
        """
        row_width = max(len(self.features.names), _MIN_ROW_CELLS)
        target_partitions = max(
            1, math.ceil(self.rows * row_width / cells_per_partition)
        )
        num_partitions = max(
            min(target_partitions, _TARGET_MAX_PARTITIONS),
            target_partitions // _MAX_GROWTH,
        )
        return df.repartition(num_partitions, APPLICANT_ID).sortWithinPartitions(
            APPLICANT_ID
        )


class FoldModels(Protocol):
    """Fitted cross-validation models, in fold order."""

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``probabilities``: each model's probability of default."""

    def importances(self) -> np.ndarray | None:
        """Return feature importances as a (models, features) matrix, or None if unsupported."""

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the models to a directory that the learner's ``load`` can read."""


class Learner(Protocol):
    """A model type and its hyperparameters."""

    model_type: ClassVar[str]
    needs_scaling: ClassVar[bool]

    def fit(self, training_set: TrainingSet) -> FoldModels:
        """Fit one model per fold, holding out that fold's rows."""

    def load(self, spark: SparkSession, directory: str) -> FoldModels:
        """Load saved models."""
