"""Median imputation and min-max scaling, fitted on the training data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingColumnError
from riskloom.functions.sql import constant_array
from riskloom.operators.batches import map_matrix
from riskloom.operators.medians import exact_medians
from riskloom.operators.vectors import Features
from riskloom.sources.tables import small_table

_TABLE_SCHEMA = "feature string, n_missing bigint, median_value double, min_value double, max_value double"


class FeatureStatistics(NamedTuple):
    """Training set statistics for one feature."""

    feature: str
    n_missing: int
    median_value: float
    min_value: float
    max_value: float


@dataclass(frozen=True)
class Scaling:
    """A fitted median imputer and min-max scaler. Features with no training values are dropped."""

    statistics: list[FeatureStatistics]

    @classmethod
    def fit(cls, training: Features, n_rows: int | None = None) -> Scaling:
        """Compute each feature's exact median and range. Passing ``n_rows`` saves a scan."""
        n_rows = training.rows.count() if n_rows is None else n_rows
        return cls(
            [
                FeatureStatistics(training.names[position], n_rows - n_values, *values)
                for position, n_values, *values in sorted(
                    exact_medians(training, n_rows).collect()
                )
                if n_values > 0
            ]
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaling:
        """Load fitted statistics from a DataFrame produced by :meth:`table`."""
        return cls([FeatureStatistics(**row.asDict()) for row in table.collect()])

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per feature."""
        return small_table(spark, self.statistics, _TABLE_SCHEMA)

    @property
    def names(self) -> list[str]:
        """Names of the fitted features."""
        return [statistics.feature for statistics in self.statistics]

    def fill(self, features: Features) -> Features:
        """Select the fitted features and impute missing values with the training median."""
        selected, statistics = self._match(features)
        return selected.transform(_impute_median_sql(statistics))

    def apply(self, features: Features) -> Features:
        """Select the fitted features, impute them and scale the training range to [0, 1].

        A constant feature is only shifted, and values outside the training range are not clipped.
        """
        selected, statistics = self._match(features)
        medians = np.array([s.median_value for s in statistics], float)
        mins = np.array([s.min_value for s in statistics], float)
        ranges = np.array(
            [(s.max_value - s.min_value) or 1.0 for s in statistics], float
        )

        # Spark interprets SQL lambdas per element, but runs this UDF in the same call as the model.
        def impute_and_scale(matrix: np.ndarray) -> np.ndarray:
            imputed = np.where(np.isnan(matrix), medians, matrix)
            imputed -= mins
            imputed /= ranges
            return imputed

        return Features(
            selected.rows.withColumn("features", map_matrix(impute_and_scale)),
            selected.names,
        )

    def _match(self, features: Features) -> tuple[Features, list[FeatureStatistics]]:
        by_name = {statistics.feature: statistics for statistics in self.statistics}
        missing = sorted(by_name.keys() - features.names)
        if missing:
            raise MissingColumnError(
                f"the rows lack the fitted feature(s) {', '.join(missing)}"
            )
        selected = features.select(by_name)
        return selected, [by_name[name] for name in selected.names]


def _impute_median_sql(statistics: list[FeatureStatistics]) -> str:
    return f"coalesce(x, {constant_array((s.median_value for s in statistics), 'double')}[i])"
