"""Tests for correlations, densities and importance rankings."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import InputError, MissingColumnError, MissingInputError
from riskloom.jobs.analysis import (
    write_class_density,
    write_class_report,
    write_correlation_report,
)
from riskloom.operators import correlation
from riskloom.operators.density import class_densities
from tests.helpers import make_features, to_pandas, rows, table


def _compute_correlation_matrix(features) -> pd.DataFrame:
    pairs = to_pandas(
        correlation.correlation_matrix(features), "feature_a", "feature_b"
    )
    return pairs["corr"].unstack()


def test_correlation_excludes_missing_values_pairwise(spark):
    nan = np.nan
    matrix = _compute_correlation_matrix(
        make_features(spark, [[1, 0], [nan, 1], [3, 1], [2, 0], [9, nan]])
    )
    np.testing.assert_array_equal(matrix, [[1, 0.866025404], [0.866025404, 1]])


def test_correlation_is_stable_with_offsets_outliers_and_multiple_batches(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=25_000)
    is_observed = rng.random(25_000) < 0.5
    matrix = np.column_stack(
        [
            np.where(is_observed, base + rng.normal(size=25_000), np.nan),
            np.round(base * 100),
            # Constant, or tiny relative to the outliers, only where the first column is not NaN.
            np.where(is_observed, 0.1, base),
            np.where(is_observed, base, 1e15),
            np.full(25_000, np.nan),
        ]
    )
    actual = _compute_correlation_matrix(
        make_features(spark, matrix + [0, 5e10, 0, 0, 0], partitions=2)
    )
    np.testing.assert_allclose(actual, pd.DataFrame(matrix).corr(), rtol=0, atol=1e-9)
    assert np.isnan(actual.loc["f0", "f2"])


def test_empty_input_returns_every_feature_and_pair(spark):
    empty = make_features(spark, [[1, 2]]).where("false")
    assert rows(correlation.label_correlations(empty)) == [
        ("f0", 0, None),
        ("f1", 0, None),
    ]
    assert [row[2:] for row in rows(correlation.correlation_matrix(empty))] == [
        (0, None)
    ] * 4


def test_short_rankings_overlap_and_skip_null_correlations(spark):
    ranking_df = table(
        spark, zip("abcd", [-0.5, 0.1, 0.4, None]), "feature string, corr double"
    )
    extremes = [row[:3] for row in rows(correlation.extremes(ranking_df, 2))]
    assert extremes[:2] == [("highest", 1, "b"), ("highest", 2, "c")]
    assert extremes[2:] == [("lowest", 1, "a"), ("lowest", 2, "b")]
    assert correlation.top_feature_names(ranking_df) == ["a", "c", "b"]


def test_density_follows_scotts_rule_and_integrates_to_one(spark):
    features = make_features(spark, [[0], [1], [2], [5], [5]], [0, 0, 0, 1, 1])
    curve = to_pandas(class_densities(features), "grid_index")
    assert set(curve.target) == {0}
    assert (curve.x[0], curve.x[199]) == pytest.approx((-2.4082247, 4.4082247))
    assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.002)


def test_estimated_density_is_within_one_percent_on_a_coarse_grid(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(30_000, 3))
    values[0, 1:] = [1e3, -1e6]
    features = make_features(spark, values)
    curves = to_pandas(class_densities(features, exact=False), "feature", "grid_index")
    for name, column in zip(features.names, values.T):
        bandwidth = column.std(ddof=1) * len(column) ** -0.2
        kernels = np.exp(
            -(((curves.loc[name].x.to_numpy()[:, None] - column) / bandwidth) ** 2) / 2
        )
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(
            curves.loc[name].density, exact, atol=0.01 * exact.max()
        )


def test_reports_write_expected_tables(spark, odd_dir, tmp_path):
    train_path = f"{odd_dir}/application_train.parquet"
    write_correlation_report(spark, train_path, str(tmp_path))
    report = write_class_report(spark, train_path, str(tmp_path), feature="car_age")
    expected_tables = {
        "correlation_extremes",
        "correlation_matrix",
        "class_summary",
        "class_density",
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_tables
    assert rows(report.curves.groupBy("feature").count()) == [("car_age", 400)]


def test_reports_reject_invalid_input_without_writing_output(spark, odd_dir, tmp_path):
    train_path = f"{odd_dir}/application_train.parquet"
    with pytest.raises(MissingInputError, match="nowhere.csv"):
        write_correlation_report(spark, f"{tmp_path}/nowhere.csv", str(tmp_path))
    with pytest.raises(MissingColumnError, match="ext_source_9"):
        write_class_density(spark, train_path, str(tmp_path), "ext_source_9")
    with pytest.raises(InputError, match="segment .* not numeric"):
        write_class_density(spark, train_path, str(tmp_path), "segment")
    assert not list(tmp_path.iterdir())
