"""Tests that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pytest

from riskloom.plans import (
    audit,
    audit_sql,
    distributions,
    distributions_sql,
    scores,
    scores_sql,
)
from riskloom.plans.common_sql import TRAINING_HISTORY
from tests.compare import run_sql
from tests.helpers import to_pandas


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _compute_exact_results(data_dir: str, sql: str, *index_cols: str):
    return run_sql(data_dir, sql).to_pandas().set_index(list(index_cols)).sort_index()


def test_feature_auc(spark, data_dir):
    actual = to_pandas(scores.approx_feature_auc(spark, data_dir), "feature")
    exact = _compute_exact_results(
        data_dir, scores_sql.APPLICATION_FEATURE_AUC, "feature"
    )
    assert actual.drop(columns="auc_estimate").equals(exact.drop(columns="auc"))
    np.testing.assert_allclose(actual.auc_estimate, exact.auc, rtol=0, atol=0.002)


def test_class_densities(spark, data_dir):
    index_cols = ("feature", "target", "grid_index")
    actual = to_pandas(
        distributions.approx_class_densities(spark, data_dir), *index_cols
    )
    exact = _compute_exact_results(
        data_dir, distributions_sql.ALL_CLASS_DENSITIES, *index_cols
    )
    assert actual.index.equals(exact.index)
    np.testing.assert_allclose(actual.x, exact.x, rtol=1e-9, atol=1e-9)
    peak = exact.density.groupby(["feature", "target"]).transform("max")
    assert ((actual.density_estimate - exact.density).abs() <= 0.01 * peak).all()
    assert (actual.density_estimate >= 0).all()


def test_column_cardinality(spark, data_dir):
    index_cols = ("table_name", "column_name")
    actual = to_pandas(audit.approx_column_cardinality(spark, data_dir), *index_cols)
    exact = _compute_exact_results(data_dir, audit_sql.COLUMN_CARDINALITY, *index_cols)
    assert actual.n_values.equals(exact.n_values)
    tolerance = np.where(
        exact.n_distinct <= 1, 0, np.maximum(2, 0.05 * exact.n_distinct)
    )
    assert ((actual.distinct_estimate - exact.n_distinct).abs() <= tolerance).all()


def test_feature_medians(spark, data_dir):
    actual = to_pandas(distributions.approx_feature_medians(spark, data_dir), "feature")
    all_values_sql = (
        f"WITH {TRAINING_HISTORY} FROM training_values UNION ALL FROM training_history"
    )
    by_feature = _compute_exact_results(
        data_dir, all_values_sql, "feature"
    ).value.groupby("feature")
    assert actual.n_values.equals(by_feature.count())
    assert actual.median_estimate.isna().equals(actual.n_values == 0)
    for name, values in by_feature:
        n, estimate = actual.loc[name]
        tolerance = 1e-9 * abs(estimate)
        assert (values < estimate - tolerance).sum() <= 0.501 * n, name
        assert (values > estimate + tolerance).sum() <= 0.501 * n, name
