"""Tests for exact and approximate AUC against a brute-force pairwise reference."""

import numpy as np

from riskloom.operators.auc import (
    auc,
    estimate_auc,
    compute_fold_metrics,
    compute_roc_curve,
)
from tests.helpers import make_features, to_pandas, pairwise_auc, rows, table


def _generate_edge_case_scores(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    labels = (rng.random(n_rows) < 0.1).astype(int)
    signal = rng.normal(labels, 1)
    outlier_scores = np.where(np.arange(n_rows) == 0, 1e12, 0.09 + signal * 1e-9)
    tied_scores = np.where(rng.random(n_rows) < 0.4, 0.25, signal)
    return (
        np.column_stack(
            [signal, signal > 1, np.round(-signal), outlier_scores, tied_scores]
        ),
        labels,
    )


def test_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    records = [
        ("a", 0.1, 0),
        ("a", 0.4, 0),
        ("a", 0.4, 1),
        ("a", 0.8, 1),
        ("a", None, 1),
    ]
    records += [("b", 0.3, 1), ("c", None, 0), ("d", 0.0, 1), ("d", -0.0, 0)]
    actual = rows(
        auc(table(spark, records, "g string, score double, target int"), ["g"])
    )
    assert actual == [
        ("a", 2, 2, 0.875),
        ("b", 1, 0, None),
        ("c", 0, 0, None),
        ("d", 1, 1, 0.5),
    ]


def test_auc_is_exact_for_groups_spanning_partitions(spark, many_partitions):
    matrix, labels = _generate_edge_case_scores(3000)
    auc_df = auc(
        make_features(spark, matrix, labels).values("target"), ["position"], "value"
    )
    expected = [pairwise_auc(column, labels) for column in matrix.T]
    np.testing.assert_allclose(to_pandas(auc_df, "position").auc, expected, rtol=1e-13)


def test_roc_curve_accumulates_across_partitions(spark, many_partitions):
    matrix, labels = _generate_edge_case_scores(500)
    values_df = make_features(spark, matrix, labels).values("target")
    curve = to_pandas(
        compute_roc_curve(values_df, ["position"], "value"), "position", "cutoff"
    )
    for position, column in enumerate(matrix.T):
        is_rejected = column <= np.unique(column)[:, None]
        np.testing.assert_array_equal(
            curve.loc[position].n_caught, is_rejected @ labels
        )
        np.testing.assert_allclose(
            curve.loc[position].fpr, is_rejected[:, labels == 0].mean(axis=1)
        )


def test_overall_metrics_pool_validation_scores_and_average_training_auc(spark):
    validation_rows = [(0, 0, 0.1, 0), (0, 0, 0.2, 1), (1, 1, 0.3, 0), (1, 1, 0.4, 1)]
    train_rows = [(0, 1, 0.1, 0), (0, 1, 0.9, 1), (1, 0, 0.5, 0), (1, 0, 0.5, 1)]
    schema = "model_fold int, fold int, score double, target int"
    scores_df = table(spark, validation_rows + train_rows, schema)
    assert rows(compute_fold_metrics(scores_df)) == [
        ("0", 1, 1),
        ("1", 0.5, 1),
        ("overall", 0.75, 0.75),
    ]


def test_auc_estimate_is_within_tolerance_with_ties_and_outliers(spark):
    matrix, labels = _generate_edge_case_scores(20_000)
    estimates = to_pandas(
        estimate_auc(make_features(spark, matrix, labels)), "position"
    )
    expected = [pairwise_auc(column, labels) for column in matrix.T]
    np.testing.assert_allclose(estimates.auc_estimate, expected, rtol=0, atol=0.002)
    assert set(estimates.n_positive) == {labels.sum()}
