"""Tests for medians, imputation, scaling, fold assignment and class weights."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import InputError, MissingColumnError
from riskloom.operators.folds import class_weights, fold_column
from riskloom.operators.medians import class_medians, exact_medians
from riskloom.operators.ordered import ROWS_PER_TASK
from riskloom.operators.scaling import Scaling
from riskloom.plans.preparation import assemble_features, model_feature_list
from riskloom.sources.tables import write_table
from tests.helpers import make_features, to_pandas, rows, table

pytestmark = pytest.mark.filterwarnings("ignore:Mean of empty slice")


def _generate_edge_case_columns(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    parity = np.arange(num_rows) % 2
    return np.column_stack(
        [
            rng.normal(size=num_rows),
            np.where(np.arange(num_rows) == 5, np.nan, rng.lognormal(0, 9, num_rows)),
            parity * 1e9,
            parity * 10 + rng.random(num_rows),
            np.where(rng.random(num_rows) < 0.49, 0.0, rng.random(num_rows)),
            np.where(rng.random(num_rows) < 0.51, 1.0, rng.random(num_rows)),
            0.3 + rng.integers(-3, 3, num_rows) * np.spacing(0.3),
            np.where(rng.random(num_rows) < 0.7, -np.inf, rng.random(num_rows)),
            np.where(np.arange(num_rows) < 2, np.arange(num_rows), np.nan),
            np.full(num_rows, 4.0),
            np.full(num_rows, np.nan),
        ]
    )


@pytest.mark.parametrize(
    ("task_rows", "margin"),
    [(ROWS_PER_TASK, 5), (1000, 5), (1000, 0), (1, 5)],
    ids=["no bracket", "bracket", "bracket misses", "sample too small"],
)
def test_medians_are_exact_regardless_of_sampling(
    spark, many_partitions, monkeypatch, task_rows, margin
):
    monkeypatch.setattr("riskloom.operators.medians._MARGIN", margin)
    matrix = _generate_edge_case_columns(40_000)
    actual = to_pandas(
        exact_medians(make_features(spark, matrix), len(matrix), task_rows), "position"
    )
    expected = pd.DataFrame(matrix).agg(["count", "median", "min", "max"]).T
    np.testing.assert_array_equal(actual, expected)


def test_class_medians_are_exact_with_bracketing(spark):
    matrix = _generate_edge_case_columns(3001)
    labels = (matrix[:, 0] > 1).astype(int)
    actual = to_pandas(
        class_medians(make_features(spark, matrix, labels), task_rows=100), "position"
    )
    by_class = [
        pd.DataFrame(matrix[labels == y]).agg(["count", "median"]).T for y in (0, 1)
    ]
    np.testing.assert_array_equal(actual, np.hstack(by_class))


def test_scaling_imputes_interpolated_median_and_does_not_clip(spark, tmp_path):
    nan = np.nan
    train = make_features(
        spark, [[1, 5, nan], [2, 5, nan], [3, 5, nan], [4, 5, nan], [nan] * 3]
    )
    scaling_df = write_table(Scaling.fit(train).table(spark), str(tmp_path))
    scaling = Scaling.from_table(scaling_df)
    test = make_features(spark, [[nan, nan, 1], [7, 7, 1]])
    assert scaling.fill(test).names == ["f0", "f1"]
    assert rows(scaling.fill(test).wide()) == [(2.5, 5), (7, 7)]
    assert rows(scaling.apply(test).wide()) == [(0.5, 0), (2, 2)]
    with pytest.raises(MissingColumnError, match="f1"):
        scaling.apply(test.select(["f0"]))


def test_vector_metadata_contains_feature_names(spark, small_dir):
    names = assemble_features(spark, small_dir).schema["features"].metadata["names"]
    feature_list_df = (
        model_feature_list(spark, small_dir).where("has_values").orderBy("ordinal")
    )
    assert names == [row.feature for row in feature_list_df.collect()]


@pytest.mark.parametrize(("count", "folds"), [(0, 5), (3, 5), (13, 5), (100_003, 7)])
def test_folds_are_contiguous_in_hash_order(spark, count, folds):
    ids = spark.range(-2, count - 2, numPartitions=3).toDF("sk_id_curr")
    shuffled = sorted(
        range(-2, count - 2), key=lambda i: hashlib.md5(b"50:%d" % i).hexdigest()
    )
    expected = {
        i: fold
        for fold, chunk in enumerate(np.array_split(shuffled, folds))
        for i in chunk
    }
    assert dict(ids.select("sk_id_curr", fold_column(ids, folds)).collect()) == expected


def test_fold_column_rejects_single_fold(spark):
    with pytest.raises(InputError, match="at least 2 folds"):
        fold_column(spark.range(5).toDF("sk_id_curr"), folds=1)


def test_class_weights_exclude_held_out_fold(spark):
    folds_df = table(
        spark, [(0, 1), (1, 0), (1, 0), (1, 0), (1, 1)], "fold int, target int"
    )
    assert rows(class_weights(folds_df, 2)) == [
        (0, 0, 3, 2 / 3),
        (0, 1, 1, 2),
        (1, 1, 1, 1),
    ]
