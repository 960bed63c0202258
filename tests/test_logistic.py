"""Tests for the logistic regression solver and queries against a brute-force NumPy reference."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from riskloom.errors import InputError
from riskloom.models.base import TrainingSet
from riskloom.models.logistic import ModelSpec, fit_logistic
from riskloom.operators.vectors import Features
from riskloom.plans import preparation_sql, streams, training
from tests.compare import run_sql
from tests.helpers import (
    to_pandas,
    fit_reference_logistic,
    pairwise_fold_metrics,
    rows,
    table,
    training_set,
)


@dataclass
class BruteForce:
    """Reference cross-validation on a feature matrix prepared with DuckDB."""

    names: pd.DataFrame
    train: pd.DataFrame
    test: pd.DataFrame

    @classmethod
    def over(cls, data_dir: str, align: bool = True) -> "BruteForce":
        def run_query(sql: str) -> pd.DataFrame:
            alignment_predicate = "count(DISTINCT split) = 2"
            sql = (
                sql
                if align
                else sql.replace(alignment_predicate, "bool_or(split = 'train')")
            )
            return run_sql(data_dir, sql).to_pandas()

        names = run_query(preparation_sql.MODEL_FEATURE_LIST).query("has_values")
        vectors = run_query(preparation_sql.ASSEMBLE_FEATURES).sort_values("sk_id_curr")
        train = vectors.query("split == 'train'").merge(
            run_query(preparation_sql.KFOLD_ASSIGN)
        )
        test = vectors.query("split == 'test'")
        return cls(names.sort_values("ordinal").reset_index(), train, test)

    def fit(self, fold: int, c: float = 1e-4, columns=slice(None)) -> np.ndarray:
        train_rows = self.train[self.train.fold != fold]
        return fit_reference_logistic(
            np.stack(train_rows.features)[:, columns], train_rows.target.values, c
        )

    def scores(self, applications, c: float = 1e-4, columns=slice(None)) -> np.ndarray:
        coefs = np.array([self.fit(fold, c, columns) for fold in range(5)])
        margins = (
            np.stack(applications.features)[:, columns] @ coefs[:, :-1].T + coefs[:, -1]
        )
        return 1 / (1 + np.exp(-margins))

    def out_of_fold(self, scores: np.ndarray) -> np.ndarray:
        return scores[np.arange(len(scores)), self.train.fold]

    def metrics(self, **model_params) -> np.ndarray:
        return pairwise_fold_metrics(
            self.scores(self.train, **model_params), self.train.target, self.train.fold
        )


@pytest.fixture(scope="module")
def expected(odd_dir) -> BruteForce:
    return BruteForce.over(odd_dir)


def _assert_close(actual, desired) -> None:
    np.testing.assert_allclose(actual, desired, rtol=1e-9)


def _generate_noisy_dataset() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    matrix = rng.random((400, 4))
    return matrix, (rng.random(400) < matrix[:, 0] ** 3).astype(int)


def test_solver_matches_reference_coefficients(spark):
    matrix, labels = _generate_noisy_dataset()
    specs = [ModelSpec(0, c=2.0), ModelSpec(1, c=0.1, features=["f0", "f2"])]
    models = fit_logistic(training_set(spark, matrix, labels), specs)
    full_coefs, subset_coefs = models.coefficients
    f0_weight, f2_weight, intercept = fit_reference_logistic(
        matrix[::2, [0, 2]], labels[::2], 0.1
    )
    np.testing.assert_allclose(
        full_coefs, fit_reference_logistic(matrix[1::2], labels[1::2], 2), atol=1e-10
    )
    np.testing.assert_allclose(
        subset_coefs, [f0_weight, 0, f2_weight, 0, intercept], atol=1e-10
    )


@pytest.mark.parametrize("width", [3, 2100])
def test_gradient_converges_to_zero_for_any_feature_count(spark, width):
    rng = np.random.default_rng(width)
    matrix = (rng.random((120, width)) + rng.random((120, 1))) / 2
    labels = (rng.random(120) < matrix[:, 0]).astype(int)
    records = [
        (x, y, i % 2) for i, (x, y) in enumerate(zip(matrix.tolist(), labels.tolist()))
    ]
    vectors_df = table(spark, records, "features array<double>, target int, fold int")
    class_counts = {0: tuple(np.bincount(labels[1::2]))}
    dataset = TrainingSet(
        Features(vectors_df, list(map(str, range(width)))), 120, class_counts
    )
    [(*weights, intercept)] = fit_logistic(dataset, [ModelSpec(0, c=1.0)]).coefficients
    residuals = 1 / (1 + np.exp(-(matrix[1::2] @ weights + intercept))) - labels[1::2]
    assert np.abs([*(residuals @ matrix[1::2] + weights), residuals.sum()]).max() < 1e-9


def test_solver_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not converge in 2 passes"):
        fit_logistic(
            training_set(spark, *_generate_noisy_dataset()),
            [ModelSpec(0, c=2.0)],
            max_passes=2,
        )


def test_tree_aggregation_over_many_partitions_matches_reference(spark):
    matrix, labels = _generate_noisy_dataset()
    [actual] = fit_logistic(
        training_set(spark, matrix, labels, 20), [ModelSpec(0)]
    ).coefficients
    expected_coefs = fit_reference_logistic(matrix[1::2], labels[1::2], 1e-4)
    np.testing.assert_allclose(actual, expected_coefs, atol=1e-12)


def test_solver_halves_step_size_on_overshoot(spark):
    labels = np.array([1, 1] + [0] * 998)
    [(weight, intercept)] = fit_logistic(
        training_set(spark, labels[:, None], labels), [ModelSpec(0, c=1e4)]
    ).coefficients
    residuals = 1 / (1 + np.exp(-(weight * labels + intercept))) - labels
    assert residuals.sum() == pytest.approx(0, abs=1e-9)
    assert 1e4 * residuals[0] + weight == pytest.approx(0, abs=1e-6)


def test_solver_rejects_single_class_training_data(spark):
    with pytest.raises(InputError, match="outside fold 0 hold only one class"):
        fit_logistic(training_set(spark, [[1], [2], [3]], [1, 0, 0]), [ModelSpec(0)])


def test_train_and_score_writes_fold_averaged_probabilities(
    spark, odd_dir, expected, tmp_path
):
    predictions_df = training.train_and_score_logistic(spark, odd_dir, str(tmp_path))
    _assert_close(
        to_pandas(predictions_df, "sk_id_curr").target,
        expected.scores(expected.test).mean(axis=1),
    )
    output_df = spark.read.csv(
        f"{tmp_path}/logreg_combined", header=True, inferSchema=True
    )
    assert (output_df.columns, rows(output_df)) == (
        ["sk_id_curr", "target"],
        rows(predictions_df),
    )
    _assert_close(
        to_pandas(spark.read.parquet(f"{tmp_path}/logreg_metrics"), "fold"),
        expected.metrics(),
    )
    shapes = rows(spark.read.parquet(f"{tmp_path}/logreg_shapes"))
    assert (
        "preprocessed",
        "application_test",
        len(expected.test),
        len(expected.names),
    ) in shapes


def test_out_of_fold(spark, odd_dir, expected):
    actual = to_pandas(training.logistic_out_of_fold(spark, odd_dir), "sk_id_curr")
    _assert_close(actual[["fold", "target"]], expected.train[["fold", "target"]])
    _assert_close(
        actual.probability, expected.out_of_fold(expected.scores(expected.train))
    )


def test_metrics(spark, odd_dir, expected):
    _assert_close(
        to_pandas(training.logistic_cv_metrics(spark, odd_dir), "fold"),
        expected.metrics(),
    )


def test_odds_ratios(spark, odd_dir, expected):
    actual = to_pandas(
        training.logistic_odds_ratios(spark, odd_dir), "fold", "feature"
    ).odds_ratio
    expected_ratios = np.exp([expected.fit(fold) for fold in range(5)])
    assert actual.size == expected_ratios.size
    _assert_close(
        actual.unstack()[[*expected.names.feature, "(intercept)"]], expected_ratios
    )


def test_penalty_search(spark, odd_dir, expected):
    actual = to_pandas(training.logistic_penalty_search(spark, odd_dir), "log10_c")
    _assert_close(
        actual, [expected.metrics(c=10.0**log10_c)[-1] for log10_c in range(-4, 1)]
    )


def test_history_feature_lift(spark, odd_dir, expected):
    actual = to_pandas(training.history_feature_lift(spark, odd_dir), "feature_set")
    excluded_origins = {
        "application": "loan|client",
        "with_loans": "client",
        "combined": "nothing",
    }
    for name, pattern in excluded_origins.items():
        columns = np.flatnonzero(~expected.names.origin.str.match(pattern))
        _assert_close(
            actual.loc[name], [len(columns), *expected.metrics(columns=columns)[-1]]
        )


def test_strongest_feature_refit(spark, odd_dir, expected):
    actual = to_pandas(
        training.strongest_feature_refit(spark, odd_dir), "fold", "sk_id_curr"
    )
    for fold, validation_rows in expected.train.groupby("fold"):
        train_rows = expected.train[expected.train.fold != fold]
        values = pd.DataFrame(np.stack(train_rows.features), train_rows.index)
        abs_corr = (
            values.loc[:, values.nunique() > 1]
            .corrwith(train_rows.target)
            .round(9)
            .abs()
        )
        top_features = expected.names.assign(weakness=-abs_corr).sort_values(
            ["weakness", "feature"]
        )[:10]
        assert {tuple(names) for names in actual.loc[fold].chosen} == {
            tuple(top_features.feature)
        }
        _assert_close(
            actual.loc[fold].probability,
            expected.scores(validation_rows, columns=top_features.index)[:, fold],
        )


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, expected):
    actual = to_pandas(
        training.cross_validation_resume(spark, odd_dir), "sk_id_curr", "fold"
    )
    _assert_close(actual.probability.unstack(), expected.scores(expected.test))
    assert actual.run_no.unstack().drop_duplicates().values.tolist() == [
        [1, 1, 2, 2, 2]
    ]


def test_saved_models_give_same_scores_in_batch_and_streaming(spark, odd_dir):
    unaligned = BruteForce.over(odd_dir, align=False)
    batch_scores = to_pandas(training.saved_model_scoring(spark, odd_dir), "sk_id_curr")
    _assert_close(batch_scores.target, unaligned.scores(unaligned.test).mean(axis=1))
    test = pd.read_parquet(f"{odd_dir}/application_test.parquet").sort_values(
        "sk_id_curr"
    )
    # All schooling values and the "new" segment are categories absent from the training data.
    assert batch_scores.n_unseen.tolist() == (1 + (test.segment == "new")).tolist()

    stream_scores = to_pandas(
        streams.stream_application_scoring(spark, odd_dir), "sk_id_curr"
    )
    assert stream_scores.target.equals(batch_scores.target)
    borrower_ids = pd.read_parquet(f"{odd_dir}/bureau.parquet").sk_id_curr
    assert (
        stream_scores.has_loans.tolist() == test.sk_id_curr.isin(borrower_ids).tolist()
    )
