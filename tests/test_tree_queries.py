"""Tests for tree-model queries: held-out performance and consistency with saved scores."""

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import preparation_sql, training
from tests.compare import run_sql
from tests.helpers import (
    to_pandas,
    pairwise_auc,
    pairwise_fold_metrics,
    rows,
    training_set,
)


def _compute_metrics_from_saved_scores(path: str) -> np.ndarray:
    train = pd.read_parquet(path).query("split == 'train'")
    return pairwise_fold_metrics(
        np.stack(train.probabilities), train.target, train.fold
    )


@pytest.mark.parametrize(
    ("query", "model_type"),
    [
        (training.train_and_score_forest, "rf"),
        (training.train_and_score_boosting, "lgb"),
    ],
)
def test_training_learns_signal_without_leakage(
    spark, medium_dir, tmp_path, query, model_type
):
    result = query(spark, medium_dir, str(tmp_path))
    predictions = to_pandas(result, "split", "sk_id_curr")
    train, test = (
        pd.read_parquet(f"{medium_dir}/application_{split}.parquet").merge(
            predictions.loc[split], on="sk_id_curr"
        )
        for split in ("train", "test")
    )
    assert (len(train), len(test)) == (1500, 300)
    assert predictions.probability.between(0, 1).all()
    assert train.fold.notna().all() and test.fold.isna().all()
    assert 0.7 < pairwise_auc(train.probability, train.target) < 0.88
    assert test.probability.corr(test.ext_source_3) < 0
    assert test.probability.mean() == pytest.approx(train.probability.mean(), abs=0.06)

    saved_df = spark.read.csv(
        f"{tmp_path}/{model_type}_combined", header=True, inferSchema=True
    )
    assert rows(saved_df) == rows(
        result.where("split = 'test'").select("sk_id_curr", "probability")
    )
    overall = (
        pd.read_parquet(f"{tmp_path}/{model_type}_metrics")
        .set_index("fold")
        .loc["overall"]
    )
    assert (
        overall.train
        > overall.valid
        == pytest.approx(pairwise_auc(train.probability, train.target))
    )
    top_features = pd.read_parquet(f"{tmp_path}/{model_type}_importances").query(
        "in_top_15"
    )
    assert len(top_features) == 15
    assert {"ext_source_2", "ext_source_3"} <= set(top_features.feature)


@pytest.mark.parametrize(
    ("query", "model_type"),
    [(training.forest_cv_metrics, "rf"), (training.boosting_cv_metrics, "lgb")],
)
def test_cv_metrics_match_saved_scores(spark, odd_dir, tmp_path, query, model_type):
    metrics = to_pandas(query(spark, odd_dir, str(tmp_path)), "fold")[
        ["train", "valid"]
    ]
    expected = _compute_metrics_from_saved_scores(f"{tmp_path}/{model_type}_scores")
    np.testing.assert_allclose(metrics, expected)
    # One edge-case column is missing only for defaulters, so it leaks the target unless imputed.
    assert (
        metrics.valid["overall"] == 1
        if model_type == "lgb"
        else metrics.valid["overall"] > 0.55
    )


def _validate_ranking(result, expected_names) -> pd.DataFrame:
    ranking = to_pandas(result, "feature_rank")
    assert sorted(ranking.feature) == sorted(expected_names)
    assert ranking.index.tolist() == list(range(1, len(ranking) + 1))
    assert ranking.equals(
        ranking.sort_values(["importance", "feature"], ascending=[False, True])
    )
    assert ranking.importance_normalized.sum() == pytest.approx(1)
    assert ranking.query("feature == 'flag_const'").importance.item() == 0
    return ranking


def test_importance_rankings_list_every_feature(spark, odd_dir):
    features = run_sql(odd_dir, preparation_sql.MODEL_FEATURE_LIST).to_pandas()
    all_names = features.feature
    nonempty_names = features.query("has_values").feature
    forest = _validate_ranking(
        training.forest_importance_ranking(spark, odd_dir), nonempty_names
    )
    assert forest.importance.sum() == pytest.approx(1)
    boosting = _validate_ranking(
        training.boosting_importance_ranking(spark, odd_dir, rounds=3), all_names
    )
    np.testing.assert_allclose(
        boosting.importance * 5, np.rint(boosting.importance * 5)
    )


def test_learning_curves_flag_earliest_best_round_per_fold(spark, odd_dir):
    curves = to_pandas(
        training.boosting_round_auc(spark, odd_dir, rounds=5), "fold", "round_no"
    )
    assert curves.index.tolist() == [
        (fold, n) for fold in range(5) for n in range(1, 6)
    ]
    assert (
        curves.index[curves.is_best].tolist()
        == curves.valid.groupby("fold").idxmax().tolist()
    )
    train_auc = curves.train.unstack()
    assert (train_auc[5] >= train_auc[1]).all()


def test_model_comparison_ranks_by_pooled_validation_auc(spark, odd_dir, tmp_path):
    result = training.model_comparison(spark, odd_dir, str(tmp_path), rounds=2)
    ranking = to_pandas(result, "model_rank")
    assert ranking.index.tolist() == [1, 2, 3]
    assert ranking.valid.is_monotonic_decreasing
    by_type = ranking.set_index("model_type")
    assert (
        by_type.n_features["lgb"]
        > by_type.n_features["rf"]
        == by_type.n_features["logreg"]
    )
    for model_type, (_, *overall) in by_type.iterrows():
        expected = _compute_metrics_from_saved_scores(
            f"{tmp_path}/{model_type}_scores"
        )[-1]
        np.testing.assert_allclose(overall, expected)
        assert (tmp_path / f"{model_type}_combined" / "_SUCCESS").exists()


def test_pruning_stops_on_auc_drop_and_keeps_predictive_features(
    spark, medium_dir, tmp_path
):
    result = training.importance_pruning_refit(
        spark, medium_dir, str(tmp_path), rounds=3
    )
    selected = to_pandas(result, "feature")
    steps = pd.read_parquet(f"{tmp_path}/pruning_steps").sort_values("step")
    assert len(steps) > 1 and (steps.n_features.diff()[1:] < 0).all()
    assert (
        steps.accepted.tolist()
        == (steps.valid >= steps.valid.cummax() - 0.002).tolist()
    )
    assert steps.accepted[:-1].all()
    assert (
        len(selected)
        == steps.query("accepted").n_used.iloc[-1]
        < steps.n_features.iloc[0] / 2
    )
    assert {"ext_source_2", "ext_source_3"} <= set(selected.index)
