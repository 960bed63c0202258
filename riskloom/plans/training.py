"""Queries that cross-validate models and report on them."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.resumable import ResumableTraining
from riskloom.jobs.scoring import fit_and_save, score_applications
from riskloom.jobs.training import compare_models, train_and_score
from riskloom.models import experiments, pruning
from riskloom.models.boosting import Boosting
from riskloom.models.cross_validation import cross_validate
from riskloom.models.data import ModelData
from riskloom.models.forest import Forest
from riskloom.models.logistic import LogisticLearner
from riskloom.plans.common import resolve_output_folder
from riskloom.schema import LABEL
from riskloom.sources.inputs import Inputs, Locations
from riskloom.sources.tables import write_table

# The training job defaults to 10,000 trees. On 15,000 applications, 30 rounds come within 0.01
# of the best validation AUC, and 120 rounds take every fold past its best iteration.
QUICK_ROUNDS = 30
CURVE_ROUNDS = 120

# Kept low because pruning refits every fold at each step.
PRUNING_ROUNDS = 10


def train_and_score_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job with logistic regression and return the predictions it wrote."""
    locations = Locations.in_folder(spark, data_dir)
    return train_and_score(
        spark, locations, resolve_output_folder(spark, output)
    ).run.predictions()


def train_and_score_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the training job with random forests and return each application's probability."""
    locations = Locations.in_folder(spark, data_dir)
    report = train_and_score(
        spark, locations, resolve_output_folder(spark, output), "rf"
    )
    return report.run.probabilities().drop(LABEL)


def train_and_score_boosting(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = QUICK_ROUNDS,
) -> DataFrame:
    """Run the training job with boosted trees and return each application's probability."""
    locations = Locations.in_folder(spark, data_dir)
    report = train_and_score(
        spark, locations, resolve_output_folder(spark, output), "lgb", rounds=rounds
    )
    return report.run.probabilities().drop(LABEL).selectExpr("*", f"{rounds} AS rounds")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratio of each feature in each fold's logistic model."""
    return experiments.odds_ratios(_data(spark, data_dir), LogisticLearner())


def logistic_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold logistic regression probability for each training application."""
    return cross_validate(_data(spark, data_dir), LogisticLearner()).out_of_fold()


def logistic_cv_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation AUC for logistic regression, per fold and overall."""
    return cross_validate(_data(spark, data_dir), LogisticLearner()).metrics()


def forest_cv_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write random forest scores to ``rf_scores`` and return their training and validation AUC."""
    run = cross_validate(_data(spark, data_dir), Forest())
    return run.stored(f"{resolve_output_folder(spark, output)}/rf_scores").metrics()


def boosting_cv_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = QUICK_ROUNDS,
) -> DataFrame:
    """Write boosting scores to ``lgb_scores`` and return their training and validation AUC."""
    run = cross_validate(_data(spark, data_dir), Boosting(rounds))
    metrics = run.stored(f"{resolve_output_folder(spark, output)}/lgb_scores").metrics()
    return metrics.selectExpr("*", f"{rounds} AS rounds")


def forest_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their share of the random forests' impurity decrease."""
    return cross_validate(_data(spark, data_dir), Forest()).importance_ranking()


def boosting_importance_ranking(
    spark: SparkSession, data_dir: str, rounds: int = QUICK_ROUNDS
) -> DataFrame:
    """Rank all features by their split count in the boosted trees."""
    return cross_validate(_data(spark, data_dir), Boosting(rounds)).importance_ranking()


def boosting_round_auc(
    spark: SparkSession, data_dir: str, rounds: int = CURVE_ROUNDS
) -> DataFrame:
    """Return training and validation AUC per boosting round to show where overfitting starts."""
    return experiments.learning_curves(_data(spark, data_dir), Boosting(rounds))


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = QUICK_ROUNDS,
) -> DataFrame:
    """Rank the three model types by out-of-fold AUC on the same features and folds."""
    locations = Locations.in_folder(spark, data_dir)
    learners = [LogisticLearner(), Forest(), Boosting(rounds)]
    return compare_models(
        spark, locations, resolve_output_folder(spark, output), learners
    )


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression at C = 0.0001 to 1 to assess the strong default penalty."""
    return experiments.penalty_search(_data(spark, data_dir), range(-4, 1))


def history_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift from adding loan and then statement features to application features."""
    return experiments.compare_feature_sets(
        _data(spark, data_dir), experiments.HISTORY_STAGES
    )


def strongest_feature_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit logistic models on each fold's top 10 features and return out-of-fold probabilities."""
    return experiments.refit_on_strongest(_data(spark, data_dir))


def importance_pruning_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: int = PRUNING_ROUNDS,
) -> DataFrame:
    """Iteratively drop the features with the lowest boosting importance and return the rest.

    Writes the selected features to ``pruned_features`` and each step's AUCs to ``pruning_steps``.
    """
    steps = pruning.prune_features(_data(spark, data_dir), Boosting(rounds))
    folder = resolve_output_folder(spark, output)
    write_table(pruning.build_steps_table(spark, steps), f"{folder}/pruning_steps")
    return write_table(
        pruning.build_selected_features_table(spark, steps), f"{folder}/pruned_features"
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save logistic models, then reload them to score the test applications."""
    train, test, loans, statements = Locations.in_folder(spark, data_dir)
    model_folder = f"{resolve_output_folder(spark, output)}/saved_models"
    fit_and_save(spark, train, loans, statements, model_folder)
    return score_applications(spark, test, loans, statements, model_folder).drop(
        "has_loans"
    )


def cross_validation_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, first_folds: int = 2
) -> DataFrame:
    """Cross-validate ``first_folds`` folds, then resume and return every fold's test scores."""
    locations = Locations.in_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    ResumableTraining(spark, locations, folder, LogisticLearner()).run(
        max_folds=first_folds
    )
    resumed_job = ResumableTraining(spark, locations, folder, LogisticLearner())
    resumed_job.run()
    return resumed_job.test_scores()


def _data(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData.build(Inputs.from_folder(spark, data_dir))
