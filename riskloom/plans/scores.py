"""ROC and AUC queries for how well individual scores and features predict default."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import feature_columns
from riskloom.functions.sql import constant_array, number
from riskloom.jobs.analysis import select_numeric_features
from riskloom.operators.auc import (
    auc,
    estimate_auc,
    compute_fold_metrics,
    compute_roc_curve,
)
from riskloom.operators.folds import fold_column
from riskloom.operators.medians import exact_medians
from riskloom.operators.projection import drop_missing
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import unpivot_categories
from riskloom.plans.common import training_history
from riskloom.schema import (
    BENCHMARK_SCORE,
    DEFAULT_FOLDS,
    EXTERNAL_SCORES,
    LABEL,
    TRAIN,
)
from riskloom.sources.tables import read_table

# Round to nine decimals so that sums and means differing only by summation order rank as ties.
_DENOISED = "if(abs(value) < 1e15D, rint(value * 1e9D) / 1e9D, value)"


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's exact AUC. Scores are negated, as higher means lower risk."""
    scores = Features.pack(read_table(spark, data_dir, TRAIN), EXTERNAL_SCORES, [LABEL])
    risk_df = scores.observations(LABEL).selectExpr("*", "-value AS risk")
    return scores.named(auc(risk_df, ["position"], "risk"))


def external_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external score's ROC curve, with default as the positive class."""
    scores = Features.pack(read_table(spark, data_dir, TRAIN), EXTERNAL_SCORES, [LABEL])
    return scores.named(compute_roc_curve(scores.values(LABEL), ["position"], "value"))


def external_score_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fold metrics for the median-imputed third external score, the model baseline."""
    train_df = read_table(spark, data_dir, TRAIN)
    median_row = exact_medians(
        Features.pack(train_df, [BENCHMARK_SCORE]), train_df.count()
    ).first()
    median_sql = f"{constant_array([median_row.median_value], 'double')}[0]"
    # An unlabelled placeholder row makes empty folds appear without affecting the metrics.
    placeholder_df = spark.range(0, 1, numPartitions=1).selectExpr("0 AS fold")
    folds_df = train_df.select(LABEL, BENCHMARK_SCORE, fold_column(train_df))
    risk_df = folds_df.unionByName(placeholder_df, allowMissingColumns=True).selectExpr(
        "fold",
        LABEL,
        f"-coalesce({number(BENCHMARK_SCORE)}, {median_sql}) AS risk",
        f"explode(sequence(0, {DEFAULT_FOLDS - 1})) AS model_fold",
    )
    return compute_fold_metrics(risk_df, score="risk")


def score_auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the third external score within each applicant category."""
    scored_df = drop_missing(read_table(spark, data_dir, TRAIN), BENCHMARK_SCORE)
    risk_df = unpivot_categories(
        scored_df.selectExpr("*", f"-{BENCHMARK_SCORE} AS risk"), ["risk", LABEL]
    )
    return auc(
        risk_df.where("category IS NOT NULL"), ["column_name", "category"], "risk"
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of every application and history feature.

    An AUC below 0.5 means that higher values indicate lower default risk.
    """
    features = training_history(spark, data_dir, feature_columns)
    scores_df = features.observations(LABEL).selectExpr(
        "position", LABEL, f"{_DENOISED} AS score"
    )
    return features.named(auc(scores_df, ["position"]))


def approx_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each application feature's AUC to within 0.002, without ranking the rows."""
    features = select_numeric_features(read_table(spark, data_dir, TRAIN))
    return features.named(estimate_auc(features))
