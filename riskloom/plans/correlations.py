"""Queries for feature correlations with the loan default label and with each other."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import numeric_columns
from riskloom.jobs.analysis import select_numeric_columns, write_correlation_report
from riskloom.operators import correlation
from riskloom.operators.vectors import Features
from riskloom.plans.common import resolve_output_folder, training_history
from riskloom.schema import LABEL, TRAIN
from riskloom.sources.tables import resolve_table_path, read_table


def correlation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the lowest and highest label correlations and the top-feature matrix."""
    train_path = resolve_table_path(spark, data_dir, TRAIN)
    report = write_correlation_report(
        spark, train_path, resolve_output_folder(spark, output)
    )
    extremes = report.extremes.selectExpr(
        "section", "ordinal", "feature", f"'{LABEL}' AS other_feature", "corr"
    )
    matrix = report.matrix.selectExpr(
        "'matrix'", "ordinal_a", "feature_a", "feature_b", "corr"
    )
    return extremes.union(matrix)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric application columns by signed and absolute correlation with the label."""
    return correlation.with_ranks(_application_correlations(spark, data_dir))


def correlation_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 application columns most correlated with repayment."""
    return correlation.lowest(_application_correlations(spark, data_dir))


def correlation_highest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 application columns most correlated with default."""
    return correlation.highest(_application_correlations(spark, data_dir))


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest label correlations in one table, e.g. for a bar chart."""
    return correlation.extremes(_application_correlations(spark, data_dir))


def correlation_strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 application columns with the largest absolute correlation with the label."""
    return correlation.top_correlations(_application_correlations(spark, data_dir))


def strongest_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap data for the label and its 10 most strongly correlated application columns."""
    train = read_table(spark, data_dir, TRAIN)
    names = correlation.top_feature_names(
        correlation.label_correlations(select_numeric_columns(train))
    )
    return correlation.build_heatmap_table(Features.pack(train, names, [LABEL]), names)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric application columns using pairwise complete observations."""
    train = read_table(spark, data_dir, TRAIN)
    return correlation.correlation_matrix(Features.pack(train, numeric_columns(train)))


def indicator_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's default rate and its one-hot indicator's label correlation."""
    return correlation.indicator_correlations(read_table(spark, data_dir, TRAIN))


def history_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank history features by signed and absolute correlation with the label."""
    return correlation.with_ranks(
        correlation.label_correlations(training_history(spark, data_dir))
    )


def history_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every unordered pair of history features to identify redundant ones."""
    matrix = correlation.correlation_matrix(training_history(spark, data_dir))
    return matrix.where("feature_a < feature_b")


def combined_strongest_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap data for the label and its 10 most strongly correlated features.

    Both application and history features are considered.
    """
    features = training_history(
        spark, data_dir, lambda train: numeric_columns(train, [LABEL])
    )
    features = features.materialized()
    names = correlation.top_feature_names(correlation.label_correlations(features))
    return correlation.build_heatmap_table(features, names)


def _application_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.label_correlations(
        select_numeric_columns(read_table(spark, data_dir, TRAIN))
    )
