"""Queries for feature distributions, overall and by target class."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import feature_columns
from riskloom.functions.sql import constant_array
from riskloom.jobs.analysis import (
    select_numeric_columns,
    select_numeric_features,
    write_class_density,
    write_class_report,
    write_history_densities,
)
from riskloom.operators.correlation import label_correlations, top_feature_names
from riskloom.operators.density import class_densities, zero_negligible_densities
from riskloom.operators.medians import class_medians, estimated_medians
from riskloom.operators.vectors import Features
from riskloom.plans.common import resolve_output_folder, training_history
from riskloom.schema import LABEL, LOANS, STATEMENTS, TRAIN
from riskloom.sources.tables import resolve_table_path, read_table


def class_density(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the density of the third external score for repaid and defaulted applications."""
    train_path = resolve_table_path(spark, data_dir, TRAIN)
    return write_class_density(
        spark, train_path, resolve_output_folder(spark, output)
    ).drop("feature")


def class_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each application feature's correlation with the label and its median per class."""
    train_path = resolve_table_path(spark, data_dir, TRAIN)
    return write_class_report(
        spark, train_path, resolve_output_folder(spark, output)
    ).summary


def history_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history feature's exact median for repaid and defaulted applications."""
    features = training_history(spark, data_dir).materialized()
    return features.named(class_medians(features))


def history_feature_densities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each history feature's density for repaid and defaulted applications."""
    table_paths = (
        resolve_table_path(spark, data_dir, name) for name in (TRAIN, LOANS, STATEMENTS)
    )
    return write_history_densities(
        spark, *table_paths, resolve_output_folder(spark, output)
    ).curves


def strongest_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class densities for the 10 application columns most correlated with the label."""
    train_df = read_table(spark, data_dir, TRAIN)
    top_features = top_feature_names(
        label_correlations(select_numeric_columns(train_df))
    )
    return zero_negligible_densities(
        class_densities(Features.pack(train_df, top_features, [LABEL]))
    ).selectExpr(
        "feature",
        f"int(array_position({constant_array(top_features, 'string')}, feature)) AS strength_rank",
        LABEL,
        "grid_index",
        "x",
        "density",
    )


def approx_class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate class densities of all application features to within 1% of each curve's peak."""
    densities_df = class_densities(
        select_numeric_features(read_table(spark, data_dir, TRAIN)), exact=False
    )
    return densities_df.withColumnRenamed("density", "density_estimate")


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians of all application and history features in a single pass."""
    features = training_history(spark, data_dir, feature_columns)
    return features.named(estimated_medians(features))
