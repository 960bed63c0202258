"""Preprocessing queries: encoding, imputation, scaling, feature assembly and fold assignment."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import feature_columns
from riskloom.functions.sql import constant_array
from riskloom.models.data import IS_TEST, IS_TRAIN, encode_applications
from riskloom.models.layout import FeatureLayout
from riskloom.operators.encoding import alignment_report, unpivot_indicators, one_hot
from riskloom.operators.folds import class_weights, fold_column
from riskloom.operators.scaling import Scaling
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import fit_vocabularies
from riskloom.plans.common import resolve_output_folder
from riskloom.schema import APPLICANT_ID, LABEL, TEST, TRAIN
from riskloom.sources.inputs import Inputs, union_applications
from riskloom.sources.tables import read_table, write_table

_KEYS = ("split", APPLICANT_ID)


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode every application using the categories present in both train and test.

    The wide tables are written to ``train_encoded`` and ``test_encoded``.
    """
    train_df = read_table(spark, data_dir, TRAIN)
    test_df = read_table(spark, data_dir, TEST)
    [vocabulary] = fit_vocabularies((train_df, test_df))
    encoded_df = one_hot(union_applications(train_df, test_df), vocabulary, _KEYS)
    _write_splits(encoded_df, resolve_output_folder(spark, output), "encoded")
    return unpivot_indicators(encoded_df, vocabulary, _KEYS)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which encoded columns train and test share, and how many rows populate each."""
    return alignment_report(
        read_table(spark, data_dir, TRAIN), read_table(spark, data_dir, TEST)
    )


def model_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model feature's name, position and origin, and whether it has training values."""
    inputs = Inputs.from_folder(spark, data_dir)
    layout = FeatureLayout.fit(inputs)
    train_features = encode_applications(inputs, layout).where(IS_TRAIN)
    origins = [
        origin for origin, names in layout.names_by_origin().items() for _ in names
    ]
    feature_list_df = (
        train_features.observations()
        .groupBy("position")
        .agg(
            F.expr("position + 1 AS ordinal"),
            F.expr(f"{constant_array(origins, 'string')}[position] AS origin"),
            F.expr("count(value) > 0 AS has_values"),
        )
    )
    return train_features.named(feature_list_df)


def median_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute numeric application features with training medians, flagged by ``was_missing``.

    The wide tables are written to ``train_filled`` and ``test_filled``.
    """
    numeric_features, scaling = _fit_application_scaling(spark, data_dir)
    selected = numeric_features.select(scaling.names)
    imputed = scaling.fill(
        Features(selected.rows.selectExpr("*", "features AS given"), selected.names)
    )
    _write_splits(
        imputed.wide(*_KEYS, LABEL), resolve_output_folder(spark, output), "filled"
    )
    return imputed.values(*_KEYS, "given").selectExpr(
        *_KEYS,
        f"{imputed.name_at()} AS feature",
        "value",
        "given[position] IS NULL AS was_missing",
    )


def min_max_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute numeric application features and min-max scale them using the training range.

    The wide tables are written to ``train_scaled`` and ``test_scaled``.
    """
    numeric_features, scaling = _fit_application_scaling(spark, data_dir)
    scaled = scaling.apply(numeric_features)
    _write_splits(
        scaled.wide(*_KEYS, LABEL), resolve_output_folder(spark, output), "scaled"
    )
    return scaled.long(*_KEYS)


def preprocessing_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model feature's training median and range for reuse on new applications."""
    scaling = Scaling.fit(
        _build_model_inputs(spark, data_dir).where(IS_TRAIN).materialized()
    )
    path = f"{resolve_output_folder(spark, output)}/preprocessing_statistics"
    return write_table(scaling.table(spark), path)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble one imputed and scaled feature vector per application.

    The ordered feature names are in the ``names`` metadata of the ``features`` column, which
    is preserved in Parquet.
    """
    raw_features = _build_model_inputs(spark, data_dir).materialized()
    scaled = Scaling.fit(raw_features.where(IS_TRAIN)).apply(raw_features)
    return scaled.rows.withMetadata("features", {"names": scaled.names})


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training application to a fold, based only on the set of ids."""
    train_df = read_table(spark, data_dir, TRAIN)
    return train_df.select(APPLICANT_ID, fold_column(train_df))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold class weights that balance the minority defaults against repaid loans."""
    train_df = read_table(spark, data_dir, TRAIN)
    return class_weights(train_df.select(LABEL, fold_column(train_df)))


def _fit_application_scaling(
    spark: SparkSession, data_dir: str
) -> tuple[Features, Scaling]:
    train_df = read_table(spark, data_dir, TRAIN)
    test_df = read_table(spark, data_dir, TEST)
    applications_df = union_applications(train_df, test_df)
    numeric_features = Features.pack(
        applications_df, feature_columns(train_df), [*_KEYS, LABEL]
    )
    return numeric_features, Scaling.fit(numeric_features.where(IS_TRAIN))


def _write_splits(applications_df: DataFrame, output_dir: str, suffix: str) -> None:
    splits = {
        "train": applications_df.where(IS_TRAIN).drop("split"),
        "test": applications_df.where(IS_TEST).drop("split", LABEL),
    }
    write_tasks = [
        partial(write_table, df, f"{output_dir}/{split}_{suffix}")
        for split, df in splits.items()
    ]
    run_concurrently(applications_df.sparkSession, write_tasks)


def _build_model_inputs(spark: SparkSession, data_dir: str) -> Features:
    inputs = Inputs.from_folder(spark, data_dir)
    return encode_applications(inputs, FeatureLayout.fit(inputs))
