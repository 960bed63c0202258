"""Projection and filter queries that select the inputs for profiles and analyses."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import projection
from riskloom.plans.common import resolve_output_folder
from riskloom.schema import (
    APPLICANT_ID,
    BENCHMARK_SCORE,
    EXTERNAL_SCORES,
    LABEL,
    LOANS,
    TEST,
    TRAIN,
)
from riskloom.sources.csv_files import read_csv_verbatim, write_csv
from riskloom.sources.tables import read_table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, label and external scores of every training application."""
    train_df = projection.nan_to_null(read_table(spark, data_dir, TRAIN))
    return projection.keep_columns(train_df, [APPLICANT_ID, LABEL, *EXTERNAL_SCORES])


def drop_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all id columns except the borrower id from the loans, so ids are never aggregated."""
    loans_df = projection.nan_to_null(read_table(spark, data_dir, LOANS))
    return projection.drop_id_columns(loans_df, APPLICANT_ID)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the borrower id and numeric columns of every loan."""
    loans_df = projection.nan_to_null(read_table(spark, data_dir, LOANS))
    return projection.select_numeric(loans_df, APPLICANT_ID)


def select_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the borrower id and categorical columns of every loan."""
    return projection.select_categorical(
        read_table(spark, data_dir, LOANS), APPLICANT_ID
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, label and third external score of training applications with that score."""
    scored_df = projection.drop_missing(
        read_table(spark, data_dir, TRAIN), BENCHMARK_SCORE
    )
    return projection.keep_columns(scored_df, [APPLICANT_ID, LABEL, BENCHMARK_SCORE])


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the result of :func:`drop_missing` to defaulted applications."""
    return drop_missing(spark, data_dir).where(f"{LABEL} = 1")


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the test applications as CSV and read them back. The round trip is lossless."""
    applications_df = read_table(spark, data_dir, TEST)
    path = f"{resolve_output_folder(spark, output)}/applications_to_score"
    write_csv(applications_df, path, keep_empty=True)
    return read_csv_verbatim(spark, path, applications_df.schema, keep_empty=True)
