"""Queries that backfill a streaming job from a stored table and return the job's result."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.scoring import fit_and_save
from riskloom.plans.common import unpivot_features, resolve_output_folder
from riskloom.schema import (
    APPLICANT_ID,
    LOAN_CHANGES,
    LOANS,
    STATEMENTS,
    TEST,
    TRAIN,
    UPLOADS,
)
from riskloom.sources.inputs import Locations
from riskloom.sources.tables import read_table
from riskloom.streaming.applications import CorrelationStream, ScoringStream
from riskloom.streaming.backfill import backfill
from riskloom.streaming.loan_changes import LoanCategoryStream
from riskloom.streaming.statements import (
    ClientProfileStream,
    LoanProfileStream,
    StatusByMonthStream,
)
from riskloom.streaming.uploads import UploadStream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream out-of-order uploads and return each applicant's latest valid record."""
    job = UploadStream(spark, resolve_output_folder(spark, output))
    return backfill(job, read_table(spark, data_dir, UPLOADS), "file_id")


def stream_monthly_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream statements and return each loan's numeric statement profile."""
    job = LoanProfileStream(spark, resolve_output_folder(spark, output))
    return backfill(job, read_table(spark, data_dir, STATEMENTS), "received_at")


def stream_nested_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream statements in time order and aggregate their features by loan, then by borrower."""
    loans_df = read_table(spark, data_dir, LOANS)
    job = ClientProfileStream(spark, resolve_output_folder(spark, output), loans_df)
    wide_df = backfill(
        job, read_table(spark, data_dir, STATEMENTS), "received_at", by_time=True
    )
    return unpivot_features(wide_df, APPLICANT_ID)


def stream_status_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count repayment statuses per statement month, updating the counts as late data arrives."""
    job = StatusByMonthStream(spark, resolve_output_folder(spark, output))
    return backfill(job, read_table(spark, data_dir, STATEMENTS), "received_at")


def stream_loan_category_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the out-of-order change feed and return each borrower's loan category counts."""
    loans_df = read_table(spark, data_dir, LOANS)
    job = LoanCategoryStream(spark, resolve_output_folder(spark, output), loans_df)
    return backfill(job, read_table(spark, data_dir, LOAN_CHANGES), "change_id")


def stream_application_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save logistic models, then use them to score a stream of test applications."""
    output_dir = resolve_output_folder(spark, output)
    locations = Locations.in_folder(spark, data_dir)
    fit_and_save(
        spark,
        locations.train,
        locations.loans,
        locations.statements,
        f"{output_dir}/saved_models",
    )
    test_df, loans_df, statements_df = (
        read_table(spark, data_dir, name) for name in (TEST, LOANS, STATEMENTS)
    )
    job = ScoringStream(
        spark,
        f"{output_dir}/scoring",
        loans_df,
        statements_df,
        f"{output_dir}/saved_models",
    )
    return backfill(job, test_df, APPLICANT_ID).drop("n_unseen")


def stream_target_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream labelled applications and return each numeric column's correlation with the label."""
    job = CorrelationStream(spark, resolve_output_folder(spark, output))
    return backfill(job, read_table(spark, data_dir, TRAIN), APPLICANT_ID)
