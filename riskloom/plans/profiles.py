"""Queries that aggregate loans and statements into profiles and the full feature table.

Columns named after categories depend on the data. Queries with such columns write the wide table
to ``output`` and return it in long format, with one row per key and feature.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.jobs.features import export_feature_table, write_feature_table
from riskloom.operators import profiles
from riskloom.operators.history import (
    client_profile,
    loan_history,
    count_loan_borrower_pairs,
    statement_profile,
)
from riskloom.operators.joins import left_join_profile
from riskloom.plans.common import unpivot_features, resolve_output_folder
from riskloom.schema import APPLICANT_ID, LABEL, LOAN_ID, LOANS, STATEMENTS, TEST, TRAIN
from riskloom.sources.inputs import Locations, union_applications
from riskloom.sources.tables import read_table, write_table


def feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build all history features for every training and test application."""
    locations = Locations.in_folder(spark, data_dir)
    return write_feature_table(
        spark, locations, resolve_output_folder(spark, output)
    ).long()


def feature_table_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both wide feature tables as CSV, and return the control totals of the files."""
    locations = Locations.in_folder(spark, data_dir)
    return export_feature_table(spark, locations, resolve_output_folder(spark, output))


def loan_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, max, min and sum of each numeric loan column per borrower."""
    return profiles.numeric_profile(
        read_table(spark, data_dir, LOANS), APPLICANT_ID, LOANS
    )


def monthly_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, max, min and sum of each numeric statement column per loan."""
    return profiles.numeric_profile(
        read_table(spark, data_dir, STATEMENTS), LOAN_ID, STATEMENTS
    )


def loan_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate numeric loan columns by product, with one row per ``kind`` and column."""
    return profiles.numeric_profile_rows(read_table(spark, data_dir, LOANS), "kind")


def applicant_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each application to its numeric loan profile (all null if it has no loans)."""
    applications_df = union_applications(
        read_table(spark, data_dir, TRAIN).select(APPLICANT_ID, LABEL),
        read_table(spark, data_dir, TEST).select(APPLICANT_ID),
    )
    return left_join_profile(
        applications_df, loan_numeric_profile(spark, data_dir), APPLICANT_ID
    )


def loan_category_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count and share of each borrower's loans in every state, currency and kind."""
    loans_df = read_table(spark, data_dir, LOANS)
    wide_df = profiles.category_profile(loans_df, APPLICANT_ID, LOANS)
    write_wide_profile = partial(
        write_table,
        wide_df,
        f"{resolve_output_folder(spark, output)}/loan_category_profile",
    )
    build_long_profile = partial(profiles.category_profile_rows, loans_df, APPLICANT_ID)
    return run_concurrently(spark, [build_long_profile, write_wide_profile])[0]


def monthly_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each loan's statements by repayment status."""
    statuses_df = read_table(spark, data_dir, STATEMENTS).select(LOAN_ID, "status")
    profile_df = profiles.category_profile_rows(statuses_df, LOAN_ID)
    return profile_df.drop("column_name").withColumnRenamed("category", "status")


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined numeric and status features of every loan that has statements."""
    return unpivot_features(
        statement_profile(read_table(spark, data_dir, STATEMENTS)), LOAN_ID
    )


def loan_history_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each loan row with its borrower and statement features (null without statements)."""
    statement_profile_df = statement_profile(read_table(spark, data_dir, STATEMENTS))
    wide_df = loan_history(read_table(spark, data_dir, LOANS), statement_profile_df)
    stored_df = write_table(
        wide_df, f"{resolve_output_folder(spark, output)}/loan_history_profile"
    )
    return unpivot_features(stored_df, LOAN_ID, APPLICANT_ID)


def nested_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate loan-level statement features per borrower, weighting all loans equally."""
    statement_profile_df = statement_profile(read_table(spark, data_dir, STATEMENTS))
    wide_df = client_profile(
        count_loan_borrower_pairs(read_table(spark, data_dir, LOANS)),
        statement_profile_df,
    )
    stored_df = write_table(
        wide_df, f"{resolve_output_folder(spark, output)}/nested_profile"
    )
    return unpivot_features(stored_df, APPLICANT_ID)
