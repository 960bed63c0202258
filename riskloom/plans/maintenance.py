"""Queries that write a table, apply incremental updates to it, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.incremental.loan_book import (
    BorrowerProfiles,
    LoanBook,
    iter_monthly_batches,
)
from riskloom.incremental.predictions import PredictionStore
from riskloom.jobs.features import FeatureTable, refreshable_feature_table
from riskloom.models.logistic import LogisticLearner
from riskloom.models.scorer import Scorer
from riskloom.operators.profiles import numeric_profile
from riskloom.plans.common import resolve_output_folder
from riskloom.schema import APPLICANT_ID, LOAN_CHANGES, LOANS
from riskloom.sources.inputs import Inputs
from riskloom.sources.tables import read_table

EXTRACT_TIME = "2024-01-01T00:00:00Z"


def loan_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes, and return the stored loans."""
    loan_book = LoanBook(spark, f"{resolve_output_folder(spark, output)}/loans")
    loan_book.initialise(read_table(spark, data_dir, LOANS))
    loan_book.apply(read_table(spark, data_dir, LOAN_CHANGES), "feed")
    return loan_book.loans()


def loan_profile_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed in monthly batches and return the stored numeric borrower profiles."""
    profiles = BorrowerProfiles(
        spark,
        resolve_output_folder(spark, output),
        lambda loans_df: numeric_profile(loans_df, APPLICANT_ID, LOANS),
    )
    profiles.initialise(read_table(spark, data_dir, LOANS))
    for month, changes_df in iter_monthly_batches(
        read_table(spark, data_dir, LOAN_CHANGES)
    ):
        profiles.apply(changes_df, month)
    return profiles.read()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = EXTRACT_TIME,
) -> DataFrame:
    """Write the feature table as of ``cutoff``, then merge in the statements received since.

    Returns the stored history features of the applications affected by the new statements.
    """
    inputs = Inputs.from_folder(spark, data_dir)
    is_new = F.col("received_at") >= F.lit(cutoff).cast("timestamp")
    feature_table = refreshable_feature_table(
        inputs, resolve_output_folder(spark, output)
    )
    feature_table.add(inputs.statements.where(~is_new), "before-cutoff")
    feature_table.add(inputs.statements.where(is_new), "since-cutoff")
    affected_df = feature_table.read().join(
        feature_table.touched_by("since-cutoff"), APPLICANT_ID, "left_semi"
    )
    return FeatureTable.over(affected_df, inputs).long()


def prediction_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the test applications' stored probabilities before and after the change feed.

    Logistic models are fitted and saved once. Only applicants whose loans change are rescored.
    """
    output_dir = resolve_output_folder(spark, output)
    inputs = Inputs.from_folder(spark, data_dir)
    models_dir = f"{output_dir}/saved_models"
    Scorer.fit(inputs.train, inputs.loans, inputs.statements, LogisticLearner()).save(
        spark, models_dir
    )
    prediction_store = PredictionStore(spark, output_dir, models_dir)
    prediction_store.initialise(inputs.test, inputs.loans, inputs.statements)
    prediction_store.refresh(read_table(spark, data_dir, LOAN_CHANGES), "feed")
    return prediction_store.read()
