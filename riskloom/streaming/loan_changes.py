"""Streaming job for the credit register's loan change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.incremental.loan_book import BorrowerProfiles
from riskloom.operators.profiles import sparse_category_profile
from riskloom.schema import APPLICANT_ID
from riskloom.streaming.job import StreamJob


class LoanCategoryStream(StreamJob):
    """Maintains loan category counts per borrower as loans are updated, reassigned or deleted."""

    def __init__(
        self, spark: SparkSession, job_dir: str, initial_loans_df: DataFrame
    ) -> None:
        super().__init__(spark, job_dir)
        profile_fn = partial(sparse_category_profile, key=APPLICANT_ID)
        self._profiles = BorrowerProfiles(spark, job_dir, profile_fn)
        self._starting_loans = initial_loans_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Write the initial loan snapshot before reading any changes."""
        self._profiles.initialise(self._starting_loans)
        return stream_df

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Merge the changes into the loan table and recompute counts for affected borrowers."""
        self._profiles.apply(batch_df, label)

    def result(self) -> DataFrame:
        """Return one row per current combination of borrower and category."""
        return self._profiles.read()
