"""Streaming jobs for monthly statements.

These jobs use no watermark because statements can arrive years late and must still be counted.
State is one row per group, so it grows with the number of loans and months, not statements.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import utc_date
from riskloom.incremental.statement_features import StatementFeatures
from riskloom.operators.profiles import numeric_profile
from riskloom.schema import APPLICANT_ID, LOAN_ID, STATEMENTS
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.job import RunningAggregate, StreamJob

# The (year, month) that corresponds to month_offset 0.
MONTH_ZERO = (2023, 12)


class LoanProfileStream(StreamJob):
    """Maintains a numeric statement profile per loan. Each batch writes only the affected loans."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._profiles = VersionedTable(spark, f"{job_dir}/profiles", LOAN_ID)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the batch aggregation to the stream, keeping running totals in the state store."""
        return numeric_profile(stream_df, LOAN_ID, STATEMENTS)

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Upsert the changed profiles. They are cumulative, so the write is idempotent."""
        self._profiles.upsert(batch_df, label)

    def result(self) -> DataFrame:
        """Return the profile of every loan seen so far."""
        return self._profiles.read()


class ClientProfileStream(StreamJob):
    """Maintains two-level aggregate features for all borrowers, even those without statements."""

    def __init__(self, spark: SparkSession, job_dir: str, loans: DataFrame) -> None:
        super().__init__(spark, job_dir)
        borrowers_df = loans.select(APPLICANT_ID).dropna().distinct()
        self._features = StatementFeatures(spark, job_dir, borrowers_df, loans)

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Merge the batch into the per-loan aggregates and refresh the affected borrowers."""
        self._features.add(batch_df, label)

    def result(self) -> DataFrame:
        """Return one row of features per borrower."""
        return self._features.read()


class StatusByMonthStream(RunningAggregate):
    """Counts total and late-arriving statements by month and status across all loans."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Count by month and status. A statement is late if received after the following month."""
        year, month = MONTH_ZERO
        received_date = utc_date("received_at")
        received_offset = (
            f"12 * (year({received_date}) - {year}) + month({received_date}) - {month}"
        )
        return (
            stream_df.where("month_offset IS NOT NULL")
            .groupBy("month_offset", "status")
            .agg(
                F.expr("count(*) AS category_count"),
                F.expr(f"count_if({received_offset} > month_offset + 1L) AS n_late"),
            )
        )

    def finish(self, agg_df: DataFrame) -> DataFrame:
        """Normalise counts per month. Null statuses count towards the total but are then dropped."""
        share_expr = (
            "category_count / sum(category_count) OVER (PARTITION BY month_offset)"
        )
        normalised_df = agg_df.selectExpr(
            "month_offset",
            "status",
            "category_count",
            f"{share_expr} AS count_norm",
            "n_late",
        )
        return normalised_df.where("status IS NOT NULL")
