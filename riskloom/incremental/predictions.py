"""Persisted default probabilities, updated incrementally from the loan change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.incremental.loan_book import INITIAL, BorrowerLoans
from riskloom.models.scorer import Scorer
from riskloom.operators.history import history_features_from_profile, statement_profile
from riskloom.operators.joins import left_join_profile
from riskloom.schema import APPLICANT_ID, LABEL, LOAN_ID
from riskloom.sources.scratch import materialize
from riskloom.sources.versioned import VersionedTable


class PredictionStore:
    """Stores one probability per application, scored by saved models without retraining.

    Applications, loans and per-loan statement profiles are stored alongside the predictions, so a
    refresh needs only the changes and reads only the buckets of the affected applicants.
    """

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        self._spark = spark
        self._scorer = Scorer.load(spark, model_folder)
        self._loans = BorrowerLoans(spark, folder)
        self._per_loan = VersionedTable(spark, f"{folder}/statement_profiles", LOAN_ID)
        self._applications = VersionedTable(
            spark, f"{folder}/applications", APPLICANT_ID
        )
        self._predictions = VersionedTable(spark, f"{folder}/predictions", APPLICANT_ID)

    def exists(self) -> bool:
        """Return whether the initial predictions have been written."""
        return self._predictions.exists()

    def initialise(
        self, applications: DataFrame, loans: DataFrame, statements: DataFrame
    ) -> None:
        """Write the inputs (deduplicating loans) and initial predictions, unless already present."""
        if self.exists():
            return
        self._scorer.check(applications)
        loan_profiles = statement_profile(statements, self._scorer.layout.history)
        writes = [
            partial(self._loans.initialise, loans),
            partial(self._per_loan.replace, loan_profiles, INITIAL),
            partial(self._applications.replace, applications, INITIAL),
        ]
        run_concurrently(self._spark, writes)
        initial_predictions = self._scored(self._applications.read()).selectExpr(
            APPLICANT_ID,
            f"{LABEL} AS target_before",
            LABEL,
            "n_loans",
            "false AS touched",
        )
        self._predictions.replace(initial_predictions, INITIAL)

    def refresh(self, changes: DataFrame, label: str) -> None:
        """Merge a batch and rescore the applicants with a loan added, removed or updated by it.

        Retrying a label runs only the incomplete steps, and duplicate changes have no effect.
        """
        self._loans.apply(changes, label)
        if not self._predictions.has(label):
            affected = self._loans.affected_by(label)
            baseline = self._predictions.lookup(affected).select(
                APPLICANT_ID, "target_before"
            )
            rescored = self._scored(self._applications.lookup(affected))
            updates = left_join_profile(baseline, rescored, APPLICANT_ID).withColumn(
                "touched", F.lit(True)
            )
            self._predictions.upsert(updates, label)

    def read(self) -> DataFrame:
        """Return each applicant's initial and current probability, loan count and rescored flag."""
        return self._predictions.read()

    def _scored(self, applications: DataFrame) -> DataFrame:
        loans = materialize(self._loans.of(applications))
        history = history_features_from_profile(
            loans, self._per_loan.lookup(loans), self._scorer.layout.history
        )
        counts = loans.groupBy(APPLICANT_ID).agg(F.expr("count(*) AS n_loans"))
        scores = left_join_profile(
            self._scorer.score(applications, history), counts, APPLICANT_ID
        )
        return scores.selectExpr(APPLICANT_ID, LABEL, "coalesce(n_loans, 0) AS n_loans")
