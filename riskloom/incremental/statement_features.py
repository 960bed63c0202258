"""Persisted client features, updated from new statements without rereading earlier ones."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import category_columns, measure_columns
from riskloom.operators.history import (
    client_profile,
    count_loan_borrower_pairs,
    statement_formulas,
)
from riskloom.operators.joins import left_join_profile
from riskloom.operators.profiles import aggregate, compute_partial_aggregates
from riskloom.operators.projection import keep_columns
from riskloom.operators.vocabulary import Vocabulary, fit_vocabularies
from riskloom.schema import APPLICANT_ID, LOAN_ID
from riskloom.sources.scratch import cached
from riskloom.sources.versioned import VersionedTable


class StatementFeatures:
    """Applicant rows enriched with statement features aggregated by loan and then by borrower.

    Partial aggregates (count, sum, min and max) are stored per loan and status. They can be merged
    with any later batch and need no vocabulary, so new statuses may appear at any time. The
    loan-to-borrower mapping is written once, keyed both by loan and by borrower, so each batch
    reads only the buckets it affects.
    """

    def __init__(
        self, spark: SparkSession, folder: str, applicants: DataFrame, loans: DataFrame
    ) -> None:
        """``applicants`` are the rows to enrich. They and ``loans`` must be the same every batch."""
        self._totals = VersionedTable(spark, f"{folder}/statement_totals", LOAN_ID)
        self._features = VersionedTable(spark, f"{folder}/features", APPLICANT_ID)
        self._by_loan = VersionedTable(spark, f"{folder}/owners_by_loan", LOAN_ID)
        self._by_borrower = VersionedTable(
            spark, f"{folder}/owners_by_borrower", [APPLICANT_ID, LOAN_ID]
        )
        self._applicants = applicants
        self._loans = loans

    def add(self, statements: DataFrame, label: str) -> None:
        """Merge a batch of statements. Retrying a label runs only the incomplete steps."""
        for owners in (self._by_loan, self._by_borrower):
            if not owners.exists():
                owners.replace(count_loan_borrower_pairs(self._loans), label)
        if not self._totals.has(label):
            self._merge_totals(statements, label)
        if self._features.has(label):
            return
        layout = self._totals.notes()
        if self._features.exists() and self._features.notes() == layout:
            self._refresh_touched(label, layout)
        else:
            # A schema change affects every row, so rebuild the table from the partial aggregates.
            features = _join_statement_profiles(
                self._applicants, self._by_loan.read(), self._totals.read(), layout
            )
            self._features.replace(
                features, label, expected_rows=self._applicants.count(), **layout
            )

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self._features.read()

    def touched_by(self, label: str) -> DataFrame:
        """Return the borrowers whose loans have a statement in the given batch."""
        return (
            self._by_loan.lookup(self._totals.upserted(label))
            .select(APPLICANT_ID)
            .distinct()
        )

    def _merge_totals(self, statements: DataFrame, label: str) -> None:
        group_keys = [LOAN_ID, *category_columns(statements)]
        measures = measure_columns(statements)
        with cached(
            compute_partial_aggregates(statements, group_keys, measures)
        ) as batch_totals:
            [vocabulary] = fit_vocabularies(batch_totals)
            totals = batch_totals.where(f"{LOAN_ID} IS NOT NULL")
            if self._totals.exists():
                vocabulary = _merge_vocabularies(
                    self._totals.notes()["vocabulary"], vocabulary
                )
                combined = totals.unionByName(self._totals.lookup(totals))
                totals = compute_partial_aggregates(
                    combined, group_keys, measures, merge=True
                )
            layout = {"numbers": measures, "vocabulary": vocabulary}
            self._totals.upsert(
                totals, label, expected_rows=batch_totals.count(), **layout
            )

    def _refresh_touched(self, label: str, layout: dict) -> None:
        with cached(self.touched_by(label)) as affected:
            owners = self._by_borrower.lookup(affected)
            applicants = keep_columns(
                self._features.lookup(affected), self._applicants.columns
            )
            updates = _join_statement_profiles(
                applicants, owners, self._totals.lookup(owners), layout
            )
            self._features.upsert(
                updates, label, expected_rows=affected.count(), **layout
            )


def _join_statement_profiles(
    applicants: DataFrame, owners: DataFrame, totals: DataFrame, layout: dict
) -> DataFrame:
    formulas = statement_formulas(layout["numbers"], layout["vocabulary"])
    return left_join_profile(
        applicants,
        client_profile(owners, aggregate(totals, LOAN_ID, formulas)),
        APPLICANT_ID,
    )


def _merge_vocabularies(existing: Vocabulary, incoming: Vocabulary) -> Vocabulary:
    return {
        column: sorted({*values, *incoming[column]})
        for column, values in existing.items()
    }
