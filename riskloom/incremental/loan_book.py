"""Loan tables and borrower profiles maintained from a change data capture (CDC) feed."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import quote, utc_date
from riskloom.operators.projection import nan_to_null
from riskloom.schema import APPLICANT_ID, LOAN_ID
from riskloom.sources.versioned import VersionedTable

# Batch label for the initial load.
INITIAL = "_initial"

_METADATA_COLUMNS = ("changed_at", "change_id", "withdrawn", "previous_borrower")
_CHANGE_ORDER_EXPR = "struct(changed_at, change_id)"
_ACTIVE_BORROWER_EXPR = f"if(withdrawn, NULL, {APPLICANT_ID})"


def iter_monthly_batches(changes: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a label such as ``2024-01`` and the changes for each UTC month, oldest first."""
    months = changes.selectExpr(
        f"trunc({utc_date('changed_at')}, 'month') AS first"
    ).distinct()
    for month, next_month in sorted(
        months.selectExpr("first", "add_months(first, 1)").collect()
    ):
        start, end = (f"TIMESTAMP'{day}T00:00:00Z'" for day in (month, next_month))
        yield f"{month:%Y-%m}", changes.where(
            f"changed_at >= {start} AND changed_at < {end}"
        )


class LoanBook:
    """A table of the latest record per loan, as determined by change time and then change id.

    Each row records the change that produced it, and withdrawn loans are kept as tombstones.
    Stale changes are therefore ignored, which makes out-of-order and duplicate changes safe.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, LOAN_ID)

    def initialise(self, loans: DataFrame) -> None:
        """Deduplicate and write the initial loans, unless the table already exists."""
        if not self._table.exists():
            distinct_loans = nan_to_null(loans).distinct()
            metadata_columns = {
                "changed_at": F.lit(None).cast("timestamp"),
                "change_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
                "previous_borrower": F.lit(None).cast(
                    loans.schema[APPLICANT_ID].dataType
                ),
            }
            self._table.replace(distinct_loans.withColumns(metadata_columns), INITIAL)

    def apply(self, changes: DataFrame, label: str) -> None:
        """Upsert a batch of changes, writing only loans whose change is newer than the stored row."""
        if self._table.has(label):
            return
        record = f"struct({', '.join(quote(name) for name in changes.columns if name != LOAN_ID)})"
        latest_changes = (
            nan_to_null(changes)
            .groupBy(LOAN_ID)
            .agg(F.expr(f"max_by({record}, {_CHANGE_ORDER_EXPR}) AS winner"))
            .select(LOAN_ID, "winner.*")
        )
        existing = self._table.lookup(changes).selectExpr(
            LOAN_ID,
            f"{_ACTIVE_BORROWER_EXPR} AS previous_borrower",
            f"{_CHANGE_ORDER_EXPR} AS stored_recency",
        )
        updates = latest_changes.join(existing, LOAN_ID, "left").where(
            f"stored_recency.change_id IS NULL OR {_CHANGE_ORDER_EXPR} > stored_recency"
        )
        self._table.upsert(updates.fillna({"withdrawn": False}), label)

    def loans(self) -> DataFrame:
        """Return the current loans, without tombstones or metadata columns."""
        return self._table.read().where("NOT withdrawn").drop(*_METADATA_COLUMNS)

    def changed_by(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return an applied batch's upserted loans and the (borrower, loan) keys it superseded."""
        changed = self._table.upserted(label)
        stale_keys = changed.selectExpr(
            f"previous_borrower AS {APPLICANT_ID}", LOAN_ID
        ).dropna()
        return changed.where("NOT withdrawn").drop(*_METADATA_COLUMNS), stale_keys

    def borrowers_affected_by(self, label: str) -> DataFrame:
        """Return the borrowers with a loan added, removed or updated by an applied batch."""
        ids_expr = f"explode(array({_ACTIVE_BORROWER_EXPR}, previous_borrower)) AS {APPLICANT_ID}"
        return self._table.upserted(label).selectExpr(ids_expr).dropna().distinct()


class BorrowerLoans:
    """A :class:`LoanBook` with a secondary copy keyed by borrower for fast lookups."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._book = LoanBook(spark, f"{folder}/loans")
        self._copy = VersionedTable(
            spark, f"{folder}/loans_by_borrower", [APPLICANT_ID, LOAN_ID]
        )

    def initialise(self, loans: DataFrame) -> None:
        """Write the initial loans, unless already initialised."""
        self._book.initialise(loans)
        if not self._copy.exists():
            self._copy.replace(
                self._book.loans().dropna(subset=[APPLICANT_ID]), INITIAL
            )

    def apply(self, changes: DataFrame, label: str) -> None:
        """Merge a batch of changes. Retrying a label runs only the incomplete steps."""
        self._book.apply(changes, label)
        if not self._copy.has(label):
            upserted, stale_keys = self._book.changed_by(label)
            self._copy.upsert(
                upserted.dropna(subset=[APPLICANT_ID]), label, cleared=stale_keys
            )

    def affected_by(self, label: str) -> DataFrame:
        """Return the borrowers with a loan added, removed or updated by an applied batch."""
        return self._book.borrowers_affected_by(label)

    def of(self, borrowers: DataFrame | None = None) -> DataFrame:
        """Return the current loans of the given borrowers, or of all borrowers by default."""
        return self._copy.read() if borrowers is None else self._copy.lookup(borrowers)


class BorrowerProfiles:
    """Persisted aggregates of each borrower's current loans, backed by a loan book.

    Profiles of affected borrowers are recomputed from their loans, because a minimum or maximum
    cannot be updated incrementally when a value is removed. All other rows are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> None:
        """``summarise`` must aggregate loans so each output row depends on only one borrower."""
        self._loans = BorrowerLoans(spark, folder)
        self._profiles = VersionedTable(spark, f"{folder}/profiles", APPLICANT_ID)
        self._summarise = summarise

    def initialise(self, loans: DataFrame) -> None:
        """Write the initial loans and their profiles, unless already initialised."""
        self._loans.initialise(loans)
        if not self._profiles.exists():
            self._profiles.replace(self._summarise(self._loans.of()), INITIAL)

    def apply(self, changes: DataFrame, label: str) -> None:
        """Merge a batch and refresh affected profiles. A retry runs only the incomplete steps."""
        self._loans.apply(changes, label)
        if not self._profiles.has(label):
            affected = self._loans.affected_by(label)
            profiles = self._summarise(self._loans.of(affected))
            self._profiles.upsert(profiles, label, cleared=affected)

    def read(self) -> DataFrame:
        """Return the current profiles. Borrowers without loans have no rows."""
        return self._profiles.read()
