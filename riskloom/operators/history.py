"""Credit-history features: statements are rolled up to loans, and loans to applicants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    disambiguate_names,
    strip_case_suffix,
    measure_columns,
    require_columns,
)
from riskloom.functions.sql import Formula, quote
from riskloom.operators.joins import left_join_profile
from riskloom.operators.profiles import (
    AggregateExprs,
    aggregate,
    category_formulas,
    numeric_formulas,
    compute_partial_aggregates,
)
from riskloom.operators.vocabulary import Vocabulary, fit_vocabularies
from riskloom.schema import APPLICANT_ID, LOAN_ID, LOANS, STATEMENTS

CLIENT_PREFIX = "client"


@dataclass(frozen=True)
class HistoryLayout:
    """The source columns and categories that define the history feature schema."""

    loan_numbers: list[str]
    loan_categories: Vocabulary
    statement_numbers: list[str]
    statement_categories: Vocabulary

    @classmethod
    def fit(cls, loans: DataFrame, statements: DataFrame) -> HistoryLayout:
        """Infer the numeric columns from the schemas and the categories from the data."""
        return cls.of(loans, statements, *fit_vocabularies(loans, statements))

    @classmethod
    def of(
        cls,
        loans: DataFrame,
        statements: DataFrame,
        loan_categories: Vocabulary,
        statement_categories: Vocabulary,
    ) -> HistoryLayout:
        """Build a layout from the two tables and their fitted vocabularies."""
        loan_numbers = measure_columns(loans)
        statement_numbers = measure_columns(statements)
        return cls(
            loan_numbers, loan_categories, statement_numbers, statement_categories
        )

    def names_by_origin(self) -> dict[str, list[str]]:
        """Return the exact feature names in column order, grouped by source profile."""
        per_loan_formulas = statement_formulas(
            self.statement_numbers, self.statement_categories
        )
        formulas = {
            "loan_category": category_formulas(self.loan_categories, LOANS),
            "loan_numeric": numeric_formulas(self.loan_numbers, LOANS),
            "client": _client_formulas(
                disambiguate_names(f.name for f in per_loan_formulas)
            ),
        }
        return {origin: [f.name for f in group] for origin, group in formulas.items()}

    def names(self) -> list[str]:
        """Return the exact feature names in column order."""
        return [name for names in self.names_by_origin().values() for name in names]


def statement_formulas(
    numeric_columns: Sequence[str], vocabulary: Vocabulary
) -> list[Formula]:
    """Build per-loan formulas over per-status partial aggregates: numeric, then categorical."""
    return [
        *numeric_formulas(numeric_columns, STATEMENTS, AggregateExprs.of_subtotals),
        *category_formulas(vocabulary, STATEMENTS, "n_rows"),
    ]


def statement_profile(
    statements: DataFrame, layout: HistoryLayout | None = None
) -> DataFrame:
    """Aggregate statements into one row of numeric and categorical features per loan.

    Columns and categories are inferred from the statements unless a saved layout is given.
    """
    if layout:
        numeric_columns = layout.statement_numbers
        vocabulary = layout.statement_categories
        require_columns(statements, [*numeric_columns, *vocabulary], STATEMENTS)
    else:
        numeric_columns, [vocabulary] = measure_columns(statements), fit_vocabularies(
            statements
        )
    per_status = compute_partial_aggregates(
        statements, [LOAN_ID, *vocabulary], numeric_columns
    )
    return aggregate(
        per_status, LOAN_ID, statement_formulas(numeric_columns, vocabulary)
    )


def loan_history(
    loans: DataFrame, per_loan: DataFrame, run_length: int = 100_000
) -> DataFrame:
    """Return every loan row, including duplicates, with its borrower and statement profile.

    Rows are deduplicated before the join, then expanded again in chunks of ``run_length`` that
    are distributed across tasks, so a heavily duplicated loan does not skew either step.
    """
    pair_counts = loans.groupBy(LOAN_ID, APPLICANT_ID).agg(F.expr("count(*) AS copies"))
    chunk_offsets = f"explode(sequence(0L, copies - 1, {run_length}L)) AS done"
    chunks = (
        left_join_profile(pair_counts, per_loan, LOAN_ID)
        .selectExpr("*", chunk_offsets)
        .repartition(LOAN_ID, "done")
    )
    explode_copies = (
        f"explode(array_repeat(0, int(least(copies - done, {run_length})))) AS copy"
    )
    return chunks.selectExpr("*", explode_copies).drop("copies", "done", "copy")


def count_loan_borrower_pairs(loans: DataFrame) -> DataFrame:
    """Count the rows of each loan and borrower pair as ``copies``, excluding null borrowers.

    Aggregating before any join prevents skew from heavily duplicated loans.
    """
    with_borrower = loans.where(f"{APPLICANT_ID} IS NOT NULL")
    return with_borrower.groupBy(LOAN_ID, APPLICANT_ID).agg(
        F.expr("count(*) AS copies")
    )


def client_profile(pair_counts: DataFrame, per_loan: DataFrame) -> DataFrame:
    """Compute the five summary statistics of every per-loan feature for each borrower.

    ``pair_counts`` comes from :func:`count_loan_borrower_pairs`. Loans are not weighted by their
    statement count. A borrower whose loans have no statements gets counts and sums of 0.
    """
    formulas = _client_formulas([name for name in per_loan.columns if name != LOAN_ID])
    return aggregate(
        left_join_profile(pair_counts, per_loan, LOAN_ID), APPLICANT_ID, formulas
    )


def loan_profile(
    loans: DataFrame, numeric_columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate loans by borrower into categorical features followed by numeric statistics."""
    formulas = [
        *category_formulas(vocabulary, LOANS),
        *numeric_formulas(numeric_columns, LOANS),
    ]
    return aggregate(loans, APPLICANT_ID, formulas)


def history_features(
    loans: DataFrame, statements: DataFrame, layout: HistoryLayout | None = None
) -> DataFrame:
    """Compute all history features, with one row per borrower.

    By default the layout is inferred from the two tables. Pass a saved layout to get the columns
    that a model was fitted on.
    """
    layout = layout or HistoryLayout.fit(loans, statements)
    return history_features_from_profile(
        loans, statement_profile(statements, layout), layout
    )


def history_features_from_profile(
    loans: DataFrame, per_loan: DataFrame, layout: HistoryLayout
) -> DataFrame:
    """Compute :func:`history_features` from a precomputed :func:`statement_profile`."""
    require_columns(loans, [*layout.loan_numbers, *layout.loan_categories], LOANS)
    loan_features = loan_profile(loans, layout.loan_numbers, layout.loan_categories)
    return left_join_profile(
        loan_features,
        client_profile(count_loan_borrower_pairs(loans), per_loan),
        APPLICANT_ID,
    )


def _client_formulas(loan_columns: Sequence[str]) -> list[Formula]:
    quoted_columns = {
        strip_case_suffix(column): quote(column) for column in loan_columns
    }

    def build_aggregates(name: str) -> AggregateExprs:
        value = f"double({quoted_columns[name]})"
        count = f"sum(if({quoted_columns[name]} IS NULL, 0L, copies))"
        return AggregateExprs(
            count, f"max({value})", f"min({value})", f"sum({value} * copies)"
        )

    return numeric_formulas(list(quoted_columns), CLIENT_PREFIX, build_aggregates)
