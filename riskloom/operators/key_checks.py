"""Data quality checks for the feature joins: key uniqueness and join coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import get_shuffle_partitions
from riskloom.functions.sql import quote, text
from riskloom.operators.projection import nan_to_null, unpivot_expressions
from riskloom.schema import (
    APPLICANT_ID,
    DEFAULT_SEED,
    LOAN_ID,
    LOANS,
    STATEMENTS,
    TEST,
    TRAIN,
)
from riskloom.sources.inputs import Inputs, union_applications

# Target number of cells (rows x columns) per task when comparing rows that share a key.
_CELLS_PER_TASK = 2_500_000

# Expected number of rows in the hot-key sample for a key large enough to fill one task.
_HOT_KEY_SAMPLE_ROWS = 100

# Per-borrower row counts by table and join outcome; see _count_rows_per_borrower for the columns.
_JOIN_OUTCOME_EXPRS = {
    (TRAIN, "no_loans"): "if(loans IS NULL, train_rows, 0)",
    (TRAIN, "no_statements"): "if(reported_loans = 0, train_rows, 0)",
    (TRAIN, "linked"): "if(reported_loans > 0, train_rows, 0)",
    (TEST, "no_loans"): "if(loans IS NULL, test_rows, 0)",
    (TEST, "no_statements"): "if(reported_loans = 0, test_rows, 0)",
    (TEST, "linked"): "if(reported_loans > 0, test_rows, 0)",
    (LOANS, "null_key"): f"if({APPLICANT_ID} IS NULL, loans, 0)",
    (
        LOANS,
        "no_application",
    ): f"if({APPLICANT_ID} IS NOT NULL AND NOT applied, loans, 0)",
    (LOANS, "no_statements"): "if(applied, loans - reported_loans, 0)",
    (LOANS, "linked"): "if(applied, reported_loans, 0)",
    (STATEMENTS, "null_key"): "keyless_statements",
    (STATEMENTS, "no_loan"): "orphan_statements",
    (STATEMENTS, "no_application"): "if(applied, 0, statements)",
    (STATEMENTS, "linked"): "if(applied, statements, 0)",
}


def audit_keys(
    df: DataFrame, key: Sequence[str], task_cells: int = _CELLS_PER_TASK
) -> DataFrame:
    """Return a one-row summary of null keys, duplicate keys and keys with conflicting rows.

    Regular keys are nearly unique, so map-side aggregation would hold a whole input split in
    memory for no benefit. They are repartitioned to about ``task_cells`` cells per task instead.
    Hot keys are aggregated in two stages, by full row and then by key, so their rows never end up
    in a single task. Hot keys are detected by sampling, which does not affect the counts.
    """
    rows, row_count = nan_to_null(df), df.count()
    num_tasks = math.ceil(row_count * len(df.columns) / task_cells)
    key_hash = F.xxhash64(*map(quote, key))
    sample = rows.select(key_hash.alias("digest")).sample(
        min(1.0, _HOT_KEY_SAMPLE_ROWS * len(df.columns) / task_cells), DEFAULT_SEED
    )
    hot_keys = (
        sample.groupBy("digest").count().where(f"count > {_HOT_KEY_SAMPLE_ROWS // 2}")
    )
    is_hot = key_hash.isin(
        [row.digest for row in hot_keys.collect()] if num_tasks > 1 else []
    )
    num_partitions = max(num_tasks, get_shuffle_partitions(df.sparkSession))
    regular_rows = rows.where(~is_hot).repartition(num_partitions, *key)
    key_counts = _count_variants_per_key(regular_rows, key).union(
        _count_variants_per_key(rows.where(is_hot), key)
    )
    key_not_null = " AND ".join(f"{quote(name)} IS NOT NULL" for name in key)
    return key_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(if({key_not_null}, 0, n)), 0) AS n_null_key",
        f"count_if({key_not_null}) AS n_keys",
        f"count_if({key_not_null} AND n > 1) AS n_repeated_keys",
        f"count_if({key_not_null} AND variants > 1) AS n_conflicting_keys",
        f"coalesce(max(if({key_not_null}, n, 0)), 0) AS max_rows_per_key",
    )


def join_coverage(inputs: Inputs) -> DataFrame:
    """Count each input's matched rows in the history joins, and its unmatched rows by reason."""
    totals = _count_rows_per_borrower(inputs).selectExpr(
        *(
            f"sum({expr}) AS outcome_{i}"
            for i, expr in enumerate(_JOIN_OUTCOME_EXPRS.values())
        )
    )
    outputs = {
        "table_name string": [text(table) for table, _ in _JOIN_OUTCOME_EXPRS],
        "outcome string": [text(outcome) for _, outcome in _JOIN_OUTCOME_EXPRS],
        "n_rows bigint": totals.columns,
    }
    share = "n_rows / sum(n_rows) OVER (PARTITION BY table_name) AS share"
    return (
        unpivot_expressions(totals, [], outputs)
        .where("n_rows > 0")
        .selectExpr("*", share)
    )


def _count_variants_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    distinct_rows = df.groupBy(*map(quote, df.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    return distinct_rows.groupBy(*key).agg(
        F.expr("sum(_copies) AS n"), F.expr("count(*) AS variants")
    )


def _count_rows_per_borrower(inputs: Inputs) -> DataFrame:
    """Count applications, loans and statements per borrower, using a null id if there is none.

    Each table is aggregated to counts per key before it is joined, so the joins are one-to-one.
    """
    statements = inputs.statements.groupBy(LOAN_ID).agg(F.expr("count(*) AS n"))
    loans = inputs.loans.groupBy(LOAN_ID).agg(
        F.expr(f"max({APPLICANT_ID}) AS {APPLICANT_ID}"), F.expr("count(*) AS copies")
    )
    history = (
        loans.join(statements, LOAN_ID, "full")
        .groupBy(APPLICANT_ID)
        .agg(
            F.expr("sum(copies) AS loans"),
            F.expr("sum(if(n IS NULL, 0, copies)) AS reported_loans"),
            F.expr("sum(if(copies IS NULL, 0, n)) AS statements"),
            F.expr(
                f"sum(if(copies IS NULL AND {LOAN_ID} IS NOT NULL, n, 0)) AS orphan_statements"
            ),
            F.expr(f"sum(if({LOAN_ID} IS NULL, n, 0)) AS keyless_statements"),
        )
    )
    applications = (
        union_applications(
            inputs.train.select(APPLICANT_ID), inputs.test.select(APPLICANT_ID)
        )
        .groupBy(APPLICANT_ID)
        .agg(
            *(F.expr(f"count_if(split = '{s}') AS {s}_rows") for s in ("train", "test"))
        )
    )
    joined = history.join(applications, APPLICANT_ID, "full")
    return joined.selectExpr("*", "train_rows IS NOT NULL AS applied")
