"""Profiling reports with one row per column of a table. Each scans its table once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField, TimestampType

from riskloom.functions.columns import (
    strip_case_suffix,
    is_categorical,
    is_numeric,
    present_value,
    get_column_role,
)
from riskloom.functions.sql import array_of, number, quote, text
from riskloom.operators.projection import union_all

# 2 ** 14 registers give a standard error of 0.8%, and small counts are exact.
_SKETCH_BITS = 14


def union_table_reports(
    tables: Mapping[str, DataFrame],
    report_fn: Callable[[DataFrame], DataFrame],
    name_column: str = "table_name",
) -> DataFrame:
    """Run a report on each table and union the results, with the table name as the first column."""
    return union_all(
        report_fn(table).selectExpr(f"{text(name)} AS {name_column}", "*")
        for name, table in tables.items()
    )


def column_roles(table: DataFrame) -> DataFrame:
    """Report each column's ordinal, role, missing count and rate, and min/max where applicable."""

    def make_range_aggregate(agg_name: str) -> Callable[[StructField], str]:
        numeric_roles = ("numeric", "label")
        return lambda f: (
            f"{agg_name}({number(f.name)})"
            if get_column_role(f) in numeric_roles
            else "NULL"
        )

    summary = _summarise(
        table,
        {
            "column_role string": lambda field: text(get_column_role(field)),
            "min_value double": make_range_aggregate("min"),
            "max_value double": make_range_aggregate("max"),
        },
    )
    return summary.selectExpr(
        "column_name",
        "ordinal",
        "column_role",
        "n_rows - n_filled AS n_missing",
        "try_divide(n_rows - n_filled, n_rows) AS missing_share",
        "min_value",
        "max_value",
    )


def control_totals(table: DataFrame) -> DataFrame:
    """Compute counts and a ``total`` per column, to reconcile a table with its source or a copy.

    Depending on type, the total sums numbers, string lengths, whole epoch seconds, or true values.
    """
    summary = _summarise(
        table,
        {"total double": lambda f: f"coalesce(sum({_numeric_value_expr(f)}), 0D)"},
    )
    return summary.select("column_name", "n_rows", "n_filled", "total")


def distinct_estimates(table: DataFrame) -> DataFrame:
    """Report each column's exact ``n_values`` and a HyperLogLog estimate of its distinct count."""

    def build_estimate_expr(field: StructField) -> str:
        hash_expr = (
            f"if({present_value(field)} IS NULL, NULL, xxhash64({quote(field.name)}))"
        )
        return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"

    summary = _summarise(table, {"estimate bigint": build_estimate_expr})
    return summary.selectExpr(
        "column_name",
        "n_filled AS n_values",
        "least(estimate, n_filled) AS distinct_estimate",
    )


def _summarise(
    table: DataFrame, outputs: Mapping[str, Callable[[StructField], str]]
) -> DataFrame:
    """Aggregate the table to a single row of arrays, then explode it to one row per column."""
    outputs = {
        "column_name string": lambda field: text(strip_case_suffix(field.name)),
        "n_filled bigint": lambda field: f"count({present_value(field)})",
        **outputs,
    }
    arrays = {"ordinal": f"sequence(1, {len(table.columns)})"}
    for column_ddl, build_expr in outputs.items():
        name, type_name = column_ddl.split()
        arrays[name] = array_of(map(build_expr, table.schema), type_name)
    totals = table.selectExpr(
        "count(*) AS n_rows", *(f"{a} AS {n}" for n, a in arrays.items())
    )
    return totals.selectExpr("n_rows", f"inline(arrays_zip({', '.join(arrays)}))")


def _numeric_value_expr(field: StructField) -> str:
    column = quote(field.name)
    if is_numeric(field):
        return number(field.name)
    if is_categorical(field):
        return f"double(length({column}))"
    if isinstance(field.dataType, BooleanType):
        return f"double({column})"
    if isinstance(field.dataType, TimestampType):
        return f"double(unix_seconds({column}))"
    return "double(NULL)"
