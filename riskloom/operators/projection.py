"""Projection, filter, union and unpivot helpers. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.columns import (
    category_columns,
    is_id,
    numeric_columns,
    present_value,
    require_columns,
)
from riskloom.functions.sql import array_of, quote


def keep_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the columns in the given order, raising an error if any is missing."""
    require_columns(table, columns, "the table")
    return table.selectExpr(*map(quote, columns))


def drop_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise an error if any is missing."""
    require_columns(table, columns, "the table")
    return keep_columns(table, [name for name in table.columns if name not in columns])


def drop_id_columns(table: DataFrame, key: str) -> DataFrame:
    """Drop all ID columns except ``key``."""
    return drop_columns(
        table, [name for name in table.columns if is_id(name) and name != key]
    )


def select_numeric(table: DataFrame, key: str) -> DataFrame:
    """Select the key, regardless of its type, followed by the numeric columns."""
    return keep_columns(table, [key, *numeric_columns(table, exclude=[key])])


def select_categorical(table: DataFrame, key: str) -> DataFrame:
    """Select the key, regardless of its type, followed by the string columns."""
    return keep_columns(
        table, [key, *(name for name in category_columns(table) if name != key)]
    )


def drop_missing(table: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or NaN."""
    require_columns(table, [column], "the table")
    value = present_value(table.schema[column])
    # The plain null check allows predicate pushdown to the file scan.
    return table.where(f"{quote(column)} IS NOT NULL AND {value} IS NOT NULL")


def nan_to_null(table: DataFrame) -> DataFrame:
    """Replace every NaN with null."""
    return table.selectExpr(*map(present_value, table.schema)).toDF(*table.columns)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def unpivot_expressions(
    table: DataFrame, keep_cols: Sequence[str], outputs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot parallel lists of expressions into rows.

    ``outputs`` maps ``"name type"`` to one SQL expression per output row. Unlike ``unpivot``, this
    produces several value columns at once, and its generated code stays small on wide tables.
    """
    names, types = zip(*(declaration.split() for declaration in outputs))
    arrays = ", ".join(map(array_of, outputs.values(), types))
    inline_expr = f"inline(arrays_zip({arrays})) AS ({', '.join(names)})"
    return table.selectExpr(*map(quote, keep_cols), inline_expr)
