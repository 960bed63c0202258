"""Helpers for selecting columns by role and deriving column names from category values."""

import re
from collections import Counter
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from riskloom.errors import MissingColumnError
from riskloom.functions.sql import quote
from riskloom.schema import APPLICANT_ID, ID_MARKER, LABEL

_CASE_SUFFIX = re.compile(r"__case[0-9]+\Z")


def is_id(name: str) -> bool:
    """Return whether the column is an identifier, which must not be summed or averaged."""
    return ID_MARKER in name.lower()


def is_numeric(field: StructField) -> bool:
    """Return whether the column has a numeric type. Booleans are not numeric."""
    return isinstance(field.dataType, NumericType)


def is_categorical(field: StructField) -> bool:
    """Return whether the column is a string. All string columns are treated as categorical."""
    return isinstance(field.dataType, StringType)


def get_column_role(field: StructField) -> str:
    """Return the column's feature engineering role: id, label, numeric, categorical or ignored."""
    if is_id(field.name):
        return "id"
    if field.name == LABEL:
        return "label"
    if is_numeric(field):
        return "numeric"
    return "categorical" if is_categorical(field) else "ignored"


def numeric_columns(table: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, including ids."""
    return [f.name for f in table.schema if is_numeric(f) and f.name not in exclude]


def feature_columns(applications: DataFrame) -> list[str]:
    """Return the numeric column names of an application table, excluding its key and label."""
    return numeric_columns(applications, exclude=(APPLICANT_ID, LABEL))


def measure_columns(table: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ids."""
    return [name for name in numeric_columns(table) if not is_id(name)]


def category_columns(table: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return [field.name for field in table.schema if is_categorical(field)]


def present_value(field: StructField) -> str:
    """Build SQL that replaces NaN with null in a column of any type, preserving the type."""
    column = quote(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"if(isnan({column}), NULL, {column})"
    return column


def require_columns(table: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError` listing any of ``names`` missing from the table."""
    available = set(table.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column(s) {', '.join(missing)}"
        )


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Make column names unique under Spark's case-insensitive name resolution.

    The second name that differs only in case gets the suffix ``__case2``, and so on. A name that
    already has such a suffix always gets another, so :func:`strip_case_suffix` is an exact inverse.
    """
    counts: Counter[str] = Counter()
    columns = []
    for name in names:
        casefolded = name.casefold()
        counts[casefolded] += 1
        needs_suffix = counts[casefolded] > 1 or _CASE_SUFFIX.search(casefolded)
        columns.append(f"{name}__case{counts[casefolded]}" if needs_suffix else name)
    return columns


def strip_case_suffix(column: str) -> str:
    """Recover the original feature name from a column named by :func:`disambiguate_names`."""
    return _CASE_SUFFIX.sub("", column)
