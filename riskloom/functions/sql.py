"""Builders for Spark SQL fragments.

Feature tables have hundreds of columns. A ``Column`` expression costs several JVM calls per
operator, which adds up to seconds per table, while a SQL string costs one. Wide projections and
aggregations are therefore built as SQL strings, and all names and values derived from the data
go through the escaping functions below.
"""

import json
import re
from collections.abc import Iterable
from typing import NamedTuple

_PLAIN_TEXT = re.compile(r'[\w ,.:+"\[\]-]*', re.ASCII)


class Formula(NamedTuple):
    """A derived column: its exact name and the SQL that computes it."""

    name: str
    sql: str


def text(value: str) -> str:
    """Build a string literal, using hex encoding to escape quotes, backslashes and ``${...}``."""
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(x'{value.encode().hex()}')"
    )


def quote(name: str) -> str:
    """Quote a column name, which may contain any character, as a SQL identifier."""
    quoted = "`" + name.replace("`", "``") + "`"
    # The parser applies ${...} variable substitution even inside backticks.
    return f"IDENTIFIER({text(quoted)})" if "${" in name else quoted


def constant_array(values: Iterable, element_type: str) -> str:
    """Build an array literal of any length that is parsed as one token and constant-folded."""
    return f"from_json({text(json.dumps(list(values)))}, 'array<{element_type}>')"


def array_of(elements: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions that is correctly typed even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def number(name: str) -> str:
    """Cast a numeric column to double and replace NaN with null."""
    return f"nanvl(CAST({quote(name)} AS double), NULL)"


def utc_date(name: str) -> str:
    """Convert a timestamp column to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({quote(name)}) / 86400)))"
