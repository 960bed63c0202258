"""SQL expressions for parsing CSV lines and inferring field types.

The expression builders take and return SQL fragments. The patterns use possessive quantifiers, so
they run in linear time and constant stack space on fields of any length.
"""

from collections.abc import Iterable

from riskloom.functions.sql import text

# Missing-value markers written by spreadsheets, databases and C runtimes.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Patterns for the non-string types that can be inferred, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "boolean": r"(?i:true|false)",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}.*+)?",
}
PLAIN_TYPES = ("bigint", "double", "boolean")

_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PATTERNS)}
_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_FIELD = f'(?:{_OPEN_QUOTE}"|[^",]*+)'


def _matches(value: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"regexp_like({value}, {text(anchored_pattern)})"


def split_line(line: str) -> str:
    """The unquoted fields of a line, or null if it is empty or breaks the quoting rule.

    A field is either free of double quotes or wholly quoted with inner quotes doubled. Lines
    without any quote, the usual case, skip the regular expressions.
    """
    well_formed = _matches(line, f"{_FIELD}(?:,{_FIELD})*+")
    raw_fields = f"regexp_extract_all(concat(',', {line}), {text(f',({_FIELD})')}, 1)"
    unquote = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN {line} = '' THEN NULL
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {well_formed} THEN transform({raw_fields}, f -> {unquote})
    END"""


def ends_inside_quotes(line: str) -> str:
    """Check whether the first line of a record ends in an unterminated quoted field."""
    unterminated = f'(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}'
    # Skip the regex in the common case where the line's only two quotes enclose a field.
    prefix = f"""substring_index({line}, '"', 1)"""
    enclosed = f"{quote_count(line)} = 2 AND ({prefix} = '' OR endswith({prefix}, ','))"
    return f"""(contains({line}, '"') AND NOT ({enclosed}) AND {_matches(line, unterminated)})"""


def quote_count(line: str) -> str:
    """Count the double quotes in a line."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"')))"""


def field_count(record: str) -> str:
    """Count the fields in a complete record."""
    return f"""1 + length(regexp_replace({record}, {text(f'{_OPEN_QUOTE}"|[^,]++')}, ''))"""


def null_if_missing(field: str) -> str:
    """Return the field's text, or null if it is one of :data:`MISSING_TOKENS`."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"if({field} IN ({tokens}), NULL, {field})"


def parse_as(field: str, type_name: str) -> str:
    """Cast the field to ``type_name``, or return null if it is missing or malformed."""
    if type_name == "string":
        return null_if_missing(field)
    matches_type = _matches(field, TYPE_PATTERNS[type_name])
    return f"if({matches_type}, try_cast({field} AS {type_name}), NULL)"


def fitting_types(field: str, candidates: Iterable[str]) -> str:
    """Return a bitmask of compatible types, or null if missing. Aggregate with ``bit_and``."""
    # Only integers also parse as a second type, so the first match determines the bitmask.
    masks = _TYPE_BITS | {"bigint": _TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
    branches = (
        f"WHEN {parse_as(field, t)} IS NOT NULL THEN {masks[t]}" for t in candidates
    )
    return f"CASE WHEN {null_if_missing(field)} IS NULL THEN NULL {' '.join(branches)} ELSE 0 END"


def types_in(bits: int | None) -> list[str]:
    """List the types in a :func:`fitting_types` bitmask. ``None`` (no values) matches all types."""
    return [name for name, bit in _TYPE_BITS.items() if bits is None or bits & bit]


def narrowest_type(bits: str) -> str:
    """Return the name of the narrowest type in a bitmask. All-null columns default to double."""
    branches = (
        f"WHEN ({bits} & {bit}) > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
    return (
        f"CASE WHEN {bits} IS NULL THEN 'double' {' '.join(branches)} ELSE 'string' END"
    )
