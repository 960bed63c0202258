"""Branch uploads: CSV files that arrive as rows of ``file_id``, ``line_no`` and ``line_text``.

Each file has its own header on line 1, so they cannot be read with a single schema. Lines are split
into fields independently and joined to their file's header, so no file has to fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import csv_text
from riskloom.functions.sql import constant_array
from riskloom.operators.joins import lookup_join
from riskloom.schema import APPLICANT_ID, BENCHMARK_SCORE, LABEL

# The columns that are read from an upload, with their types.
UPLOAD_COLUMNS = {
    APPLICANT_ID: "bigint",
    LABEL: "bigint",
    BENCHMARK_SCORE: "double",
    "amt_income": "double",
    "cnt_children": "bigint",
    "has_car": "boolean",
    "segment": "string",
    "branch_code": "string",
    "fax": "string",
    "remarks": "string",
}
REQUIRED_HEADER_COLUMNS = (APPLICANT_ID, LABEL, BENCHMARK_SCORE)

_SPLIT_FIELDS_SQL = f"{csv_text.split_line('line_text')} AS fields"
_MISSING_COLUMNS_SQL = f"""array_join(
    array_except({constant_array(REQUIRED_HEADER_COLUMNS, "string")}, coalesce(header, array())), ','
)"""

# Conditions that classify a line against its file's header. The first match takes precedence.
_LINE_TYPE_CONDITIONS = {
    "empty": "is_empty",
    "malformed": "n_fields IS NULL",
    "long": "n_fields > n_columns",
    "short": "n_fields < n_columns",
    "complete": "n_fields = n_columns",
}


@dataclass(frozen=True)
class ParsedUploads:
    """Parsed non-empty upload lines. Rejected lines have a non-null ``reason``."""

    lines: DataFrame

    def records(self) -> DataFrame:
        """Return the valid, typed records. Absent, missing or unparseable values are null."""
        valid_df = self.lines.where("reason IS NULL AND line_no != 1")
        return valid_df.select("file_id", "line_no", *UPLOAD_COLUMNS)

    def rejects(self) -> DataFrame:
        """Return rejected lines with raw text. Rejected files appear in full, header included."""
        rejected_df = self.lines.where("reason IS NOT NULL")
        return rejected_df.select("file_id", "line_no", "line_text", "reason")


def parse_uploads(
    lines_df: DataFrame, require_applicant: bool = False
) -> ParsedUploads:
    """Validate each file's header, parse lines into typed columns, and record rejection reasons.

    Short lines are padded with nulls. With ``require_applicant``, records without a valid
    applicant ID are also rejected.
    """
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in UPLOAD_COLUMNS
    )
    layouts_df = _parse_headers(lines_df).selectExpr(
        "file_id",
        "array_size(header) AS n_columns",
        f"{_MISSING_COLUMNS_SQL} AS lacking",
        f"array({positions}) AS places",
    )
    filtered_df = lines_df.where("line_text != '' OR line_no = 1")
    split_df = lookup_join(
        filtered_df, layouts_df, "file_id", "left", "line_no"
    ).selectExpr("*", _SPLIT_FIELDS_SQL)
    value_exprs = (
        f"{csv_text.parse_as(f'get(fields, places[{index}])', type_name)} AS {name}"
        for index, (name, type_name) in enumerate(UPLOAD_COLUMNS.items())
    )
    reason_expr = f"""CASE
        WHEN n_columns IS NULL THEN 'the file has no well-formed header'
        WHEN lacking != '' THEN concat('the header lacks ', lacking)
        WHEN fields IS NULL THEN 'the line breaks the quoting rule'
        WHEN array_size(fields) > n_columns THEN 'the line has more fields than the header'
        WHEN {require_applicant} AND {APPLICANT_ID} IS NULL THEN 'the line has no applicant id'
    END AS reason"""
    validated_df = split_df.selectExpr("*", *value_exprs).selectExpr("*", reason_expr)
    rejected_text_expr = "if(reason IS NULL, NULL, line_text) AS line_text"
    output_exprs = "file_id", "line_no", *UPLOAD_COLUMNS, rejected_text_expr, "reason"
    return ParsedUploads(validated_df.selectExpr(*output_exprs))


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's missing required columns and its line counts by line type."""
    line_counts_df = (
        lines_df.selectExpr("*", _SPLIT_FIELDS_SQL)
        .groupBy(
            "file_id",
            F.expr("line_text = '' AS is_empty"),
            F.expr("array_size(fields) AS n_fields"),
        )
        .agg(F.expr("count_if(line_no != 1) AS n"))
    )
    joined_df = line_counts_df.join(
        _parse_headers(lines_df), "file_id", "left"
    ).selectExpr(
        "*",
        "coalesce(array_size(header), 0) AS n_columns",
        f"{_MISSING_COLUMNS_SQL} AS missing_columns",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in _LINE_TYPE_CONDITIONS.items()
    )
    return joined_df.groupBy(
        "file_id",
        "n_columns",
        "missing_columns",
        F.expr("missing_columns = '' AS usable"),
    ).agg(
        *(
            F.expr(f"sum(if(CASE {when_clauses} END = '{name}', n, 0)) AS n_{name}")
            for name in _LINE_TYPE_CONDITIONS
        )
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each column of each file.

    Values are pre-aggregated by their line's field count before the join to the headers, after
    which only the groups with too many fields need to be filtered out.
    """
    fields_df = (
        lines_df.where("line_no != 1")
        .selectExpr("file_id", _SPLIT_FIELDS_SQL)
        .selectExpr("file_id", "array_size(fields) AS n_fields", "fields")
        .selectExpr("file_id", "n_fields", "posexplode_outer(fields) AS (place, field)")
    )
    field_stats_df = fields_df.groupBy("file_id", "place", "n_fields").agg(
        F.expr(f"count({csv_text.null_if_missing('field')}) AS n"),
        F.expr(
            f"bit_and({csv_text.fitting_types('field', csv_text.PLAIN_TYPES)}) AS fitting"
        ),
    )
    header_columns_df = _parse_headers(lines_df).selectExpr(
        "file_id",
        "array_size(header) AS n_columns",
        "posexplode(header) AS (place, column_name)",
    )
    valid_filter = "FILTER (WHERE n_fields <= n_columns)"
    column_stats_df = (
        header_columns_df.join(field_stats_df, ["file_id", "place"], "left")
        .groupBy("file_id", "place", "column_name")
        .agg(
            F.expr(f"sum(n) {valid_filter} AS n"),
            F.expr(f"bit_and(fitting) {valid_filter} AS fitting"),
        )
    )
    return column_stats_df.selectExpr(
        "file_id",
        "place + 1 AS ordinal",
        "column_name",
        "coalesce(n, 0) AS n_filled",
        f"{csv_text.narrowest_type('fitting')} AS inferred_type",
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's line 1, if present, into a ``header`` array; null if empty or malformed."""
    header_expr = f"{csv_text.split_line('line_text')} AS header"
    return lines_df.where("line_no = 1").selectExpr("file_id", header_expr)
