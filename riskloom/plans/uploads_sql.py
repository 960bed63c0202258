"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.uploads`."""

from riskloom.functions.csv_text import MISSING_TOKENS

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

_PARSING_CTES = f"""
    split_lines AS (
        SELECT *,
               CASE WHEN line_text != '' AND regexp_full_match(',' || line_text, '(,({_FIELD_PATTERN}))+')
                    THEN [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                          FOR f IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)]
               END AS fields
        FROM application_csv
    ),
    files AS (
        SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
               len(header)::INT AS n_columns
        FROM split_lines GROUP BY file_id
    ),
    checked AS (
        SELECT *, [name FOR name IN ['sk_id_curr', 'target', 'ext_source_3']
                   IF NOT list_contains(header, name)] AS lacking
        FROM files
    ),
    header_fields AS (
        SELECT file_id, generate_subscripts(header, 1)::INT AS ordinal,
               unnest(header) AS column_name
        FROM files
    ),
    cells AS (
        SELECT file_id, line_no, ordinal, column_name,
               ordinal = list_position(header, column_name) AS is_first,
               CASE WHEN fields[ordinal] NOT IN {MISSING_TOKENS} THEN fields[ordinal] END AS cell,
               CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+')
                    THEN try_cast(cell AS BIGINT) END AS whole,
               CASE WHEN regexp_full_match(cell, '{_DECIMAL_PATTERN}')
                    THEN try_cast(cell AS DOUBLE) END AS fractional,
               CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END AS truth
        FROM split_lines JOIN files USING (file_id) JOIN header_fields USING (file_id)
        WHERE line_no != 1 AND len(fields) <= n_columns
    )
"""

_SCAN_COLUMN_TYPES = {
    "sk_id_curr": "whole",
    "target": "whole",
    "ext_source_3": "fractional",
    "amt_income": "fractional",
    "cnt_children": "whole",
    "has_car": "truth",
    "segment": "cell",
    "branch_code": "cell",
    "fax": "cell",
    "remarks": "cell",
}
_RECORD_COLUMNS = ", ".join(
    f"max({value_column}) FILTER (column_name = '{name}' AND is_first) AS {name}"
    for name, value_column in _SCAN_COLUMN_TYPES.items()
)

CSV_SCAN = f"""
    WITH {_PARSING_CTES}
    SELECT file_id, line_no, {_RECORD_COLUMNS}
    FROM cells JOIN checked USING (file_id) WHERE len(lacking) = 0 GROUP BY file_id, line_no
"""

CSV_TYPE_INFERENCE = f"""
    WITH {_PARSING_CTES}
    SELECT file_id, ordinal, column_name, count(cell) AS n_filled,
           CASE n_filled WHEN 0 THEN 'double'
                         WHEN count(whole) THEN 'bigint'
                         WHEN count(fractional) THEN 'double'
                         WHEN count(truth) THEN 'boolean'
                         ELSE 'string' END AS inferred_type
    FROM header_fields LEFT JOIN cells USING (file_id, ordinal, column_name)
    GROUP BY file_id, ordinal, column_name
"""

CSV_FILE_VALIDATION = f"""
    WITH {_PARSING_CTES}
    SELECT file_id, n_columns, coalesce(array_to_string(lacking, ','), '') AS missing_columns,
           len(lacking) = 0 AS usable,
           count(*) FILTER (line_text = '') AS n_empty,
           count(*) FILTER (line_text != '' AND fields IS NULL) AS n_malformed,
           count(*) FILTER (len(fields) > n_columns) AS n_long,
           count(*) FILTER (len(fields) < n_columns) AS n_short,
           count(*) FILTER (len(fields) = n_columns) AS n_complete
    FROM checked LEFT JOIN (FROM split_lines WHERE line_no != 1) USING (file_id)
    GROUP BY file_id, n_columns, lacking
"""
