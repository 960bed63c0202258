"""DuckDB reference queries for :mod:`riskloom.plans.audit`."""

from riskloom.plans.common_sql import APPLICATIONS, HISTORY, nan_to_null_sql
from riskloom.plans.preparation_sql import MODEL_INPUTS

_TABLE_KEYS = {
    "application_train": ["sk_id_curr"],
    "application_test": ["sk_id_curr"],
    "bureau": ["sk_id_bureau"],
    "bureau_balance": ["sk_id_bureau", "month_offset"],
}


def _union_per_table(template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM ({template.format(table=table, key=', '.join(keys))})"
        for table, keys in _TABLE_KEYS.items()
    )


_COLUMNS = _union_per_table("""
    SELECT column_name, column_type, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE {table})
""")
_FIELDS = _union_per_table("""
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))
""")

# CTEs that unpivot all input values to strings, with column type and ordinal. NaN becomes null.
CELLS = f"""
    input_columns AS ({_COLUMNS}),
    cells AS (
        SELECT table_name, column_name, column_type, ordinal,
               CASE WHEN column_type != 'DOUBLE' OR field NOT LIKE '%nan' THEN field END AS cell
        FROM ({_FIELDS}) JOIN input_columns USING (table_name, column_name)
    )
"""

TABLE_SHAPES = f"""
    WITH {MODEL_INPUTS},
    raw AS (
        FROM ({_union_per_table("SELECT count(*) AS n_rows FROM {table}")})
        JOIN (SELECT table_name, count(*) AS n_columns FROM ({_COLUMNS}) GROUP BY 1)
        USING (table_name)
    ),
    own AS (FROM raw WHERE table_name LIKE 'application%')
    SELECT stage, table_name, n_rows, n_columns::INT AS n_columns
    FROM (
        SELECT 'raw' AS stage, * FROM raw
        UNION ALL SELECT 'combined', table_name, n_rows,
                         n_columns + (SELECT count(DISTINCT feature) FROM history) FROM own
        UNION ALL SELECT 'encoded', table_name, n_rows, (SELECT count(*) FROM feature_list) FROM own
        UNION ALL SELECT 'preprocessed', table_name, n_rows, (SELECT count(*) FROM fitted) FROM own
    )
"""

COLUMN_ROLES = f"""
    WITH {CELLS},
    roles AS (
        SELECT *,
               CASE WHEN contains(column_name, 'sk_id') THEN 'id'
                    WHEN column_name = 'target' THEN 'label'
                    WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
                    WHEN column_type = 'VARCHAR' THEN 'categorical'
                    ELSE 'ignored' END AS column_role,
               CASE WHEN column_role IN ('numeric', 'label') THEN cell::DOUBLE END AS value
        FROM cells
    )
    SELECT table_name, column_name, ordinal, column_role, count(*) - count(cell) AS n_missing,
           n_missing / count(*) AS missing_share, min(value) AS min_value, max(value) AS max_value
    FROM roles GROUP BY table_name, column_name, ordinal, column_role
"""

# The exact counts that approx_column_cardinality estimates.
COLUMN_CARDINALITY = f"""
    WITH {CELLS}
    SELECT table_name, column_name, count(cell) AS n_values, count(DISTINCT cell) AS n_distinct
    FROM cells GROUP BY ALL
"""

CATEGORY_VOCABULARY = f"""
    WITH {APPLICATIONS}, {HISTORY},
    counts AS (
        SELECT table_name, column_name, category, count(*) AS n_rows,
               n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) AS share
        FROM (
            SELECT 'application_' || split AS table_name, column_name, category FROM own_categories
            UNION ALL SELECT 'bureau', column_name, category FROM loan_categories
            UNION ALL SELECT 'bureau_balance', column_name, category FROM statement_categories
        )
        GROUP BY table_name, column_name, category
    )
    SELECT table_name, column_name, category,
           (row_number() OVER (PARTITION BY table_name, column_name ORDER BY category))::INT
               AS ordinal,
           n_rows, share
    FROM counts WHERE category IS NOT NULL
"""

KEY_AUDIT = _union_per_table(f"""
    SELECT sum(n)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS n_null_key,
           count(*) FILTER (filled) AS n_keys,
           count(*) FILTER (filled AND n > 1) AS n_repeated_keys,
           count(*) FILTER (filled AND variants > 1) AS n_conflicting_keys,
           coalesce(max(n) FILTER (filled), 0) AS max_rows_per_key
    FROM (
        SELECT list_count([{{key}}]) = len([{{key}}]) AS filled,
               count(*) AS n, count(DISTINCT record) AS variants
        FROM {nan_to_null_sql("{table}")} AS record GROUP BY {{key}}
    )
""")

HISTORY_COVERAGE = f"""
    WITH {APPLICATIONS},
    applied AS (SELECT sk_id_curr FROM applications),
    reported AS (FROM bureau SEMI JOIN bureau_balance USING (sk_id_bureau)),
    outcomes AS (
        SELECT 'application_' || split AS table_name,
               CASE WHEN sk_id_curr IN (SELECT sk_id_curr FROM reported) THEN 'linked'
                    WHEN sk_id_curr IN (SELECT sk_id_curr FROM bureau) THEN 'no_statements'
                    ELSE 'no_loans' END AS outcome
        FROM applications
        UNION ALL SELECT 'bureau',
               CASE WHEN sk_id_curr IS NULL THEN 'null_key'
                    WHEN sk_id_curr NOT IN (FROM applied) THEN 'no_application'
                    WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM reported) THEN 'linked'
                    ELSE 'no_statements' END
        FROM bureau
        UNION ALL SELECT 'bureau_balance',
               CASE WHEN sk_id_bureau IS NULL THEN 'null_key'
                    WHEN sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau) THEN 'no_loan'
                    WHEN sk_id_bureau IN (
                        SELECT sk_id_bureau FROM bureau SEMI JOIN applied USING (sk_id_curr)
                    ) THEN 'linked'
                    ELSE 'no_application' END
        FROM bureau_balance
    )
    SELECT table_name, outcome, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY table_name) AS share
    FROM outcomes GROUP BY table_name, outcome
"""
