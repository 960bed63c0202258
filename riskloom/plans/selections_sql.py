"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.selections`."""

from riskloom.plans.common_sql import LOAN_CATEGORIES, LOAN_NUMBERS, nan_to_null_sql

PROJECT_COLUMNS = f"""
    SELECT sk_id_curr, target, ext_source_1, ext_source_2, ext_source_3
    FROM {nan_to_null_sql("application_train")}
"""

DROP_ID_COLUMNS = f"SELECT * EXCLUDE (sk_id_bureau) FROM {nan_to_null_sql('bureau')}"

SELECT_NUMERIC = (
    f"SELECT sk_id_curr, sk_id_bureau, {LOAN_NUMBERS} FROM {nan_to_null_sql('bureau')}"
)

SELECT_CATEGORICAL = f"SELECT sk_id_curr, {LOAN_CATEGORIES} FROM bureau"

DROP_MISSING = """
    SELECT sk_id_curr, target, ext_source_3 FROM application_train WHERE NOT isnan(ext_source_3)
"""

FILTER_ROWS = f"{DROP_MISSING} AND target = 1"

CSV_SINK = "FROM application_test"
