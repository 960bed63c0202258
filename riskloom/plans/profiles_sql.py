"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.profiles`."""

from riskloom.plans.common_sql import (
    APPLICATIONS,
    HISTORY,
    LOAN_NUMBERS,
    STATEMENT_NUMBERS,
    wide_statistics,
    join_history_features,
)

FEATURE_TABLE = f"""
    WITH {APPLICATIONS}, {HISTORY} FROM {join_history_features("applications", "split, sk_id_curr")}
"""

FEATURE_TABLE_EXPORT = f"""
    WITH {APPLICATIONS}, {HISTORY},
    fields AS (
        FROM {join_history_features("applications", "split")}
        UNION ALL SELECT split, feature, value FROM own_values
        UNION ALL SELECT split, column_name, nullif(length(category), 0) FROM own_categories
        UNION ALL SELECT split, 'sk_id_curr', sk_id_curr FROM applications
        UNION ALL SELECT 'train', 'target', target FROM application_train
    )
    SELECT split, feature AS column_name, count(*) AS n_rows, count(value) AS n_filled,
           coalesce(sum(value), 0) AS total
    FROM fields GROUP BY ALL
"""

LOAN_NUMERIC_PROFILE = wide_statistics("bureau", "sk_id_curr", LOAN_NUMBERS, "bureau")

MONTHLY_NUMERIC_PROFILE = wide_statistics(
    "bureau_balance", "sk_id_bureau", STATEMENT_NUMBERS, "bureau_balance"
)

LOAN_KIND_PROFILE = f"""
    WITH {HISTORY}
    SELECT kind, feature AS column_name, count(value) AS n_values, avg(value) AS mean_value,
           max(value) AS max_value, min(value) AS min_value, coalesce(sum(value), 0) AS sum_value
    FROM loan_values WHERE kind IS NOT NULL GROUP BY ALL
"""

APPLICANT_LOAN_SUMMARY = f"""
    WITH {APPLICATIONS}
    FROM (SELECT split, sk_id_curr, target FROM applications)
    LEFT JOIN ({LOAN_NUMERIC_PROFILE}) USING (sk_id_curr)
"""

LOAN_CATEGORY_PROFILE = f"WITH {HISTORY} FROM loan_counts"

MONTHLY_CATEGORY_PROFILE = f"""
    WITH {HISTORY}
    SELECT sk_id_bureau, category AS status, category_count, count_norm FROM status_counts
"""

MONTHLY_PROFILE = f"WITH {HISTORY} FROM statement_features"

LOAN_HISTORY_PROFILE = f"WITH {HISTORY} FROM loan_history"

NESTED_PROFILE = f"WITH {HISTORY} FROM client_features"
