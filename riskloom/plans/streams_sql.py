"""DuckDB SQL batch queries that reproduce the final results of :mod:`riskloom.plans.streams`."""

from riskloom.plans.common_sql import LOAN_CATEGORIES, categories, category_counts
from riskloom.plans.correlations_sql import TARGET_CORRELATION
from riskloom.plans.maintenance_sql import LOAN_UPSERT
from riskloom.plans.profiles_sql import MONTHLY_NUMERIC_PROFILE, NESTED_PROFILE
from riskloom.plans.uploads_sql import CSV_SCAN

STREAM_CSV_INGEST = f"""
    FROM ({CSV_SCAN}) WHERE sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_id DESC, line_no DESC) = 1
"""

STREAM_MONTHLY_PROFILE = MONTHLY_NUMERIC_PROFILE

STREAM_NESTED_PROFILE = NESTED_PROFILE

STREAM_STATUS_BY_MONTH = """
    SELECT month_offset, status, count(*) AS category_count,
           count(*) / sum(count(*)) OVER (PARTITION BY month_offset) AS count_norm,
           count(*) FILTER (
               date_diff('month', TIMESTAMP '2023-12-01', make_timestamp(epoch_us(received_at)))
               > month_offset + 1
           ) AS n_late
    FROM bureau_balance WHERE month_offset IS NOT NULL
    GROUP BY month_offset, status QUALIFY status IS NOT NULL
"""

STREAM_LOAN_CATEGORY_PROFILE = f"""
    WITH current_categories AS {categories(f"({LOAN_UPSERT})", "sk_id_curr", LOAN_CATEGORIES)}
    FROM ({category_counts("current_categories", "sk_id_curr")}) WHERE category_count > 0
"""

STREAM_TARGET_CORRELATION = f"SELECT feature, n_pairs, corr FROM ({TARGET_CORRELATION})"
