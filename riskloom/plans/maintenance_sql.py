"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.maintenance`, as full rebuilds."""

from riskloom.plans.common_sql import LOAN_NUMBERS, wide_statistics, nan_to_null_sql
from riskloom.plans.profiles_sql import FEATURE_TABLE

LOAN_UPSERT = f"""
    WITH winners AS (
        FROM bureau_updates
        QUALIFY row_number() OVER (
            PARTITION BY sk_id_bureau ORDER BY changed_at DESC, change_id DESC
        ) = 1
    ),
    merged AS (
        SELECT DISTINCT * FROM bureau ANTI JOIN winners USING (sk_id_bureau)
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, changed_at, withdrawn) FROM winners WHERE withdrawn IS NOT TRUE
    )
    FROM {nan_to_null_sql("merged")}
"""

LOAN_PROFILE_REFRESH = wide_statistics(
    f"({LOAN_UPSERT})", "sk_id_curr", LOAN_NUMBERS, "bureau"
)

FEATURE_TABLE_REFRESH = f"""
    FROM ({FEATURE_TABLE})
    WHERE sk_id_curr IN (
        SELECT sk_id_curr FROM bureau JOIN bureau_balance USING (sk_id_bureau)
        WHERE epoch_us(received_at) >= epoch_us(TIMESTAMP '2024-01-01')
    )
"""
