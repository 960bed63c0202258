"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.preparation`."""

from riskloom.plans.common_sql import (
    APPLICATIONS,
    HISTORY,
    TRAINING,
    join_history_features,
)

_INDICATORS = """
    shared_categories AS (
        SELECT column_name, category FROM own_categories WHERE category IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT split) = 2
    ),
    indicators AS (
        SELECT split, sk_id_curr, column_name, shared.category,
               (own.category IS NOT DISTINCT FROM shared.category)::INT AS value
        FROM own_categories AS own JOIN shared_categories AS shared USING (column_name)
    )
"""


def _preprocessing_ctes(values_table: str) -> str:
    return f"""
        fitted AS (
            SELECT feature, count(*) - count(value) AS n_missing, median(value) AS median_value,
                   min(value) AS min_value, max(value) AS max_value
            FROM {values_table} WHERE split = 'train' GROUP BY feature HAVING count(value) > 0
        ),
        prepared AS (
            SELECT split, sk_id_curr, feature, value IS NULL AS was_missing,
                   coalesce(value, median_value) AS filled,
                   (filled - min_value) / coalesce(nullif(max_value - min_value, 0), 1) AS scaled
            FROM {values_table} JOIN fitted USING (feature)
        )
    """


def _column_positions_sql(table: str) -> str:
    return f"(SELECT *, row_number() OVER () AS place FROM (DESCRIBE {table}))"


def _suffixed_names_sql(names_sql: str, prefix: str, suffixes: list[str]) -> str:
    return f"""
        SELECT '{prefix}_' || feature || '_' || unnest({suffixes}) AS feature,
               path || [generate_subscripts({suffixes}, 1)] AS path
        FROM ({names_sql})
    """


def _numeric_names_sql(table: str) -> str:
    return f"""
        SELECT column_name AS feature, [1, place] AS path FROM {_column_positions_sql(table)}
        WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
          AND column_name NOT IN ('sk_id_curr', 'sk_id_bureau', 'target')
    """


def _category_names_sql(categories_table: str, source_table: str) -> str:
    return f"""
        SELECT column_name || '_' || category AS feature,
               [2, row_number() OVER (ORDER BY place, category)] AS path
        FROM (SELECT DISTINCT column_name, category FROM {categories_table} WHERE category IS NOT NULL)
        JOIN {_column_positions_sql(source_table)} USING (column_name)
    """


_STATISTICS = ["count", "mean", "max", "min", "sum"]
_COUNT_SUFFIXES = ["count", "count_norm"]
_STATUS_NAMES = _category_names_sql("statement_categories", "bureau_balance")
_LOAN_LEVEL_NAMES = f"""
    {_suffixed_names_sql(_numeric_names_sql("bureau_balance"), "bureau_balance", _STATISTICS)}
    UNION ALL {_suffixed_names_sql(_STATUS_NAMES, "bureau_balance", _COUNT_SUFFIXES)}
"""

# CTEs for all model features in long format, with their statistics and ordering. `path` is the
# sort key within each origin.
MODEL_INPUTS = f"""
    {APPLICATIONS}, {HISTORY}, {_INDICATORS},
    model_values AS (
        FROM own_values
        UNION ALL FROM {join_history_features("applications", "split, sk_id_curr")}
        UNION ALL SELECT split, sk_id_curr, column_name || '_' || category, value FROM indicators
    ),
    {_preprocessing_ctes("model_values")},
    paths(block, origin, feature, path) AS (
        SELECT 1, 'application', * FROM ({_numeric_names_sql("application_train")})
        UNION ALL SELECT 2, 'loan_category', *
        FROM ({_suffixed_names_sql(_category_names_sql("loan_categories", "bureau"), "bureau", _COUNT_SUFFIXES)})
        UNION ALL SELECT 3, 'loan_numeric', *
        FROM ({_suffixed_names_sql(_numeric_names_sql("bureau"), "bureau", _STATISTICS)})
        UNION ALL SELECT 4, 'client', * FROM ({_suffixed_names_sql(_LOAN_LEVEL_NAMES, "client", _STATISTICS)})
        UNION ALL SELECT 5, 'indicator', *
        FROM ({_category_names_sql("shared_categories", "application_train")})
    ),
    feature_list AS (
        SELECT feature, (row_number() OVER (ORDER BY block, path))::INT AS ordinal, origin,
               feature IN (SELECT feature FROM fitted) AS has_values
        FROM paths
    )
"""

ONE_HOT_ENCODE = f"WITH {APPLICATIONS}, {_INDICATORS} FROM indicators"

ALIGN_COLUMNS = f"""
    WITH {APPLICATIONS},
    encoded AS (
        SELECT split, feature, 'numeric' AS origin, value FROM own_values
        UNION ALL SELECT split, column_name || '_' || category, 'indicator', 1
        FROM own_categories WHERE category IS NOT NULL
    )
    SELECT feature, origin,
           count(value) FILTER (split = 'train') AS n_train,
           count(value) FILTER (split = 'test') AS n_test,
           count(DISTINCT split) = 2 AS kept
    FROM encoded GROUP BY feature, origin
"""

MODEL_FEATURE_LIST = f"WITH {MODEL_INPUTS} FROM feature_list"

MEDIAN_IMPUTE = f"""
    WITH {APPLICATIONS}, {_preprocessing_ctes("own_values")}
    SELECT split, sk_id_curr, feature, filled AS value, was_missing FROM prepared
"""

MIN_MAX_SCALE = f"""
    WITH {APPLICATIONS}, {_preprocessing_ctes("own_values")}
    SELECT split, sk_id_curr, feature, scaled AS value FROM prepared
"""

PREPROCESSING_STATISTICS = f"WITH {MODEL_INPUTS} FROM fitted"

ASSEMBLE_FEATURES = f"""
    WITH {MODEL_INPUTS}
    SELECT split, sk_id_curr, target, list(scaled ORDER BY ordinal) AS features
    FROM prepared JOIN feature_list USING (feature) JOIN applications USING (split, sk_id_curr)
    GROUP BY ALL
"""

KFOLD_ASSIGN = f"WITH {TRAINING} SELECT sk_id_curr, fold FROM folds"

BALANCED_CLASS_WEIGHTS = f"""
    WITH {TRAINING},
    counts AS (
        SELECT model_fold AS fold, target, count(*) AS n_rows
        FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS model_fold FROM folds) AS offered
        WHERE offered.fold != model_fold GROUP BY ALL
    )
    SELECT *, sum(n_rows) OVER per_fold / (count(*) OVER per_fold * n_rows) AS weight
    FROM counts WINDOW per_fold AS (PARTITION BY fold)
"""
