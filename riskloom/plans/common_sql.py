"""Shared CTEs and SQL builders for the DuckDB reference queries.

The reference queries share no logic with the Spark code: they list columns explicitly, use
long-format tables throughout and favour readability over performance.
"""

APPLICATION_CATEGORIES = "contract, segment, income_source, schooling, household, dwelling, occupation, employer_sector"
LOAN_CATEGORIES = "state, currency, kind"
LOAN_NUMBERS = (
    "days_opened, days_to_end, days_closed, days_overdue, "
    "amount, amount_owed, amount_limit, amount_arrears"
)
STATEMENT_NUMBERS = "month_offset, balance"


def nan_to_null_sql(table: str) -> str:
    """Build a subquery that selects all columns, replacing NaN with null."""
    return f"""(
        SELECT CASE WHEN typeof(COLUMNS(*)) != 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                    THEN COLUMNS(*) END
        FROM {table}
    )"""


def numbers(table: str, keys: str, columns: str) -> str:
    """Build a subquery that unpivots to ``keys``, ``feature`` and ``value``, with NaN as null."""
    return f"""(
        SELECT {keys}, feature, if(isnan(raw), NULL, raw) AS value
        FROM (
            SELECT {keys}, COLUMNS(* EXCLUDE ({keys}))::DOUBLE
            FROM (SELECT {keys}, {columns} FROM {table})
        ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE ({keys}))))
    )"""


def categories(table: str, keys: str, columns: str) -> str:
    """Build a subquery that unpivots to ``keys``, ``column_name``, ``category``, keeping nulls."""
    return f"""(
        FROM (SELECT {keys}, {columns} FROM {table})
        UNPIVOT INCLUDE NULLS (category FOR column_name IN ({columns}))
    )"""


def statistics(long_table: str, key: str, prefix: str) -> str:
    """Build a subquery for the count, mean, max, min and sum of each feature per key.

    The output columns are ``key``, ``feature`` and ``value``.
    """
    return f"""(
        SELECT {key}, '{prefix}_' || feature || '_' || statistic AS feature, result AS value
        FROM (
            SELECT {key}, feature, count(value)::DOUBLE AS count, avg(value) AS mean,
                   max(value) AS max, min(value) AS min, coalesce(sum(value), 0) AS sum
            FROM {long_table} WHERE {key} IS NOT NULL GROUP BY ALL
        ) UNPIVOT INCLUDE NULLS (result FOR statistic IN (count, mean, max, min, sum))
    )"""


def category_counts(long_table: str, key: str) -> str:
    """Build a query for each category's count and share per key from a long-format table."""
    return f"""
        SELECT {key}, column_name, known.category,
               count(*) FILTER (seen.category = known.category) AS category_count,
               category_count / count(*) AS count_norm
        FROM {long_table} AS seen
        JOIN (SELECT DISTINCT column_name, category FROM {long_table}) AS known USING (column_name)
        WHERE {key} IS NOT NULL AND known.category IS NOT NULL
        GROUP BY {key}, column_name, known.category
    """


def category_features(counts: str, key: str, prefix: str) -> str:
    """Build a query that reshapes :func:`category_counts` to ``key``, ``feature`` and ``value``."""
    name = f"'{prefix}_' || column_name || '_' || category"
    return f"""
        SELECT {key}, {name} || '_count' AS feature, category_count::DOUBLE AS value FROM {counts}
        UNION ALL SELECT {key}, {name} || '_count_norm', count_norm FROM {counts}
    """


def wide_statistics(table: str, key: str, columns: str, prefix: str) -> str:
    """Build a wide-format query for each column's count, mean, max, min and sum per key."""
    aggregates = []
    for column in columns.split(", "):
        value = f"if(isnan({column}), NULL, {column}::DOUBLE)"
        name = f"{prefix}_{column}"
        aggregates.append(
            f"""count({value}) AS {name}_count, avg({value}) AS {name}_mean,
                max({value}) AS {name}_max, min({value}) AS {name}_min,
                coalesce(sum({value}), 0) AS {name}_sum"""
        )
    return f"SELECT {key}, {', '.join(aggregates)} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1"


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the rounded Pearson correlation, null if either input is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({col}) {non_null_filter} < max({col}) {non_null_filter}" for col in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN round(corr({x}, {y}), 9) END"


def auc_by_group(scores_table: str, group_cols: str) -> str:
    """Build a subquery for the AUC of ``score`` per group, using the rank-sum formula."""
    return f"""(
        SELECT {group_cols},
               count(score) FILTER (target = 1) AS n_positive,
               count(score) FILTER (target = 0) AS n_negative,
               (sum(midrank) FILTER (target = 1 AND score IS NOT NULL)
                   - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score NULLS LAST)
                      + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS midrank
            FROM {scores_table}
        )
        GROUP BY {group_cols}
    )"""


_APPLICATION_NUMBERS = (
    f"* EXCLUDE (split, sk_id_curr, target, {APPLICATION_CATEGORIES})"
)

# CTEs derived from application_train only.
TRAINING = f"""
    training AS (SELECT 'train' AS split, * FROM application_train),
    training_values AS {numbers("training", "sk_id_curr, target", _APPLICATION_NUMBERS)},
    training_categories AS {categories("training", "sk_id_curr, target", APPLICATION_CATEGORIES)},
    folds AS (
        SELECT sk_id_curr, target,
               (ntile(5) OVER (ORDER BY md5('50:' || sk_id_curr), sk_id_curr) - 1)::INT AS fold
        FROM application_train
    )
"""

# CTEs derived from both application tables.
APPLICATIONS = f"""
    applications AS (
        SELECT 'train' AS split, * FROM application_train
        UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test
    ),
    own_values AS {numbers("applications", "split, sk_id_curr", _APPLICATION_NUMBERS)},
    own_categories AS {categories("applications", "split, sk_id_curr", APPLICATION_CATEGORIES)}
"""

# CTEs derived from bureau and bureau_balance.
HISTORY = f"""
    loan_values AS {numbers("bureau", "sk_id_curr, kind", LOAN_NUMBERS)},
    loan_categories AS {categories("bureau", "sk_id_curr", LOAN_CATEGORIES)},
    loan_counts AS ({category_counts("loan_categories", "sk_id_curr")}),
    statement_values AS {numbers("bureau_balance", "sk_id_bureau", STATEMENT_NUMBERS)},
    statement_categories AS {categories("bureau_balance", "sk_id_bureau", "status")},
    status_counts AS ({category_counts("statement_categories", "sk_id_bureau")}),
    statement_features AS (
        FROM {statistics("statement_values", "sk_id_bureau", "bureau_balance")}
        UNION ALL {category_features("status_counts", "sk_id_bureau", "bureau_balance")}
    ),
    loan_history AS (
        SELECT sk_id_bureau, sk_id_curr, feature, value
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT feature) FROM statement_features)) AS feature
            FROM bureau
        )
        LEFT JOIN statement_features USING (sk_id_bureau, feature)
    ),
    client_features AS {statistics("loan_history", "sk_id_curr", "client")},
    history AS (
        {category_features("loan_counts", "sk_id_curr", "bureau")}
        UNION ALL FROM {statistics("loan_values", "sk_id_curr", "bureau")}
        UNION ALL FROM client_features
    )
"""


def join_history_features(table: str, keys: str) -> str:
    """Build a subquery with ``keys``, ``feature`` and ``value`` per row and history feature."""
    return f"""(
        SELECT {keys}, feature, value
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT feature) FROM history)) AS feature FROM {table}
        )
        LEFT JOIN history USING (sk_id_curr, feature)
    )"""


TRAINING_HISTORY = f"""
    {TRAINING}, {HISTORY},
    training_history AS {join_history_features("application_train", "sk_id_curr, target")}
"""
