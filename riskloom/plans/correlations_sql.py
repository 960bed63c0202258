"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.correlations`."""

from riskloom.plans.common_sql import TRAINING, TRAINING_HISTORY, pearson

_IDS = "SELECT sk_id_curr, target, 'sk_id_curr', sk_id_curr FROM application_train"
_LABELS = "SELECT sk_id_curr, target, 'target', target FROM application_train"


def _correlation_ranking_ctes(values_sql: str) -> str:
    return f"""
        candidates AS ({values_sql}),
        correlations AS (
            SELECT feature, count(value) AS n_pairs, {pearson("value", "target")} AS corr
            FROM candidates GROUP BY feature
        ),
        ranks AS (
            SELECT feature, corr,
                   (row_number() OVER (ORDER BY corr, feature))::INT AS signed_rank,
                   (row_number() OVER (ORDER BY abs(corr) DESC, feature))::INT AS strength_rank
            FROM correlations WHERE corr IS NOT NULL
        )
    """


def _pairwise_correlations_sql(values_table: str) -> str:
    return f"""(
        SELECT a.feature AS feature_a, b.feature AS feature_b,
               count(a.value + b.value) AS n_pairs, {pearson("a.value", "b.value")} AS corr
        FROM {values_table} AS a JOIN {values_table} AS b USING (sk_id_curr) GROUP BY 1, 2
    )"""


_RANKED = """
    SELECT correlations.*, signed_rank, strength_rank
    FROM correlations LEFT JOIN ranks USING (feature)
"""

_EXTREMES = """
    extremes AS (
        SELECT section,
               (row_number() OVER (PARTITION BY section ORDER BY signed_rank))::INT AS ordinal,
               feature, corr
        FROM (
            (SELECT 'lowest' AS section, * FROM ranks ORDER BY signed_rank LIMIT 15)
            UNION ALL (SELECT 'highest', * FROM ranks ORDER BY signed_rank DESC LIMIT 15)
        )
    )
"""

_HEATMAP = f"""
    axis AS (
        SELECT feature, strength_rank AS ordinal FROM ranks WHERE strength_rank <= 10
        UNION ALL SELECT 'target', (least(count(*), 10) + 1)::INT FROM ranks
    ),
    charted AS (FROM (FROM candidates UNION ALL {_LABELS}) SEMI JOIN axis USING (feature)),
    heatmap AS (
        SELECT feature_a, feature_b, a.ordinal AS ordinal_a, b.ordinal AS ordinal_b, corr
        FROM {_pairwise_correlations_sql("charted")}
        JOIN axis AS a ON a.feature = feature_a JOIN axis AS b ON b.feature = feature_b
    )
"""

APPLICATION_RANKING = (
    f"{TRAINING}, {_correlation_ranking_ctes(f'FROM training_values UNION ALL {_IDS}')}"
)

CORRELATION_REPORT = f"""
    WITH {APPLICATION_RANKING}, {_EXTREMES}, {_HEATMAP}
    SELECT section, ordinal, feature, 'target' AS other_feature, corr FROM extremes
    UNION ALL SELECT 'matrix', ordinal_a, feature_a, feature_b, corr FROM heatmap
"""

TARGET_CORRELATION = f"WITH {APPLICATION_RANKING} {_RANKED}"

CORRELATION_EXTREMES = f"WITH {APPLICATION_RANKING}, {_EXTREMES} FROM extremes"

CORRELATION_LOWEST = f"""
    SELECT ordinal, feature, corr FROM ({CORRELATION_EXTREMES}) WHERE section = 'lowest'
"""

CORRELATION_HIGHEST = f"""
    SELECT ordinal, feature, corr FROM ({CORRELATION_EXTREMES}) WHERE section = 'highest'
"""

CORRELATION_STRONGEST = f"""
    SELECT feature, n_pairs, corr FROM ({TARGET_CORRELATION}) WHERE strength_rank <= 10
"""

STRONGEST_CORRELATION_MATRIX = f"WITH {APPLICATION_RANKING}, {_HEATMAP} FROM heatmap"

CORRELATION_MATRIX = f"""
    WITH {TRAINING}, all_values AS (FROM training_values UNION ALL {_IDS} UNION ALL {_LABELS})
    FROM {_pairwise_correlations_sql("all_values")}
"""

INDICATOR_TARGET_CORRELATION = f"""
    WITH {TRAINING},
    indicators AS (
        SELECT column_name, known.category, target,
               (own.category IS NOT DISTINCT FROM known.category)::INT AS value
        FROM training_categories AS own
        JOIN (SELECT DISTINCT column_name, category FROM training_categories) AS known
        USING (column_name)
        WHERE known.category IS NOT NULL
    )
    SELECT column_name, category, sum(value)::BIGINT AS n_rows,
           avg(target) FILTER (value = 1) AS default_rate, {pearson("value", "target")} AS corr
    FROM indicators GROUP BY column_name, category
"""

HISTORY_TARGET_CORRELATION = f"""
    WITH {TRAINING_HISTORY}, {_correlation_ranking_ctes("FROM training_history")} {_RANKED}
"""

HISTORY_CORRELATION_MATRIX = f"""
    WITH {TRAINING_HISTORY} FROM {_pairwise_correlations_sql("training_history")} WHERE feature_a < feature_b
"""

COMBINED_STRONGEST_MATRIX = f"""
    WITH {TRAINING_HISTORY},
    {_correlation_ranking_ctes(f"FROM training_values UNION ALL FROM training_history UNION ALL {_IDS}")},
    {_HEATMAP}
    FROM heatmap
"""
