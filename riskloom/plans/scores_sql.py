"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.scores`."""

from riskloom.plans.common_sql import TRAINING, TRAINING_HISTORY, auc_by_group

_SCORES = f"""
    {TRAINING},
    scores AS (SELECT *, -value AS score FROM training_values WHERE feature LIKE 'ext_source_%'),
    third_score AS (FROM scores WHERE feature = 'ext_source_3')
"""

EXTERNAL_SCORE_AUC = f"WITH {_SCORES} FROM {auc_by_group('scores', 'feature')}"

EXTERNAL_SCORE_ROC = f"""
    WITH {_SCORES}
    SELECT DISTINCT feature, value AS cutoff,
           (sum(target) OVER refused)::BIGINT AS n_caught,
           (sum(1 - target) OVER refused)::BIGINT AS n_false_alarms,
           n_caught / nullif(sum(target) OVER whole, 0) AS tpr,
           n_false_alarms / nullif(sum(1 - target) OVER whole, 0) AS fpr
    FROM scores WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), refused AS (PARTITION BY feature ORDER BY value)
"""

EXTERNAL_SCORE_FOLD_METRICS = f"""
    WITH {_SCORES},
    risks AS (
        SELECT feature, fold, folds.target, coalesce(score, median(score) OVER ()) AS score
        FROM third_score JOIN folds USING (sk_id_curr)
    ),
    parts AS (
        SELECT *, fold = model_fold AS inside
        FROM (SELECT *, unnest(range(5)) AS model_fold FROM risks)
    ),
    per_fold AS (
        SELECT model_fold::VARCHAR AS fold,
               max(auc) FILTER (NOT inside) AS train, max(auc) FILTER (inside) AS valid
        FROM {auc_by_group("parts", "model_fold, inside")} GROUP BY model_fold
    )
    FROM per_fold
    UNION ALL SELECT 'overall', (SELECT avg(train) FROM per_fold), auc
    FROM {auc_by_group("risks", "feature")}
"""

SCORE_AUC_BY_CATEGORY = f"""
    WITH {_SCORES},
    grouped AS (
        FROM third_score JOIN training_categories USING (sk_id_curr, target)
        WHERE score IS NOT NULL AND category IS NOT NULL
    )
    FROM {auc_by_group("grouped", "column_name, category")}
"""

FEATURE_AUC_SCREEN = f"""
    WITH {TRAINING_HISTORY},
    scored AS (
        SELECT feature, target, round(value, 9) AS score
        FROM (FROM training_values UNION ALL FROM training_history)
    )
    FROM {auc_by_group("scored", "feature")}
"""

# Exact reference AUC values for approx_feature_auc.
APPLICATION_FEATURE_AUC = f"""
    WITH {TRAINING}, scored AS (SELECT feature, target, value AS score FROM training_values)
    FROM {auc_by_group("scored", "feature")}
"""
