"""DuckDB SQL equivalents of the queries in :mod:`riskloom.plans.distributions`."""

from riskloom.plans.common_sql import TRAINING, TRAINING_HISTORY, pearson
from riskloom.plans.correlations_sql import APPLICATION_RANKING

_CLASS_AGGREGATES = """
    count(value) FILTER (target = 0) AS n_repaid,
    median(value) FILTER (target = 0) AS median_repaid,
    count(value) FILTER (target = 1) AS n_not_repaid,
    median(value) FILTER (target = 1) AS median_not_repaid
"""


def _density_ctes(
    values_sql: str, non_constant_condition: str = "count(DISTINCT value) > 1"
) -> str:
    return f"""
        observed AS (FROM ({values_sql}) WHERE value IS NOT NULL),
        curves AS (
            SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS h,
                   min(value) - 3 * h AS low, max(value) + 3 * h AS high
            FROM observed GROUP BY feature, target HAVING {non_constant_condition}
        ),
        grid AS (
            SELECT *, low + grid_index * ((high - low) / 199) AS x
            FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM curves)
        ),
        densities AS (
            SELECT feature, target, grid_index, x,
                   avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
            FROM grid JOIN observed USING (feature, target)
            GROUP BY feature, target, grid_index, x, h
        )
    """


CLASS_DENSITY = f"""
    WITH {TRAINING}, {_density_ctes("FROM training_values WHERE feature = 'ext_source_3'")}
    SELECT target, grid_index, x, density FROM densities
"""

# Exact reference densities for approx_class_densities.
ALL_CLASS_DENSITIES = (
    f"WITH {TRAINING}, {_density_ctes('FROM training_values')} FROM densities"
)

CLASS_SUMMARY = f"""
    WITH {TRAINING}
    SELECT feature, {pearson("value", "target")} AS corr, {_CLASS_AGGREGATES}
    FROM training_values GROUP BY feature
"""

HISTORY_CLASS_SUMMARY = f"""
    WITH {TRAINING_HISTORY} SELECT feature, {_CLASS_AGGREGATES} FROM training_history GROUP BY feature
"""

HISTORY_FEATURE_DENSITIES = f"""
    WITH {TRAINING_HISTORY},
    {_density_ctes("FROM training_history", "max(value) - min(value) >= 1e-9")}
    SELECT feature, target, grid_index, x,
           CASE WHEN density < 1e-100 THEN 0 ELSE density END AS density
    FROM densities
"""

STRONGEST_FEATURE_DENSITIES = f"""
    WITH {APPLICATION_RANKING},
    {_density_ctes("FROM candidates JOIN ranks USING (feature) WHERE strength_rank <= 10")}
    SELECT feature, strength_rank, target, grid_index, x,
           CASE WHEN density < 1e-100 THEN 0 ELSE density END AS density
    FROM densities JOIN ranks USING (feature)
"""
