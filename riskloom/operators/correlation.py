"""Pearson correlations with the label and between features, and their rankings.

Missing values are excluded pairwise. A correlation is null, never NaN or an error, when there
are fewer than two pairs or either variable is constant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import constant_array
from riskloom.operators.folds import explode_training_folds_sql
from riskloom.operators.moments import (
    DECIMALS,
    PEARSON,
    merge_moments,
    moment_aggregates,
    pairwise_moments,
)
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import unpivot_categories
from riskloom.schema import LABEL

NUM_EXTREMES = 15
NUM_TOP_FEATURES = 10


def label_moments(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the moments of ``value`` and the label per ``position``. Supports streaming."""
    return observations.groupBy(*by, "position").agg(*moment_aggregates("value", LABEL))


def label_correlations(features: Features) -> DataFrame:
    """Compute ``n_pairs`` and ``corr`` with the label for each ``feature``, in one pass."""
    labelled = features.where(f"{LABEL} IS NOT NULL")
    moments = label_moments(labelled.observations(LABEL))
    return features.named(
        moments.selectExpr("position", "n_pairs", f"{PEARSON} AS corr")
    )


def out_of_fold_correlations(features: Features, folds: int) -> DataFrame:
    """Compute ``corr`` with the label per ``model_fold`` and ``feature``, excluding that fold.

    The data is scanned once: moments are computed per fold, then merged across training folds.
    """
    non_null_df = features.values("fold", LABEL).where("value IS NOT NULL")
    fold_moments = label_moments(non_null_df, ["fold"]).selectExpr(
        explode_training_folds_sql(folds), "*"
    )
    moments = merge_moments(fold_moments, ["model_fold", "position"])
    return features.named(
        moments.selectExpr("position", "model_fold", f"{PEARSON} AS corr")
    )


def with_ranks(correlations: DataFrame) -> DataFrame:
    """Add ``signed_rank`` (ascending) and ``strength_rank`` (by absolute value, descending).

    Ties are broken by name, and null correlations get a null rank. The input has one row per
    feature, so the unpartitioned window stays small regardless of data volume.
    """
    signed_rank, strength_rank = (
        f"if(corr IS NULL, NULL, row_number() OVER (ORDER BY {order_by} NULLS LAST, feature))"
        for order_by in ("corr", "abs(corr) DESC")
    )
    return correlations.selectExpr(
        "*", f"{signed_rank} AS signed_rank", f"{strength_rank} AS strength_rank"
    )


def lowest(correlations: DataFrame, count: int = NUM_EXTREMES) -> DataFrame:
    """Return the ``count`` lowest correlations, numbered in ascending order by ``ordinal``."""
    non_null_df = correlations.where("corr IS NOT NULL")
    return _rank_ascending(non_null_df.orderBy("corr", "feature").limit(count))


def highest(correlations: DataFrame, count: int = NUM_EXTREMES) -> DataFrame:
    """Return the ``count`` highest correlations, numbered in ascending order by ``ordinal``."""
    non_null_df = correlations.where("corr IS NOT NULL")
    return _rank_ascending(
        non_null_df.orderBy(F.desc("corr"), F.desc("feature")).limit(count)
    )


def extremes(correlations: DataFrame, count: int = NUM_EXTREMES) -> DataFrame:
    """Return the lowest and highest correlations, tagged by ``section``.

    With few features, the two sections may overlap.
    """
    lowest_df = lowest(correlations, count).selectExpr("'lowest' AS section", "*")
    return lowest_df.unionByName(
        highest(correlations, count).selectExpr("'highest' AS section", "*")
    )


def top_correlations(
    correlations: DataFrame, count: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the top ``count`` features by absolute correlation, strongest first."""
    non_null_df = correlations.where("corr IS NOT NULL")
    return non_null_df.orderBy(F.abs("corr").desc(), "feature").limit(count)


def top_feature_names(
    correlations: DataFrame, count: int = NUM_TOP_FEATURES
) -> list[str]:
    """Collect the feature names from :func:`top_correlations`."""
    return [row.feature for row in top_correlations(correlations, count).collect()]


def correlation_matrix(features: Features) -> DataFrame:
    """Compute ``n_pairs`` and ``corr`` for every ordered pair ``feature_a``, ``feature_b``."""
    triangle = pairwise_moments(features).selectExpr(
        "a", "b", "n_pairs", f"{PEARSON} AS corr"
    )
    symmetric = triangle.selectExpr(
        "explode(array_distinct(array(a, b))) AS first", "*"
    )
    return symmetric.selectExpr(
        f"{features.name_at('first')} AS feature_a",
        f"{features.name_at('a + b - first')} AS feature_b",
        "n_pairs",
        "corr",
    )


def build_heatmap_table(features: Features, names: Sequence[str]) -> DataFrame:
    """Build the correlation matrix of ``names`` followed by the label, with their axis ordinals."""
    selected = features.select(names)
    df = selected.rows.selectExpr(
        f"array_append(features, double({LABEL})) AS features"
    )
    axis_labels = constant_array([*names, LABEL], "string")
    return correlation_matrix(Features(df, [*selected.names, LABEL])).selectExpr(
        "feature_a",
        "feature_b",
        f"int(array_position({axis_labels}, feature_a)) AS ordinal_a",
        f"int(array_position({axis_labels}, feature_b)) AS ordinal_b",
        "corr",
    )


def indicator_correlations(applications: DataFrame) -> DataFrame:
    """Compute each category's ``n_rows``, ``default_rate`` and indicator ``corr`` with the label.

    Both variables are binary, so the coefficient follows from four counts without one-hot encoding.
    """
    labelled = applications.where(f"{LABEL} IS NOT NULL")
    total_rows, total_defaults = labelled.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    counts = (
        unpivot_categories(labelled, [LABEL])
        .where("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(
            F.expr("count(*) AS n_rows"), F.expr(f"count_if({LABEL} = 1) AS n_defaults")
        )
    )
    numerator = f"{total_rows}D * n_defaults - {total_defaults}D * n_rows"
    denominator = f"sqrt(n_rows * ({total_rows}D - n_rows) * {total_defaults}D * {total_rows - total_defaults}D)"
    return counts.selectExpr(
        "column_name",
        "category",
        "n_rows",
        "n_defaults / n_rows AS default_rate",
        f"round(try_divide({numerator}, {denominator}), {DECIMALS}) AS corr",
    )


def _rank_ascending(correlations: DataFrame) -> DataFrame:
    ordinal_expr = "row_number() OVER (ORDER BY corr, feature) AS ordinal"
    return correlations.selectExpr(ordinal_expr, "feature", "corr")
