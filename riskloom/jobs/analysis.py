"""Reports on how the features of the training applications relate to loan default."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.errors import InputError, MissingColumnError
from riskloom.functions.columns import feature_columns, is_numeric, numeric_columns
from riskloom.operators import correlation
from riskloom.operators.density import class_densities, zero_negligible_densities
from riskloom.operators.history import history_features
from riskloom.operators.joins import left_join_profile
from riskloom.operators.medians import class_medians
from riskloom.operators.projection import drop_missing
from riskloom.operators.vectors import Features
from riskloom.schema import (
    APPLICANT_ID,
    BENCHMARK_SCORE,
    LABEL,
    LOANS,
    STATEMENTS,
    TRAIN,
)
from riskloom.sources.scratch import cached
from riskloom.sources.tables import read_input, write_table

# Smaller differences between derived values are floating-point error from summation order.
_ROUNDING_TOLERANCE = 1e-9

_HISTORY_INPUTS = (TRAIN, LOANS, STATEMENTS)


@dataclass(frozen=True)
class CorrelationReport:
    """Data for a bar chart of the extreme correlations and a heatmap of the top features."""

    extremes: DataFrame
    matrix: DataFrame


@dataclass(frozen=True)
class ClassReport:
    """Density curves and an optional summary of label correlations and per-class medians."""

    summary: DataFrame | None
    curves: DataFrame


def select_numeric_columns(applications: DataFrame) -> Features:
    """Pack all non-label numeric columns, including the id, and keep the label column."""
    return Features.pack(
        applications, numeric_columns(applications, exclude=[LABEL]), [LABEL]
    )


def select_numeric_features(applications: DataFrame) -> Features:
    """Pack all non-label numeric columns, excluding the id, and keep the label column."""
    return Features.pack(applications, feature_columns(applications), [LABEL])


def build_labelled_history_features(
    train: DataFrame,
    loans: DataFrame,
    statements: DataFrame,
    base_columns: Sequence[str] = (),
) -> Features:
    """Pack ``base_columns`` of ``train``, then all history features, and keep the label column."""
    history = history_features(loans, statements)
    return Features.pack(
        left_join_profile(train, history, APPLICANT_ID),
        [*base_columns, *history.columns[1:]],
        [LABEL],
    )


def write_correlation_report(
    spark: SparkSession, train: str, output: str
) -> CorrelationReport:
    """Write ``correlation_extremes`` and ``correlation_matrix`` for the table at ``train``."""
    applications = read_input(spark, train, TRAIN)
    with cached(
        correlation.label_correlations(select_numeric_columns(applications))
    ) as correlations:
        names = correlation.top_feature_names(correlations)
        extremes = write_table(
            correlation.extremes(correlations), f"{output}/correlation_extremes"
        )
    matrix = correlation.build_heatmap_table(
        Features.pack(applications, names, [LABEL]), names
    )
    return CorrelationReport(
        extremes, write_table(matrix, f"{output}/correlation_matrix")
    )


def write_class_density(
    spark: SparkSession, train: str, output: str, feature: str = BENCHMARK_SCORE
) -> DataFrame:
    """Write one feature's density curves for repaid and defaulted loans to ``class_density``."""
    return _write_density_curves(
        _read_with_feature(spark, train, feature), feature, output
    )


def write_class_report(
    spark: SparkSession, train: str, output: str, feature: str = BENCHMARK_SCORE
) -> ClassReport:
    """Write ``class_summary`` for all features and ``class_density`` for ``feature``."""
    applications = _read_with_feature(spark, train, feature)
    writes = [
        lambda: write_table(
            _build_class_summary(select_numeric_features(applications)),
            f"{output}/class_summary",
        ),
        lambda: _write_density_curves(applications, feature, output),
    ]
    return ClassReport(*run_concurrently(spark, writes))


def write_history_densities(
    spark: SparkSession,
    train: str,
    loans: str,
    statements: str,
    output: str,
    feature: str | None = None,
) -> ClassReport:
    """Write per-class density curves for every history feature to ``history_densities``.

    If ``feature`` is given, write only its curves, and write its correlation and medians to
    ``history_summary``. It may be a history feature or a numeric feature of the application table.
    """
    tables = [
        read_input(spark, *source)
        for source in zip((train, loans, statements), _HISTORY_INPUTS)
    ]
    features = build_labelled_history_features(
        *tables, [] if feature is None else feature_columns(tables[0])
    )
    if feature is not None:
        if feature not in features.names:
            raise MissingColumnError(
                f"the enriched table has no numeric feature {feature}"
            )
        features = features.select([feature])
    features = features.materialized()
    summary = None
    if feature is not None:
        summary = write_table(
            _build_class_summary(features), f"{output}/history_summary"
        )
    curves = zero_negligible_densities(
        class_densities(features, min_span=_ROUNDING_TOLERANCE)
    )
    return ClassReport(summary, write_table(curves, f"{output}/history_densities"))


def _build_class_summary(features: Features) -> DataFrame:
    medians = features.named(class_medians(features))
    return (
        correlation.label_correlations(features)
        .drop("n_pairs")
        .join(medians, "feature")
    )


def _read_with_feature(spark: SparkSession, train: str, feature: str) -> DataFrame:
    applications = read_input(spark, train, TRAIN, also_required=[feature])
    if not is_numeric(applications.schema[feature]):
        raise InputError(f"column {feature} of {train} is not numeric")
    return applications


def _write_density_curves(
    applications: DataFrame, feature: str, output: str
) -> DataFrame:
    values = Features.pack(drop_missing(applications, feature), [feature], [LABEL])
    return write_table(class_densities(values), f"{output}/class_density")
