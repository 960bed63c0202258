"""Exact and approximate medians of many features at once.

Spark's exact ``median`` holds all distinct values of a column in the memory of one task, and a
full sort would shuffle every value. For large tables, a sample is therefore used to estimate tight
bounds on each feature's median (Floyd and Rivest, 1975). One full pass then counts the values below
and above the bounds, and only those within them are shuffled and ranked. The counts verify whether
the median is within the bounds, so sampling affects the cost but never the result.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import constant_array
from riskloom.operators.ordered import (
    ROWS_PER_TASK,
    bounded_running_totals,
    running_totals,
)
from riskloom.operators.vectors import Features
from riskloom.schema import DEFAULT_SEED, LABEL
from riskloom.sources.scratch import materialize

_MAX_SAMPLE_FRACTION = 1 / 32

# Half-width of the bounds in standard errors. About one median in two million falls outside them.
_MARGIN = 5


def exact_medians(
    features: Features, row_count: int, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute ``n_values``, ``median_value``, ``min_value`` and ``max_value`` per ``position``.

    For an even number of values, the median is the mean of the two middle values.
    A large table is read twice, so materialize it first if it is expensive to compute.
    """

    def assign_slots(subset: Features) -> DataFrame:
        return subset.observations().selectExpr("position AS slot", "value")

    return _compute_group_medians(
        features, assign_slots, row_count, task_rows
    ).withColumnRenamed("slot", "position")


def class_medians(features: Features, task_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Compute the count and exact median per ``position`` for the repaid and unpaid classes."""

    def assign_slots(subset: Features) -> DataFrame:
        labelled = subset.where(f"{LABEL} IN (0, 1)").observations(LABEL)
        return labelled.selectExpr(
            f"2 * position + int(coalesce({LABEL}, 0)) AS slot", "value"
        )

    medians = _compute_group_medians(
        features, assign_slots, features.rows.count(), task_rows
    )
    class_aggregates = [
        F.expr(
            f"max(if(slot % 2 = {label}, {column}, {default})) AS {prefix}_{outcome}"
        )
        for label, outcome in enumerate(("repaid", "not_repaid"))
        for prefix, column, default in (
            ("n", "n_values", "0"),
            ("median", "median_value", "NULL"),
        )
    ]
    return medians.groupBy(F.expr("int(slot div 2) AS position")).agg(*class_aggregates)


def estimated_medians(features: Features, rank_error: float = 0.00025) -> DataFrame:
    """Compute ``n_values`` and ``median_estimate`` per ``position`` in a single pass.

    The estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    estimate = F.percentile_approx("value", 0.5, math.ceil(1 / rank_error))
    return (
        features.observations()
        .groupBy("position")
        .agg(F.count("value").alias("n_values"), estimate.alias("median_estimate"))
    )


def _compute_group_medians(
    features: Features,
    assign_slots: Callable[[Features], DataFrame],
    row_count: int,
    task_rows: int,
) -> DataFrame:
    """Compute the count, median, min and max per ``slot``, the group id set by ``assign_slots``."""
    values = assign_slots(features)
    if row_count <= task_rows:
        return _summarise(_compute_cumulative_counts(values, bounded_running_totals))

    fraction = min(task_rows / row_count, _MAX_SAMPLE_FRACTION)
    sample = Features(features.rows.sample(fraction, DEFAULT_SEED), features.names)
    lower, upper = _median_bounds_sql(assign_slots(sample))
    point_sql = f"""CASE
        WHEN value < {lower} THEN double('-inf') WHEN value > {upper} THEN double('inf') ELSE value
    END"""
    medians = materialize(
        _summarise(_compute_cumulative_counts(values, running_totals, point_sql))
    )

    in_bounds = "n_values = 0 OR abs(median_value) < double('inf')"
    missed_slots = [row.slot for row in medians.where(f"NOT ({in_bounds})").collect()]
    if not missed_slots:
        return medians
    recomputed = _summarise(
        _compute_cumulative_counts(
            values.where(F.col("slot").isin(missed_slots)), running_totals
        )
    )
    return medians.where(in_bounds).unionByName(recomputed)


def _median_bounds_sql(sample: DataFrame) -> tuple[str, str]:
    """Build SQL for each slot's median bounds. A bound is null if the sample is too small."""
    rank_margin = f"{_MARGIN} * sqrt(n_total) / 2"
    ranked = _compute_cumulative_counts(sample, bounded_running_totals)
    slot_bounds = ranked.groupBy("slot").agg(
        F.expr(_value_at_rank_sql(f"floor(n_total / 2 - {rank_margin})")),
        F.expr(_value_at_rank_sql(f"ceil(n_total / 2 + {rank_margin}) + 1")),
    )
    bounds_by_slot = {slot: bounds for slot, *bounds in slot_bounds.collect()}
    ordered_bounds = [
        bounds_by_slot.get(slot, (None, None))
        for slot in range(max(bounds_by_slot, default=0) + 1)
    ]
    lower, upper = (
        f"get({constant_array(side, 'double')}, slot)" for side in zip(*ordered_bounds)
    )
    return lower, upper


def _compute_cumulative_counts(
    values: DataFrame, accumulate: Callable, point_sql: str = "value"
) -> DataFrame:
    """Compute the count and cumulative count of each distinct ``point_sql`` value per slot."""
    counts = values.groupBy("slot", F.expr(f"{point_sql} AS point")).agg(
        F.expr("count(value) AS n"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return accumulate(counts, ["slot"], "point", ["n"])


def _value_at_rank_sql(rank: str) -> str:
    return f"max(if({rank} BETWEEN n_so_far - n + 1 AND n_so_far, point, NULL))"


def _summarise(ranked: DataFrame) -> DataFrame:
    lower = _value_at_rank_sql("(n_total + 1) div 2")
    upper = _value_at_rank_sql("n_total div 2 + 1")
    return ranked.groupBy("slot").agg(
        F.expr("sum(n) AS n_values"),
        F.expr(
            f"if({lower} = {upper}, {lower}, {lower} / 2 + {upper} / 2) AS median_value"
        ),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
    )
