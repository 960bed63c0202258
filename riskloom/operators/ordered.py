"""Running totals over groups of any size.

A window function sorts each group in a single task. To avoid this, rows are first range-partitioned
into slices, so each window processes only one slice of a group, or one subtotal per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.sources.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
ROWS_PER_TASK = 1_000_000


def assign_range_slices(table: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition id as ``slice``.

    Rows with equal sort keys share a slice, so aggregate ties first. Partition boundaries are
    sampled, so a plan that reads the result twice must materialize it.
    """
    return table.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())


def cumulative_window(by: Sequence[str], order: str) -> WindowSpec:
    """Return a window from the start of each group through the current row."""
    window = Window.partitionBy(*by).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bounded_running_totals(
    table: DataFrame, by: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_totals` in one shuffle, for groups of up to ``ROWS_PER_TASK`` rows."""
    windows = {"so_far": cumulative_window(by, order), "total": Window.partitionBy(*by)}
    return table.withColumns(
        {
            f"{a}_{suffix}": F.sum(a).over(window)
            for suffix, window in windows.items()
            for a in amounts
        }
    )


def running_totals(
    table: DataFrame, by: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Add each group's running total ``{amount}_so_far`` by ``order``, and its ``{amount}_total``.

    The ``by`` columns must be non-null, and ``order`` must be unique within a group.
    """
    sliced = materialize(assign_range_slices(table, [*by, order]))
    slice_keys = [*by, "slice"]
    subtotals = sliced.groupBy(*slice_keys).agg(*(F.sum(a).alias(a) for a in amounts))
    offsets = subtotals.select(
        *slice_keys,
        *(
            (F.sum(a).over(cumulative_window(by, "slice")) - F.col(a)).alias(
                f"{a}_so_far"
            )
            for a in amounts
        ),
        *(F.sum(a).over(Window.partitionBy(*by)).alias(f"{a}_total") for a in amounts),
    )
    slice_window = cumulative_window(slice_keys, order)
    cumulative_sums = {
        f"{a}_so_far": F.col(f"{a}_so_far") + F.sum(a).over(slice_window)
        for a in amounts
    }
    return sliced.join(offsets, slice_keys).withColumns(cumulative_sums).drop("slice")
