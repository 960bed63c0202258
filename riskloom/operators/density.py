"""Gaussian kernel density estimation (KDE), with one curve per feature and class."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import get_shuffle_partitions
from riskloom.operators.vectors import Features
from riskloom.schema import LABEL
from riskloom.sources.tables import small_table

GRID_POINTS = 200

# The grid extends this many bandwidths beyond the minimum and maximum values.
_GRID_MARGIN = 3

# A kernel underflows to exactly zero this many bandwidths from its centre.
_KERNEL_CUTOFF = 39

# Replacing the values in a bin of 1/32 bandwidth with their mean gives a relative kernel error
# below z * z / 8192 at distance z, which is under 1% over the range visible in a chart.
_CELLS_PER_BANDWIDTH = 32

_MIN_DENSITY = 1e-100
_CURVE_KEYS = ["position", LABEL]


def class_densities(
    features: Features, exact: bool = True, min_span: float = 0.0
) -> DataFrame:
    """Return ``feature``, label, ``grid_index``, ``x`` and ``density`` on an evenly spaced grid.

    Each class has its own grid and bandwidth (Scott's rule). Classes with fewer than two distinct
    values, or a range below ``min_span``, are skipped. Equal values share one weighted kernel.
    If ``exact`` is false, nearby values are also binned together, which bounds the number of
    kernel evaluations regardless of the row count.
    """
    labelled = features.where(f"{LABEL} IN (0, 1)")
    values = labelled.values(f"int({LABEL}) AS {LABEL}").where("value IS NOT NULL")
    # There are at most two curves per feature, so the table is safe to broadcast.
    curve_params = F.broadcast(_compute_curve_parameters(values, min_span))
    if exact:
        kernels = values.groupBy(*_CURVE_KEYS, "value").agg(
            F.expr("count(*) AS weight")
        )
        # Spark would size these partitions by bytes, but each row later explodes into hundreds.
        kernels = kernels.repartition(
            get_shuffle_partitions(values.sparkSession), "value"
        )
    else:
        bin_index = F.expr(
            f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"
        )
        bins = values.join(curve_params, _CURVE_KEYS).groupBy(*_CURVE_KEYS, bin_index)
        kernels = bins.agg(F.expr("avg(value) AS value"), F.expr("count(*) AS weight"))
    contributions = _sum_kernel_contributions(kernels.join(curve_params, _CURVE_KEYS))
    density = f"mass / (n * bandwidth * {math.sqrt(2 * math.pi)}D) AS density"
    grid = curve_params.selectExpr(
        *_CURVE_KEYS,
        f"explode(sequence(0, {GRID_POINTS - 1})) AS grid_index",
        "0D AS mass",
    )
    points = (
        contributions.unionByName(grid)
        .groupBy(*_CURVE_KEYS, "grid_index")
        .agg(F.expr("sum(mass) AS mass"))
    )
    return features.named(
        points.join(curve_params, _CURVE_KEYS).selectExpr(
            *_CURVE_KEYS, "grid_index", "start + grid_index * step AS x", density
        )
    )


def zero_negligible_densities(curves: DataFrame) -> DataFrame:
    """Set densities below ``_MIN_DENSITY`` to 0, as they only reflect distant kernel tails."""
    return curves.withColumn(
        "density", F.expr(f"if(density < {_MIN_DENSITY}D, 0D, density)")
    )


def _compute_curve_parameters(values: DataFrame, min_span: float) -> DataFrame:
    """Compute the row count, bandwidth, grid start and grid step of each curve."""
    stats = values.groupBy(*_CURVE_KEYS).agg(
        F.expr("count(*) AS n"),
        F.expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    start = f"(low - {_GRID_MARGIN} * bandwidth)"
    stop = f"(high + {_GRID_MARGIN} * bandwidth)"
    stats = stats.where(f"high - low >= {min_span}D")
    curve_params = stats.where(
        "low < high AND bandwidth > 0 AND NOT isnan(bandwidth)"
    ).selectExpr(
        *_CURVE_KEYS, "n", "bandwidth", start, f"({stop} - {start}) / {GRID_POINTS - 1}"
    )
    schema = f"position int, {LABEL} int, n bigint, bandwidth double, start double, step double"
    return small_table(values.sparkSession, curve_params.collect(), schema)


def _sum_kernel_contributions(kernels: DataFrame) -> DataFrame:
    """Compute each kernel's contribution to the grid points within its cutoff radius."""
    radius = f"{_KERNEL_CUTOFF} * bandwidth"
    first_index = f"int(greatest(floor((value - {radius} - start) / step), 0))"
    last_index = (
        f"int(least(ceil((value + {radius} - start) / step), {GRID_POINTS - 1}))"
    )
    exploded = kernels.selectExpr(
        "*", f"explode(sequence({first_index}, {last_index})) AS grid_index"
    )
    distance = "((start + grid_index * step - value) / bandwidth)"
    mass = f"weight * exp(-{distance} * {distance} / 2) AS mass"
    return exploded.selectExpr(*_CURVE_KEYS, "grid_index", mass)
