"""Central moments of value pairs, used to compute the Pearson correlation coefficient.

Each row of moments summarises the (x, y) pairs of a set of rows. Moments are centred to avoid
losing precision on values with large offsets, such as ids. Minima and maxima are tracked so that
constant columns are detected exactly, rather than from a near-zero sum of squares.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.batches import to_matrix
from riskloom.operators.vectors import Features

DECIMALS = 9

_COEFFICIENT = "nanvl(try_divide(sxy, sqrt(sxx) * sqrt(syy)), NULL)"

# Round off floating-point noise from summation order so equal features tie and rankings are stable.
PEARSON = (
    f"if(min_x < max_x AND min_y < max_y, round({_COEFFICIENT}, {DECIMALS}), NULL)"
)

_MOMENT_COLUMNS = (
    "mean_x",
    "mean_y",
    "sxx",
    "syy",
    "sxy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)
_PAIR_SCHEMA = "a int, b int, n_pairs bigint, " + ", ".join(
    f"{m} double" for m in _MOMENT_COLUMNS
)

_Moments = dict[str, np.ndarray]


def moment_aggregates(x: str, y: str) -> list[Column]:
    """Build the moment aggregates for two columns, which must be null in the same rows."""
    return [
        F.expr(f"regr_count({y}, {x}) AS n_pairs"),
        F.expr(f"avg({x}) AS mean_x"),
        F.expr(f"avg({y}) AS mean_y"),
        F.expr(f"regr_sxx({y}, {x}) AS sxx"),
        F.expr(f"regr_syy({y}, {x}) AS syy"),
        F.expr(f"regr_sxy({y}, {x}) AS sxy"),
        *(F.expr(f"{agg}({x}) AS {agg}_x") for agg in ("min", "max")),
        *(F.expr(f"{agg}({y}) AS {agg}_y") for agg in ("min", "max")),
    ]


def merge_moments(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the partial moments of disjoint sets of rows into one row per group."""
    window = f"OVER (PARTITION BY {', '.join(by)})"
    mean_deltas = (
        f"mean_{v} - try_divide(sum(n_pairs * mean_{v}) {window}, sum(n_pairs) {window}) AS d{v}"
        for v in "xy"
    )
    return (
        partials.selectExpr("*", *mean_deltas)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("sum(sxx + n_pairs * dx * dx) AS sxx"),
            F.expr("sum(syy + n_pairs * dy * dy) AS syy"),
            F.expr("sum(sxy + n_pairs * dx * dy) AS sxy"),
            *(
                F.expr(f"{agg}({agg}_{v}) AS {agg}_{v}")
                for v in "xy"
                for agg in ("min", "max")
            ),
        )
    )


def pairwise_moments(features: Features) -> DataFrame:
    """Compute moments for all feature positions ``a <= b`` over pairwise-complete rows.

    Matrix products reduce each partition to one row per feature pair, so the shuffle size does
    not depend on the partition's row count.
    """
    num_features = len(features.names)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (index.astype(np.int32) for index in np.triu_indices(num_features))
        partials = (
            _matrix_moments(to_matrix(batch.column(0)), a, b) for batch in batches
        )
        total = reduce(
            _combine_moments,
            partials,
            _matrix_moments(np.empty((0, num_features)), a, b),
        )
        yield pa.record_batch(
            {"a": a, "b": b, **{m: total[m] for m in ("n_pairs", *_MOMENT_COLUMNS)}}
        )

    # Add an all-null row so that every pair is emitted even if the input has no partitions.
    null_row = features.rows.sparkSession.range(0, 1, numPartitions=1)
    null_row = null_row.selectExpr(
        f"array_repeat(double(NULL), {num_features}) AS features"
    )
    vectors = features.rows.select("features").unionByName(null_row)
    return merge_moments(vectors.mapInArrow(reduce_partition, _PAIR_SCHEMA), ["a", "b"])


def _matrix_moments(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> _Moments:
    """Compute moments for the column pairs (a, b), batching columns with the same NaN mask."""
    columns_by_mask: dict[bytes, list[int]] = {}
    for column, nan_mask in enumerate(np.packbits(np.isnan(matrix), axis=0).T):
        columns_by_mask.setdefault(nan_mask.tobytes(), []).append(column)
    groups = [
        (np.array(c), matrix.T[c], ~np.isnan(matrix[:, c[0]]))
        for c in columns_by_mask.values()
    ]

    # Entry [i, j] describes column i over the rows where column j is also present.
    count, mean, sum_squares, cross_products, minima, maxima = np.zeros(
        (6, matrix.shape[1], matrix.shape[1])
    )

    def record_stats_and_centre(values: np.ndarray, indices: tuple) -> np.ndarray:
        count[indices] = values.shape[1]
        minima[indices] = values.min(axis=1, initial=np.inf, keepdims=True)
        maxima[indices] = values.max(axis=1, initial=-np.inf, keepdims=True)
        mean[indices] = centre = values.sum(axis=1, keepdims=True) / max(
            values.shape[1], 1
        )
        values -= centre
        sum_squares[indices] = np.einsum("ij,ij->i", values, values)[:, None]
        return values

    for (i, x, has_x), (j, y, has_y) in combinations_with_replacement(groups, 2):
        valid_rows, indices, transposed = (
            np.flatnonzero(has_x & has_y),
            (i[:, None], j),
            (j[:, None], i),
        )
        block = (
            record_stats_and_centre(x.take(valid_rows, axis=1), indices)
            @ record_stats_and_centre(y.take(valid_rows, axis=1), transposed).T
        )
        cross_products[indices], cross_products[transposed] = block, block.T

    result = {"n_pairs": count[a, b].astype(np.int64), "sxy": cross_products[a, b]}
    for v, indices in (("x", (a, b)), ("y", (b, a))):
        result[f"mean_{v}"], result[f"s{v}{v}"] = mean[indices], sum_squares[indices]
        result[f"min_{v}"], result[f"max_{v}"] = minima[indices], maxima[indices]
    return result


def _combine_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    result = {"n_pairs": first["n_pairs"] + second["n_pairs"]}
    second_weight = second["n_pairs"] / np.maximum(result["n_pairs"], 1)
    delta = {v: second[f"mean_{v}"] - first[f"mean_{v}"] for v in "xy"}
    for v in "xy":
        result[f"mean_{v}"] = first[f"mean_{v}"] + delta[v] * second_weight
        result[f"min_{v}"] = np.minimum(first[f"min_{v}"], second[f"min_{v}"])
        result[f"max_{v}"] = np.maximum(first[f"max_{v}"], second[f"max_{v}"])
    for u, v in ("xx", "yy", "xy"):
        correction = delta[u] * delta[v] * (first["n_pairs"] * second_weight)
        result[f"s{u}{v}"] = first[f"s{u}{v}"] + second[f"s{u}{v}"] + correction
    return result
