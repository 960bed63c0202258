"""Matrix arithmetic on Arrow batches inside tasks, for the work that SQL cannot express."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import riskloom

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(riskloom)

# Maximum count and total size of the partial sums merged by a single task or the driver.
_FAN_IN = 16
_FAN_IN_BYTES = 256 << 20

_CODEC = "lz4_raw"


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert equal-length arrays, or :func:`pack_array` output, to a matrix with NaN for null."""
    if arrays.type in (pa.binary(), pa.large_binary()):
        row_bytes = arrays.total_values_length // max(len(arrays), 1)
        packed = arrays.cast(pa.binary(row_bytes))
        return np.ndarray(
            (len(packed), row_bytes // 8),
            float,
            packed.buffers()[1],
            packed.offset * row_bytes,
        )
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -margins))


def map_matrix(
    function: Callable[[np.ndarray], np.ndarray], column: str = "features"
) -> Column:
    """Apply a matrix-to-matrix function to an array column, one batch at a time."""

    def apply(arrays: pa.Array) -> pa.Array:
        return from_matrix(function(to_matrix(arrays)))

    return F.arrow_udf(apply, "array<double>")(column)


def pack_array(column: str = "features") -> Column:
    """Pack an array column as binary, so later passes copy it in bulk instead of per element."""

    def pack(arrays: pa.Array) -> pa.Array:
        matrix = np.ascontiguousarray(to_matrix(arrays), float)
        row_type = pa.binary(8 * matrix.shape[1])
        buffers = [None, pa.py_buffer(matrix)]
        return pa.Array.from_buffers(row_type, len(matrix), buffers).cast(pa.binary())

    return F.arrow_udf(pack, "binary")(column).alias(column)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def sum_batches(
    rows: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum a per-batch vector of ``length`` doubles, such as a histogram, over all batches.

    Each partition sums its own batches. The partial sums are then merged by tree aggregation, so
    the driver collects only a few vectors regardless of the partition count.
    """
    fan_in = min(_FAN_IN, max(2, _FAN_IN_BYTES // (8 * length)))
    partials = rows.mapInArrow(
        lambda batches: _sum_vectors(map(statistic, batches)), "total binary"
    )
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = partials.repartition(n_partitions).mapInArrow(
            lambda batches: _sum_vectors(_iter_vectors(batches, length)), "total binary"
        )
    total = np.zeros(length)
    for vector in _iter_vectors(partials.toArrow().to_batches(), length):
        total += vector
    return total


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for vector in vectors:
        total = vector if total is None else total + vector
    if total is not None:
        # Histograms are mostly zeros, so they compress well.
        compressed = pa.compress(total, _CODEC, asbytes=True)
        yield pa.record_batch({"total": pa.array([compressed], pa.binary())})


def _iter_vectors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for total in batch.column("total"):
            yield _decompress_vector(total.as_buffer(), length)


def _decompress_vector(compressed: pa.Buffer, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * length, _CODEC))
