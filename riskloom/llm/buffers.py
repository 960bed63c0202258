"""Flat NumPy buffers for variable-length values, with batching to limit task memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer of a binary column and its zero-based value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def objects(values: pa.Array) -> np.ndarray:
    """Convert a string or binary column to Python objects without creating Arrow scalars."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list of lists."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def iter_bounded_ranges(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` index ranges whose values have a total size of at most ``max_size``.

    A value that exceeds the limit gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` in the given binary column.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        # Workers are reused across tasks, and allocators would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        for start, end in iter_bounded_ranges(byte_view(batch[column])[1], max_bytes):
            yield batch[start:end]
