"""Patched frame-of-reference (PFOR) coding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128, and the final block is padded with its last value. Each block
has the following layout, in little-endian 32-bit words:

1. the block minimum, which is subtracted from every value;
2. one byte each for the bit width, exception count and bytes per exception, then a zero byte;
3. ``4 * width`` words holding the low ``width`` bits of each value, first value in the lowest bits;
4. for each exception (a value that exceeds the width), a one-byte position followed by its high
   bits. This section is zero-padded to a word boundary.

The bit width is the smallest that fits a given percentile of the block's values.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np

from riskloom.llm.buffers import (
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

BLOCK_SIZE = 128

_WORD_BITS = 32
_HEADER_WORDS = 2
_GROUPS_PER_BLOCK = BLOCK_SIZE // _WORD_BITS


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the words and block offsets, including the final end offset."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype("<u4", copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    blocks -= bases[:, None]
    widths = _bit_length(
        sorted_blocks[:, ceil(BLOCK_SIZE * percentile / 100) - 1] - bases
    )
    rows, positions = np.nonzero(blocks > ((1 << widths) - 1).astype("<u4")[:, None])
    exception_counts = np.bincount(rows, minlength=len(blocks))
    exception_sizes = 1 + -(-(_bit_length(sorted_blocks[:, -1] - bases) - widths) // 8)
    offsets = lengths_to_offsets(
        _HEADER_WORDS
        + _GROUPS_PER_BLOCK * widths
        + -(-exception_counts * exception_sizes // 4)
    )

    words = np.zeros(offsets[-1], "<u4")
    starts = offsets[:-1]
    words[starts], words[starts + 1] = (
        bases,
        widths | exception_counts << 8 | exception_sizes << 16,
    )
    for width, block_indices, word_indices in _iter_blocks_by_width(starts, widths):
        words[word_indices] = _pack(blocks[block_indices], width)
    exceptions = positions | blocks[rows, positions] >> widths[rows] << 8
    for byte, indices, addresses in _iter_exception_bytes(
        starts, widths, exception_counts, exception_sizes
    ):
        words.view(np.uint8)[addresses] = exceptions[indices] >> 8 * byte
    return words, offsets


def decode(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given start offsets without reading any other words."""
    starts = starts.astype(np.int64)
    widths, exception_counts, exception_sizes, _ = (
        words[starts + 1].view(np.uint8).reshape(-1, 4).T.astype(np.int64)
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, block_indices, word_indices in _iter_blocks_by_width(starts, widths):
        blocks[block_indices] = _unpack(words[word_indices], width)
    rows = parent_indices(exception_counts)
    exceptions = np.zeros(len(rows), np.int64)
    for byte, indices, addresses in _iter_exception_bytes(
        starts, widths, exception_counts, exception_sizes
    ):
        exceptions[indices] |= (
            words.view(np.uint8)[addresses].astype(np.int64) << 8 * byte
        )
    blocks[rows, exceptions & 0xFF] |= (exceptions >> 8 << widths[rows]).astype("<u4")
    blocks += words[starts, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _iter_blocks_by_width(
    starts: np.ndarray, widths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-zero bit width with the indices of its blocks and of their packed words."""
    for width in distinct(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        yield width, block_indices, starts[block_indices, None] + (
            _HEADER_WORDS + np.arange(_GROUPS_PER_BLOCK * width)
        )


def _iter_exception_bytes(
    starts: np.ndarray,
    widths: np.ndarray,
    exception_counts: np.ndarray,
    exception_sizes: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each byte position, the indices of the exceptions that have it, and its addresses."""
    section_starts = np.repeat(
        4 * (starts + _HEADER_WORDS + _GROUPS_PER_BLOCK * widths), exception_counts
    )
    exception_sizes = np.repeat(exception_sizes, exception_counts)
    addresses = section_starts + concat_ranges(0, exception_counts) * exception_sizes
    for byte in range(exception_sizes.max(initial=0)):
        indices = np.flatnonzero(exception_sizes > byte)
        yield byte, indices, addresses[indices] + byte


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into exactly ``width`` words."""
    values = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T) & np.uint32(
        (1 << width) - 1
    )
    words = np.zeros((width, values.shape[1]), "<u4")
    for position, value in enumerate(values):
        word_index, shift = divmod(position * width, _WORD_BITS)
        words[word_index] |= value << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= value >> _WORD_BITS - shift
    return words.T.reshape(len(blocks), -1)


def _unpack(packed_blocks: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed_blocks.reshape(-1, width).T)
    values = np.empty((_WORD_BITS, words.shape[1]), "<u4")
    for position, value in enumerate(values):
        word_index, shift = divmod(position * width, _WORD_BITS)
        np.right_shift(words[word_index], shift, out=value)
        if shift + width > _WORD_BITS:
            value |= words[word_index + 1] << _WORD_BITS - shift
    values &= np.uint32((1 << width) - 1)
    return values.T.reshape(len(packed_blocks), BLOCK_SIZE)
