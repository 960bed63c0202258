"""Minimizer-based text segmentation that gives identical substrings the same key at any position.

A *window* is a substring of ``length`` bytes. Its *anchor* (minimizer) is the minimum hash of its
n-grams, so it depends only on the window's content. A *segment* is a run of consecutive windows
that share an anchor (Schleimer, Wilkerson and Aiken, 2003).
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.buffers import run_start_mask

_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of ``(text index, start, window count, anchor)``, covering each window once.

    If a window occurs twice, at least two segments have its anchor, even within a periodic run.
    """
    ngram_size = 1 << (max(length // 3, 1).bit_length() - 1)
    ngrams_per_window = length - ngram_size + 1
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], ngram_size
        )
        anchors = _sliding_minimum(hashes, ngrams_per_window)
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(is_start)]
                    )
                )
            ]
            - chunk_start
        ] = True
        # When an anchor repeats, split once per run and window span instead of at every period.
        repeats = np.flatnonzero(
            (hashes[ngrams_per_window - 1 :] == anchors) & ~is_start
        )
        run_ids = np.searchsorted(np.flatnonzero(is_start), repeats)
        is_start[
            repeats[
                run_start_mask(run_ids) | run_start_mask(repeats // ngrams_per_window)
            ]
        ] = True

        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(is_start))
        text_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + length <= offsets[text_indices + 1]
        columns = (
            text_indices,
            chunk_start + starts - offsets[text_indices],
            window_counts,
            anchors[starts].view(np.int64),
        )
        yield tuple(column[in_bounds] for column in columns)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of each byte n-gram. ``ngram_size`` must be a power of two."""
    hashes = data * np.uint64(_HASH_MULTIPLIER)
    for level in range(ngram_size.bit_length() - 1):
        width = 1 << level
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[width:]
        )
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values
