"""BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

All posting lists are split into blocks at the same item indices. An *entry* is the part of one
term's posting list within one block. Because the threshold is fixed, blocks are independent, and
the cursors of many queries and blocks advance in a single vectorized operation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskloom.llm.buffers import (
    iter_bounded_ranges,
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

_K1 = 1.2
_B = 0.75
_BLOCK_SIZE = 4
_MAX_CURSORS = 1 << 16

# Prevents floating-point error from dropping an item that scores exactly the threshold.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Bm25Index:
    """Inverted index whose postings hold BM25 term weights, normalized to sum to 1 per item.

    A query that contains every term of an item therefore scores 1, regardless of item length.
    """

    vocabulary: pd.Index
    term_entries: np.ndarray
    blocks: np.ndarray
    block_maxima: np.ndarray
    weights: np.ndarray
    next_posting: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray, offsets: np.ndarray) -> Bm25Index:
        """Index one or more items, where item ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``."""
        lengths = np.diff(offsets)
        vocabulary, terms = np.unique(tokens, return_inverse=True)
        postings, term_freqs = np.unique(
            terms * len(lengths) + parent_indices(lengths), return_counts=True
        )
        terms, items = np.divmod(postings, len(lengths))
        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = _K1 * (1 - _B + _B * lengths[items] / lengths.mean())
        scores = idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)

        is_entry_start = run_start_mask(terms) | run_start_mask(items // _BLOCK_SIZE)
        weights = np.zeros((is_entry_start.sum(), _BLOCK_SIZE))
        weights[np.cumsum(is_entry_start) - 1, items % _BLOCK_SIZE] = (
            scores / np.bincount(items, scores)[items]
        )
        positions = np.where(weights > 0, np.arange(_BLOCK_SIZE), _BLOCK_SIZE).astype(
            np.int8
        )
        return cls(
            vocabulary=pd.Index(vocabulary),
            term_entries=lengths_to_offsets(np.bincount(terms[is_entry_start])),
            blocks=items[is_entry_start] // _BLOCK_SIZE,
            block_maxima=weights.max(axis=1),
            weights=weights,
            next_posting=np.minimum.accumulate(positions[:, ::-1], axis=1)[
                :, ::-1
            ].copy(),
        )

    def search(
        self,
        tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, item, score)`` that meets ``threshold``, which must be positive.

        Query ``i`` is the set of terms in ``tokens[starts[i]:starts[i] + lengths[i]]``.
        """
        terms = self.vocabulary.get_indexer(tokens)[concat_ranges(starts, lengths)]
        pairs = distinct((parent_indices(lengths) << 32 | terms).compress(terms >= 0))
        queries, terms = pairs >> 32, pairs & 0xFFFFFFFF
        entry_starts = self.term_entries[terms]
        entry_counts = self.term_entries[terms + 1] - entry_starts
        n_blocks = self.blocks.max() + 1
        query_offsets = np.searchsorted(queries, np.arange(len(starts) + 1))
        cumulative_cost = lengths_to_offsets(entry_counts)[
            query_offsets
        ] + n_blocks * np.arange(len(query_offsets))
        for start, end in iter_bounded_ranges(cumulative_cost, _MAX_CURSORS):
            batch = slice(query_offsets[start], query_offsets[end])
            entries = concat_ranges(entry_starts[batch], entry_counts[batch])
            lanes = np.repeat((queries[batch] - start) * n_blocks, entry_counts[batch])
            lanes += self.blocks[entries]
            for lane, position, score in self._wand(
                lanes, entries, threshold - _SCORE_TOLERANCE
            ):
                yield start + lane // n_blocks, lane % n_blocks * _BLOCK_SIZE + position, score

    def _wand(
        self, lanes: np.ndarray, entries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(lane, position in block, score)`` hits. A lane is one (query, block) pair."""
        upper_bounds = self.block_maxima[entries]
        is_active = np.bincount(lanes, upper_bounds) >= threshold
        lane_ids = np.arange(len(is_active))
        targets = np.zeros(len(is_active), np.intp)
        while is_active.any():
            active_indices = np.flatnonzero(is_active[lanes])
            lanes = (np.cumsum(is_active) - 1)[lanes[active_indices]]
            entries = entries[active_indices]
            upper_bounds = upper_bounds[active_indices]
            lane_ids = lane_ids[is_active]
            targets = targets[is_active]
            # The pivot is the first item whose cumulative score upper bound meets the threshold.
            cursors = self.next_posting.take(entries * _BLOCK_SIZE + targets[lanes])
            bound_sums = np.bincount(
                lanes * (_BLOCK_SIZE + 1) + cursors,
                upper_bounds,
                len(lane_ids) * (_BLOCK_SIZE + 1),
            )
            is_candidate = (
                bound_sums.reshape(len(lane_ids), -1)[:, :_BLOCK_SIZE].cumsum(axis=1)
                >= threshold
            )
            pivots = is_candidate.argmax(axis=1)
            scores = np.bincount(
                lanes, self.weights.take(entries * _BLOCK_SIZE + pivots[lanes])
            )
            is_hit = is_candidate[:, -1] & (scores >= threshold)
            yield from zip(
                lane_ids[is_hit].tolist(),
                pivots[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
            targets = pivots + 1
            is_active = is_candidate[:, -1] & (targets < _BLOCK_SIZE)
