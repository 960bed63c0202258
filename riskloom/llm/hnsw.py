"""A hierarchical navigable small-world (HNSW) index of unit vectors (Malkov and Yashunin, 2020).

Searches are vectorised across queries, and nodes are inserted in batches. Each layer holds a prefix
of the nodes in the layer below. For randomly ordered vectors, this equals the usual random level
assignment with the highest-level nodes inserted first. Node 0 is the entry point.

A cluster of near-duplicates would fill any beam and trap the search. To avoid this, only a few
*representatives* of each cluster appear above the bottom layer, and the main beam search runs on
layer 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import starmap

import numpy as np

from riskloom.llm.buffers import (
    iter_bounded_ranges,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_LAYER_SIZE_RATIO = 16
_NUM_NEIGHBOURS = 16
_MAX_NEIGHBOURS = 2 * _NUM_NEIGHBOURS
_BUILD_BEAM_WIDTH = 32
_BATCH_SIZE = 256
_FRONTIER_SIZE = 1 << 15

# A range search also expands nodes whose cosine similarity is up to this far below the threshold.
_COSINE_MARGIN = 0.03

_CLUSTER_MIN_COSINE = 0.9
_CLUSTER_BEAM_WIDTH = 8
_CLUSTER_PASSES = 16


@dataclass(frozen=True)
class HnswIndex:
    """Vectors and per-layer adjacency lists, bottom layer first. Unused slots are self-loops."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, num_representatives: int) -> HnswIndex:
        """Build an index of one or more vectors ordered by :func:`order_representatives_first`."""
        sizes = _layer_sizes(len(vectors), num_representatives)
        layers = [
            np.tile(np.arange(size, dtype=np.int32)[:, None], _MAX_NEIGHBOURS)
            for size in sizes
        ]
        index = cls(vectors.astype(np.float32), layers)
        start = 1
        for level, size in reversed(list(enumerate(sizes))):
            if level == 0:
                layers[0][:num_representatives] = layers[1]
            while start < size:
                end = min(size, start + _BATCH_SIZE, 4 * start)
                index._insert(np.arange(start, end), lowest=min(level, 1))
                start = end
        return index

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, data: bytes) -> HnswIndex:
        """Restore an index from its vectors and the output of :meth:`to_bytes`."""
        values = np.frombuffer(data, np.int32)
        layer_ends = np.cumsum(_layer_sizes(len(vectors), int(values[0])))
        return cls(
            np.float32(vectors),
            np.split(values[1:].reshape(-1, _MAX_NEIGHBOURS), layer_ends[:-1]),
        )

    def to_bytes(self) -> bytes:
        """Serialise the number of representatives and the adjacency lists of all layers."""
        return (
            np.int32(len(self.layers[1])).tobytes()
            + np.concatenate(self.layers).tobytes()
        )

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a ``(query, node)`` mask of matches found with similarity at least ``min_cosine``.

        The range search starts from the beam search results and follows all in-range edges in both
        directions, so neither the beam width nor the neighbour limit caps the number of matches.
        It falls back to brute force if ``beam_width`` is at least the number of nodes.
        """
        queries = queries.astype(np.float32)
        if beam_width >= len(self.vectors):
            return queries @ self.vectors.T >= min_cosine
        nodes = np.zeros((len(queries), 1), np.intp)
        for level in range(len(self.layers) - 1, 0, -1):
            nodes, scores = self._walk(
                level, queries, nodes[:, 0], beam_width if level == 1 else 1
            )
        cluster_results = self._walk(0, queries, nodes[:, 0], _CLUSTER_BEAM_WIDTH)
        return self._flood(
            queries, *map(np.hstack, zip((nodes, scores), cluster_results)), min_cosine
        )

    def _flood(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        scores: np.ndarray,
        min_cosine: float,
    ) -> np.ndarray:
        size = len(self.vectors)
        sources, slots = np.nonzero(self.layers[0] != np.arange(size)[:, None])
        targets = self.layers[0][sources, slots].astype(np.intp)
        edges = distinct(np.append(sources * size + targets, targets * size + sources))
        offsets = np.searchsorted(edges, size * np.arange(size + 1))
        neighbours = edges % size

        visited, is_match = np.zeros((2, len(queries), size), bool)
        rows, slots = np.nonzero(scores > -np.inf)
        frontier = [(rows, nodes[rows, slots], scores[rows, slots])]
        while frontier:
            rows, nodes, scores = frontier.pop()
            is_match[rows, nodes] = scores >= min_cosine
            rows = rows[scores >= min_cosine - _COSINE_MARGIN]
            nodes = nodes[scores >= min_cosine - _COSINE_MARGIN]
            degrees = offsets[nodes + 1] - offsets[nodes]
            for chunk in starmap(
                slice, iter_bounded_ranges(lengths_to_offsets(degrees), _FRONTIER_SIZE)
            ):
                flat_idx = np.repeat(rows[chunk] * size, degrees[chunk])
                flat_idx += neighbours[
                    concat_ranges(offsets[nodes[chunk]], degrees[chunk])
                ]
                query_idx, node_idx = np.divmod(
                    distinct(flat_idx[~visited.take(flat_idx)]), size
                )
                visited[query_idx, node_idx] = True
                frontier.append(
                    (query_idx, node_idx, self._cosines(queries, query_idx, node_idx))
                )
        return is_match

    def _cosines(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return np.vecdot(queries.take(rows, axis=0), self.vectors.take(nodes, axis=0))

    def _walk(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first; return the top ``beam_width`` nodes and scores per query."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer)), bool)
        nodes = np.zeros((len(queries), beam_width), np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        pending = np.zeros(nodes.shape, bool)
        nodes[:, 0], scores[:, 0] = entry_points, self._cosines(
            queries, active, entry_points
        )
        visited[active, entry_points] = pending[:, 0] = True
        while len(active := active[pending[active].any(axis=1)]):
            best = np.where(pending[active], scores[active], -np.inf).argmax(axis=1)
            pending[active, best] = False
            neighbours = layer[nodes[active, best]]
            flat_idx = active[:, None] * len(layer) + neighbours
            unvisited = ~visited.take(flat_idx)
            unvisited_idx = np.flatnonzero(unvisited)
            visited.put(flat_idx.take(unvisited_idx), True)
            neighbour_scores = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_scores.put(
                unvisited_idx,
                self._cosines(
                    queries,
                    active[unvisited_idx // _MAX_NEIGHBOURS],
                    neighbours.take(unvisited_idx),
                ),
            )
            candidate_scores = np.hstack([scores[active], neighbour_scores])
            top_idx = np.argpartition(candidate_scores, -beam_width, axis=1)[
                :, -beam_width:
            ]
            top_idx += candidate_scores.shape[1] * np.arange(len(active))[:, None]
            scores[active] = candidate_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            pending[active] = np.hstack([pending[active], unvisited]).take(top_idx)
        return _select_top_k(nodes, scores, beam_width)

    def _insert(self, new_nodes: np.ndarray, lowest: int) -> None:
        """Link new nodes to their nearest existing or same-batch nodes down to layer ``lowest``."""
        queries = self.vectors[new_nodes]
        pairwise_scores = queries @ queries.T
        np.fill_diagonal(pairwise_scores, -np.inf)
        nodes = np.zeros((len(new_nodes), 1), np.intp)
        for level, layer in reversed(list(enumerate(self.layers))[lowest:]):
            in_layer = new_nodes[0] < len(layer)
            beam_width = _BUILD_BEAM_WIDTH if in_layer or level == 1 else 1
            nodes, scores = self._walk(level, queries, nodes[:, 0], beam_width)
            if in_layer:
                candidates = np.hstack([nodes, np.tile(new_nodes, (len(new_nodes), 1))])
                layer[new_nodes] = self._diverse(
                    new_nodes,
                    candidates,
                    np.hstack([scores, pairwise_scores]),
                    _NUM_NEIGHBOURS,
                )
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune adjacency lists that overflow."""
        sources = np.repeat(new_nodes, _MAX_NEIGHBOURS)
        targets = layer[new_nodes].ravel()
        missing_reverse = (layer[targets] != sources[:, None]).all(axis=1)
        sources = sources[missing_reverse][
            np.argsort(targets[missing_reverse], kind="stable")
        ]
        targets, counts = np.unique(targets[missing_reverse], return_counts=True)
        candidates = np.hstack(
            [layer[targets], np.tile(targets[:, None], counts.max(initial=0))]
        )
        degrees = (candidates != targets[:, None]).sum(axis=1)
        candidates.put(
            concat_ranges(
                candidates.shape[1] * np.arange(len(targets)) + degrees, counts
            ),
            sources,
        )
        layer[targets] = candidates[:, :_MAX_NEIGHBOURS]
        overflow_idx = np.flatnonzero(degrees + counts > _MAX_NEIGHBOURS)
        for start in range(0, len(overflow_idx), _BATCH_SIZE):
            base_nodes = targets[overflow_idx[start:][:_BATCH_SIZE]]
            nodes = candidates[overflow_idx[start:][:_BATCH_SIZE]]
            scores = np.full(nodes.shape, -np.inf, np.float32)
            rows, slots = np.nonzero(nodes != base_nodes[:, None])
            scores[rows, slots] = self._cosines(
                self.vectors, base_nodes[rows], nodes[rows, slots]
            )
            layer[base_nodes] = self._diverse(
                base_nodes, nodes, scores, _MAX_NEIGHBOURS
            )

    def _diverse(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        limit: int,
    ) -> np.ndarray:
        """Select neighbours, pruning candidates closer to a selected one than to the base node.

        The first candidate always stays first. It is the base node's nearest previously inserted
        node, so these edges form a tree that keeps the layer, and each cluster in it, connected.
        """
        scores[:, 0] = np.inf
        candidates, scores = _select_top_k(
            candidates, scores, _MAX_NEIGHBOURS + _NUM_NEIGHBOURS // 2
        )
        candidate_vectors = self.vectors[candidates]
        occluded = candidate_vectors @ candidate_vectors.mT > scores[:, None, :]
        selected = scores > -np.inf
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & occluded[:, rank, rank + 1 :]
            )
        slots = selected.cumsum(axis=1) - 1
        rows, ranks = np.nonzero(selected & (slots < limit))
        neighbours = np.tile(base_nodes[:, None], _MAX_NEIGHBOURS)
        neighbours[rows, slots[rows, ranks]] = candidates[rows, ranks]
        return neighbours


def order_representatives_first(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a permutation that puts cluster representatives first, and their count.

    Each pass buckets the remaining representatives by random-hyperplane locality-sensitive hashing
    (LSH) and demotes those that are near-duplicates of the first vector in their bucket.
    """
    rng = np.random.default_rng(0)
    representatives = np.arange(len(vectors))
    num_bits = len(vectors).bit_length()
    for _ in range(_CLUSTER_PASSES):
        sign_bits = (
            vectors[representatives] @ rng.normal(size=(vectors.shape[1], num_bits)) > 0
        )
        hashes = sign_bits @ (1 << np.arange(num_bits))
        bucketed = representatives[np.argsort(hashes, kind="stable")]
        is_bucket_start = run_start_mask(np.sort(hashes))
        bucket_heads = bucketed[is_bucket_start][np.cumsum(is_bucket_start) - 1]
        is_dissimilar = (
            np.vecdot(vectors[bucketed], vectors[bucket_heads]) < _CLUSTER_MIN_COSINE
        )
        representatives = np.sort(bucketed[is_bucket_start | is_dissimilar])
    return np.append(
        representatives, np.delete(np.arange(len(vectors)), representatives)
    ), len(representatives)


def _layer_sizes(num_nodes: int, num_representatives: int) -> list[int]:
    sizes = [num_nodes, num_representatives]
    while sizes[-1] >= 2 * _LAYER_SIZE_RATIO:
        sizes.append(sizes[-1] // _LAYER_SIZE_RATIO)
    return sizes


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)
