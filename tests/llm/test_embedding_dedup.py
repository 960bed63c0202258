"""Test HNSW search and clustering against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.embedding_dedup import tune_beam_width, cluster_embeddings
from riskloom.llm.hnsw import HnswIndex, order_representatives_first
from tests.helpers import rows, table
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, reference_connected_components

_SCHEMA = "vec_id long, embedding array<double>, label int"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_tune_beam_width_reaches_target_recall():
    rng = np.random.default_rng(0)
    vectors = _l2_normalize(rng.normal(size=(3000, 96)))
    queries = _l2_normalize(vectors[:500] + rng.normal(0, 0.14, (500, 96)))
    index = HnswIndex.from_bytes(vectors, HnswIndex.build(vectors, 3000).to_bytes())
    assert [len(layer) for layer in index.layers] == [3000, 3000, 187, 11]
    true_matches = queries @ vectors.T >= 0.5
    beam_width = tune_beam_width(index, queries, 0.5, 0.98)
    baseline_recall, tuned_recall = (
        (index.within(queries, 0.5, width) & true_matches).sum() / true_matches.sum()
        for width in (2, beam_width)
    )
    assert 16 < beam_width <= 512
    assert baseline_recall < 0.9 < 0.95 < tuned_recall


def test_search_retrieves_dense_cluster_without_degrading_recall():
    rng = np.random.default_rng(1)
    # Every member is nearest to the first, noise-free vector, whose neighbour list cannot fit them all.
    dense_cluster = (
        rng.normal(size=32)
        + rng.normal(0, 0.05, (700, 32)) * (np.arange(700) > 0)[:, None]
    )
    vectors = _l2_normalize(
        rng.permutation(np.vstack([dense_cluster, rng.normal(size=(1300, 32))]))
    )
    order, num_representatives = order_representatives_first(vectors)
    index = HnswIndex.build(vectors[order], num_representatives)
    assert 1300 < num_representatives < 1310
    assert (
        index.within(_l2_normalize(dense_cluster[:50]), 0.93, 16).sum(axis=1).mean()
        > 0.99 * 700
    )
    assert tune_beam_width(index, vectors, 0.93, 0.98) <= 64


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_clusters_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 16))
    vectors = centres[rng.zipf(1.3, 600) % 150] + rng.normal(0, 0.22, (600, 16))
    vectors = np.vstack([vectors, vectors[:40], vectors[:10], 3 * vectors[40:50]])
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (_l2_normalize(vectors) @ _l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    clusters = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = table(
        spark, list(zip(clusters, vectors.tolist(), labels.tolist())), _SCHEMA
    )
    actual = rows(
        cluster_embeddings(embeddings_df, min_recall=1, shard_rows=shard_rows)
    )
    assert actual == [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in clusters.items()
    ]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    input_rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    input_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in input_rows]
    input_rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    input_rows += [(3, [1e300, 1e299], 1), (4, [1e-300, 0.0], 1)]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    actual = rows(
        cluster_embeddings(table(spark, input_rows, _SCHEMA).withColumns(extra_columns))
    )
    assert (
        actual == [(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 4)] + singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_embeddings(table(spark, [], _SCHEMA))) == []
