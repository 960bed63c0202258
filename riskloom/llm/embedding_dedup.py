"""Near-duplicate embedding detection using one HNSW index per shard."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, contract_to_stars
from riskloom.llm.corpus import deduplicate_by_id, skew_join, checkpoint_table
from riskloom.llm.hnsw import HnswIndex, order_representatives_first
from riskloom.operators.batches import to_matrix

SHARD_ROWS = 8192

_INITIAL_BEAM_WIDTH = 16

# A wider beam would cost more than a brute-force search of the shard.
_MAX_BEAM_WIDTH = 512

_RECALL_SAMPLE_SIZE = 128
_QUERY_BATCH_SIZE = 256

# Index searches run in single precision, so they lower the cosine threshold by this margin.
_MARGIN = 0.005

_GROUP_KEYS = ["label", "dimensions"]
_VALID_EMBEDDING_FILTER = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    min_recall: float = 0.98,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``(vec_id, n_links, component_id, kept)``.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Vectors with the same label and
    dimension are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and that vector is kept.

    Exact duplicates are merged first. The distinct vectors are hash-partitioned into shards of
    about ``shard_rows`` rows, and each queries every shard with its label. The beam width doubles
    until recall against brute force reaches ``min_recall``. Links are counted and contracted to
    stars within each partition, so the pairs of a large cluster are never materialised as rows.

    Rows get no links if the label is null, or if the vector is null, empty, zero or has a null or
    non-finite element. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    vectors_df = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding"
    )
    vectors_df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "string(label) AS label",
        "CAST(embedding AS array<double>) AS vector",
    )
    agg_exprs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
    distinct_df = checkpoint_table(
        vectors_df.where(_VALID_EMBEDDING_FILTER)
        .groupBy("label", "vector")
        .agg(*agg_exprs)
    )
    search = partial(_search_partition, min_cosine=min_cosine, min_recall=min_recall)
    matches_df = _join_queries_to_graphs(_build_shard_graphs(distinct_df, shard_rows))
    matches_df = checkpoint_table(
        matches_df.mapInArrow(search, "node long, root long, links long")
    )

    components_df = connected_components(matches_df.select("node", "root"))
    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = link_counts_df.join(components_df.hint("shuffle_hash"), "node", "left")
    results_df = distinct_df.join(linked_df.hint("shuffle_hash"), "node", "left")
    return skew_join(vectors_df, results_df, ["label", "vector"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(root, node, vec_id) AS component_id",
        "coalesce(root, node, vec_id) = vec_id AS kept",
    )


def tune_beam_width(
    index: HnswIndex, queries: np.ndarray, min_cosine: float, min_recall: float
) -> int:
    """Double the beam width until recall against brute force reaches ``min_recall``, and return it.

    Recall must pass on two samples. One comes from the queries. Since few of those may have a
    match, the other rotates indexed vectors to the similarity threshold, the hardest case.
    """
    rng = np.random.default_rng(0)
    anchors = rng.choice(index.vectors, _RECALL_SAMPLE_SIZE)
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= anchors * np.vecdot(orthogonal, anchors)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    boundary_queries = min_cosine * anchors + np.sqrt(1 - min_cosine**2) * orthogonal
    beam_width = _INITIAL_BEAM_WIDTH
    for sample in (boundary_queries, queries[:_RECALL_SAMPLE_SIZE]):
        ground_truth = sample @ index.vectors.T >= min_cosine - _MARGIN / 2
        sample = sample[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        while beam_width < len(index.vectors) and len(sample):
            hits = ground_truth & index.within(sample, min_cosine - _MARGIN, beam_width)
            macro_recall = np.mean(hits.sum(axis=1) / ground_truth.sum(axis=1))
            if min(macro_recall, hits.sum() / ground_truth.sum()) >= min_recall:
                break
            beam_width = (
                2 * beam_width if beam_width < _MAX_BEAM_WIDTH else len(index.vectors)
            )
    return beam_width


def _build_shard_graphs(distinct_df: DataFrame, shard_rows: int) -> DataFrame:
    """Return one row per shard with its serialised ids, copy counts, unit vectors and graph."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("node", "ascending")])
        vectors = to_matrix(shard["vector"].combine_chunks())
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        order, num_representatives = order_representatives_first(vectors)
        shard, vectors = shard.take(order), vectors[order]
        row = {name: shard[name][:1] for name in (*_GROUP_KEYS, "shard", "shards")}
        arrays = {"nodes": shard["node"], "copies": shard["copies"], "vectors": vectors}
        row |= {name: [np.asarray(values).tobytes()] for name, values in arrays.items()}
        return pa.table(
            row | {"graph": [HnswIndex.build(vectors, num_representatives).to_bytes()]}
        )

    with_dimensions_df = distinct_df.withColumn("dimensions", F.size("vector"))
    shard_counts_df = with_dimensions_df.groupBy(*_GROUP_KEYS).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    sharded_df = skew_join(with_dimensions_df, shard_counts_df, _GROUP_KEYS).selectExpr(
        "*", "pmod(hash(node), shards) AS shard", "xxhash64(node) AS draw"
    )
    schema = """label string, dimensions int, shard long, shards long,
        nodes binary, copies binary, vectors binary, graph binary"""
    return checkpoint_table(
        sharded_df.groupBy(*_GROUP_KEYS, "shard").applyInArrow(
            build_shard_graph, schema
        )
    )


def _join_queries_to_graphs(graphs_df: DataFrame) -> DataFrame:
    """Join each shard's vectors, as a query block, to all graphs of that label and dimension."""
    shard_ids_expr = "explode(sequence(0, shards - 1))"
    query_blocks_df = graphs_df.selectExpr(
        *_GROUP_KEYS,
        "shard AS block",
        f"{shard_ids_expr} AS shard",
        "nodes AS askers",
        "vectors AS queries",
    )
    targets_df = graphs_df.selectExpr("*", f"{shard_ids_expr} AS block")
    return query_blocks_df.join(
        targets_df.hint("merge"), [*_GROUP_KEYS, "block", "shard"]
    )


def _search_partition(
    batches: Iterable[pa.RecordBatch], min_cosine: float, min_recall: float
) -> Iterator[pa.RecordBatch]:
    """Search each graph and yield batches of node-to-root edges and per-node link counts."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        query_ids, node_ids, copy_counts = (
            np.frombuffer(row[c], int) for c in ("askers", "nodes", "copies")
        )
        queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
        vectors = np.frombuffer(row["vectors"]).reshape(len(node_ids), -1)
        index = HnswIndex.from_bytes(vectors, row["graph"])
        beam_width = tune_beam_width(index, queries, min_cosine, min_recall)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch_queries = queries[start : start + _QUERY_BATCH_SIZE]
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            is_candidate = index.within(
                batch_queries, min_cosine - _MARGIN, beam_width
            ) & (batch_ids[:, None] != node_ids)
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            is_match = is_candidate[:, candidates] & (
                batch_queries @ vectors[candidates].T >= min_cosine
            )
            query_idx, candidate_idx = np.nonzero(is_match)
            members, roots = contract_to_stars(
                batch_ids[query_idx], node_ids[candidates[candidate_idx]]
            )
            yield pa.record_batch(
                {"node": members, "root": roots, "links": np.zeros_like(roots)}
            )
            link_counts = is_match @ copy_counts[candidates]
            yield pa.record_batch(
                {"node": batch_ids, "root": batch_ids, "links": link_counts}
            ).filter(link_counts > 0)
