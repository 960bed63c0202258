"""Distributed connected components using hooking and pointer jumping."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import skew_join, checkpoint_table

# Number of Arrow batches (10,000 edges each by default) that a task contracts at once.
_BATCHES_PER_CONTRACTION = 100


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges_df`` has two long columns. In each iteration, tasks contract their local edges to
    stars, so a node has at most one parent per task regardless of its degree. The node and its
    other parents are then reattached to its smallest parent's parent. The number of iterations is
    logarithmic in the length of the longest path, and each iteration is checkpointed.
    """
    initial_df = (
        edges_df.toDF("node", "root").where("node != root").hint("rebalance", "node")
    )
    contracted_df = _contract_edges(initial_df.withColumn("moved", F.lit(True)))
    while contracted_df.where("moved").count():
        parents_df = contracted_df.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("parents")
        )
        grandparents_df = parents_df.selectExpr("node AS best", "parents[0] AS above")
        joined_df = skew_join(
            parents_df.selectExpr("*", "parents[0] AS best"),
            grandparents_df,
            ["best"],
            "left",
        )
        updated_df = joined_df.selectExpr(
            "explode(array_append(array_remove(parents, best), node)) AS node",
            "coalesce(above, best) AS root",
            "above IS NOT NULL OR size(parents) > 1 AS moved",
        )
        contracted_df = _contract_edges(updated_df)
    return contracted_df.drop("moved")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return checkpoint_table(
        edges_df.mapInArrow(_contract_partition, "node long, root long, moved boolean")
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, roots = contract_to_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        moved = np.full(len(nodes), bool(pc.any(edges["moved"]).as_py()))
        yield pa.record_batch({"node": nodes, "root": roots, "moved": moved})
