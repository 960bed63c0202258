"""Tests for deduplication by ID, sampling, skew joins and connected components."""

import random

from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.corpus import (
    balanced_sample,
    deduplicate_by_id,
    skew_join,
    checkpoint_table,
)
from tests.helpers import rows, table
from tests.llm.samples import reference_connected_components


def test_deduplicate_keeps_one_complete_row_per_id(spark):
    input_rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (2, None, 3),
        (2, None, 3),
        (None, "c", 4),
    ]
    docs_df = table(spark, input_rows, "doc_id long, text string, `odd.name` int")
    assert rows(deduplicate_by_id(docs_df)) == [(1, "b", 2), (2, None, 3)]


def test_checkpointed_table_is_readable_after_shuffle_cleanup(spark):
    checkpointed_df = checkpoint_table(
        spark.range(1000).groupBy((F.col("id") % 3).alias("k")).count()
    )
    assert (
        rows(checkpointed_df) == rows(checkpointed_df) == [(0, 334), (1, 333), (2, 333)]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled_df = spark.range(5000).selectExpr(
        "id", "if(id < 40, 'rare', 'common') AS label"
    )
    sample = rows(balanced_sample(labelled_df, "label", 200))
    assert sample == rows(balanced_sample(labelled_df.repartition(7), "label", 200))
    assert 110 < len(sample) <= 200
    assert [weight for _, label, _, weight in sample if label == "rare"] == [1.0] * 40


def test_skew_join_splits_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS k"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    result_pdf = (
        joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert len(result_pdf) == 30_000
    assert result_pdf[result_pdf.k == 7].task.value_counts().max() < 15_000 / 3


def test_connected_components_handles_long_chains_and_large_star(
    spark, many_partitions
):
    shuffled = random.Random(1).sample(range(300), 300)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(400, 500))]
    edges += [(5000, n) for n in range(1000, 3000)] + [(-1, -1), (-2, -3), (-3, -2)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        table(spark, edges, "a long, b long").repartition(5)
    )
    assert rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
