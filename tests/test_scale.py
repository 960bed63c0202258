"""Tests for query plan properties that determine scalability on large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from riskloom.jobs.features import FeatureTable
from riskloom.operators.joins import lookup_join
from riskloom.plans import preparation, profiles, scores
from riskloom.sources.inputs import Inputs
from tests.helpers import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_feature_table_avoids_broadcasts_and_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(FeatureTable.build(Inputs.from_folder(spark, small_dir)).rows)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)
    assert plan.count("Exchange hashpartitioning") == 7
    assert re.search(
        r"Exchange hashpartitioning\(sk_id_bureau#\w+, status#\w+, \d+\)", plan
    )
    assert len(re.findall(r"FileScan parquet \[sk_id_bureau\S+month_offset", plan)) == 1
    assert "received_at" not in plan


def test_numeric_profile_uses_partial_aggregation_and_one_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(profiles.monthly_numeric_profile(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(sk_id_bureau)]" in plan
    assert "status" not in plan


def test_fold_assignment_avoids_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(preparation.kfold_assign(spark, small_dir))


@pytest.mark.parametrize(
    "query", [scores.external_score_auc, scores.external_score_roc]
)
def test_score_windows_are_partitioned_by_slice(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*)(?:risk|value)#\d+ ASC", plan
    )
    assert partition_specs and all("slice" in spec for spec in partition_specs)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 1200, 1)) AS k"
    )
    lookup = spark.range(600).selectExpr("id AS k", "-id AS payload")
    salted = lookup_join(skewed, lookup, "k", how, "id", broadcast_rows=10)
    assert rows(salted) == rows(skewed.join(lookup, "k", how))


def test_salting_distributes_hot_key_across_partitions(spark, many_partitions):
    skewed = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 7, id) AS k")
    lookup = spark.range(6000).toDF("k").hint("merge")
    salted = lookup_join(skewed, lookup, "k", "inner", "id", broadcast_rows=10)
    tasks = (
        salted.withColumn("task", F.spark_partition_id())
        .where("k = 7")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in tasks.collect()) < 0.6 * 2000
