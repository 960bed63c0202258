"""Scalability tests that guard against unnecessary recomputation, shuffles and memory use."""

import threading
from unittest import mock

import numpy as np
import pytest

from riskloom.functions import csv_text
from riskloom.jobs.resumable import ResumableTraining
from riskloom.models.logistic import LogisticLearner
from riskloom.operators.auc import series_auc
from riskloom.operators.batches import sum_batches, to_matrix
from riskloom.operators.joins import lookup_join, bloom_prefilter
from riskloom.operators.key_checks import audit_keys
from riskloom.operators.scaling import Scaling
from riskloom.sources.csv_files import read_csv
from riskloom.sources.inputs import Locations
from riskloom.sources.versioned import VersionedTable
from tests.helpers import make_features, to_pandas, pairwise_auc, rows, training_set


@pytest.mark.parametrize("task_rows", [60, 1000])
def test_series_auc_is_exact_with_ties_for_any_partition_count(spark, task_rows):
    rng = np.random.default_rng(5)
    matrix = np.column_stack([rng.random(500), rng.integers(0, 4, 500), np.zeros(500)])
    labels = (rng.random(500) < matrix[:, 0]).astype(int)

    def split_scores_by_class(batch):
        is_positive = batch["target"].to_numpy() == 1
        for series_id, scores in enumerate(to_matrix(batch["features"]).T):
            yield series_id, [scores[~is_positive], scores[is_positive]]
        yield 3, [scores, scores[:0]]

    df = make_features(spark, matrix, labels).rows
    actual = to_pandas(series_auc(df, 500, split_scores_by_class, task_rows), "series")
    np.testing.assert_allclose(
        actual.auc, [*(pairwise_auc(x, labels) for x in matrix.T), np.nan]
    )
    assert actual.n_positive.tolist() == [labels.sum()] * 3 + [0]


def test_scaling_plan_has_no_interpreted_lambdas(spark, capsys):
    features = make_features(spark, [[1, 7], [np.nan, 7], [2, np.nan], [5, 7]])
    scaled_df = Scaling.fit(features).apply(features).rows
    scaled_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out
    actual = np.stack(to_pandas(scaled_df, "sk_id_curr").features)
    assert actual.tolist() == [[0, 0], [0.25, 0], [0.25, 0], [1, 0]]


def test_partial_sums_are_not_collected_as_pickled_rows(spark):
    df = spark.range(100, numPartitions=3)
    with mock.patch.object(type(df), "collect", side_effect=AssertionError("pickled")):
        total = sum_batches(df, lambda batch: np.full(2, float(batch.num_rows)), 2)
    assert total.tolist() == [100, 100]


def test_schema_inference_skips_types_ruled_out_by_initial_rows(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_text("a,b,c,d,e\n" + "1,x,NA,1,1\n" * 1500 + "1.5,1,true,x,2\n")
    with mock.patch.object(
        csv_text, "fitting_types", wraps=csv_text.fitting_types
    ) as inference_spy:
        types = [dtype for _, dtype in read_csv(spark, str(path)).dtypes]
    assert types == ["double", "string", "boolean", "string", "bigint"]
    assert list(inference_spy.call_args.args[1]) == ["bigint", "double"]


def test_pending_logistic_folds_are_trained_in_one_fit_call(spark, odd_dir, tmp_path):
    job = ResumableTraining(
        spark, Locations.in_folder(spark, odd_dir), str(tmp_path), LogisticLearner()
    )
    with mock.patch.object(
        LogisticLearner, "fit", autospec=True, side_effect=LogisticLearner.fit
    ) as fit_spy:
        assert job.run(max_folds=3) == [0, 1, 2]
    assert fit_spy.call_count == 1
    assert rows(job.test_scores().select("fold").distinct()) == [(0,), (1,), (2,)]


def test_large_write_is_not_shuffled_by_bucket(spark, tmp_path):
    df = spark.range(400, numPartitions=3).selectExpr("id AS k", "-id AS v")
    versioned_table = VersionedTable(spark, str(tmp_path), "k", buckets=2)
    versioned_table.replace(df, "large", expected_rows=10**9)
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 3 * 2
    assert rows(versioned_table.read()) == rows(df)
    assert rows(versioned_table.lookup(df.where("k = 7"))) == [(7, -7)]


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 5) AS k")
    keys_df = spark.range(100).toDF("k")
    expected = set(rows(df.where("k < 100")))
    assert set(rows(bloom_prefilter(df, keys_df, "k"))) == expected
    small_filter_rows = set(rows(bloom_prefilter(df, keys_df, "k", words=8)))
    assert expected < small_filter_rows and len(small_filter_rows) < 1500
    assert expected <= set(
        rows(bloom_prefilter(df, keys_df.selectExpr("int(k) AS k"), "k"))
    )


def test_key_audit_scales_partitions_with_input_and_counts_skewed_keys(spark, capsys):
    key_expr = "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 4 END AS k"
    df = spark.range(8000).selectExpr(key_expr, "if(id < 400, id, 0) AS v")
    audit_df = audit_keys(df, ["k"], task_cells=1000)
    audit_df.explain()
    assert ", 16), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert rows(audit_df) == [(8000, 2000, 2001, 2001, 101, 2000)]


def test_unsalted_lookup_join_preserves_partitioning(spark, capsys):
    df = spark.range(900).selectExpr("id % 300 AS k")
    lookup_df = spark.range(200).toDF("k")
    joined_df = lookup_join(
        df, lookup_df.hint("merge"), "k", "left_semi", "k", broadcast_rows=10
    )
    counts_df = joined_df.groupBy("k").count()
    counts_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(k#") == 2
    assert rows(counts_df) == [(k, 3) for k in range(200)]


def test_logistic_solver_reads_binary_packed_vectors(spark):
    matrix = np.random.default_rng(4).random((40, 3))
    with mock.patch(
        "riskloom.models.logistic.sum_batches", wraps=sum_batches
    ) as sum_batches_spy:
        LogisticLearner().fit(training_set(spark, matrix, [0, 0, 1, 1] * 10))
    input_df = sum_batches_spy.call_args.args[0]
    assert dict(input_df.dtypes)["features"] == "binary"
    unpacked = to_matrix(input_df.toArrow()["features"].combine_chunks())
    assert sorted(unpacked.tolist()) == sorted(matrix.tolist())


def test_large_semi_join_prefilters_rows_before_shuffle(spark, capsys):
    df = spark.range(900).selectExpr("id % 300 AS k")
    lookup_df = spark.range(20).toDF("k")
    joined_df = lookup_join(
        df, lookup_df.hint("merge"), "k", "left_semi", "k", broadcast_rows=10
    )
    joined_df.explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning(k#"
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
    assert rows(joined_df) == rows(df.where("k < 20"))
