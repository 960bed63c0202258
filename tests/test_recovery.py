"""Failure recovery tests for versioned tables, incremental refreshes, streams and training."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from riskloom.concurrency import get_shuffle_partitions
from riskloom.errors import InputError, MissingColumnError, MissingInputError
from riskloom.incremental.loan_book import BorrowerProfiles, LoanBook
from riskloom.incremental.predictions import PredictionStore
from riskloom.incremental.statement_features import StatementFeatures
from riskloom.jobs.resumable import ResumableTraining
from riskloom.models.logistic import LogisticLearner
from riskloom.models.scorer import Scorer
from riskloom.operators.history import (
    client_profile,
    count_loan_borrower_pairs,
    statement_profile,
)
from riskloom.operators.profiles import numeric_profile
from riskloom.plans import maintenance, maintenance_sql, streams_sql
from riskloom.plans.common import unpivot_features
from riskloom.sources import files
from riskloom.sources.inputs import Inputs, Locations
from riskloom.sources.tables import read_table
from riskloom.sources.uploads import parse_uploads
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.applications import CorrelationStream, ScoringStream
from riskloom.streaming.backfill import backfill
from riskloom.streaming.job import read_parquet_stream
from riskloom.streaming.loan_changes import LoanCategoryStream
from riskloom.streaming.statements import (
    ClientProfileStream,
    LoanProfileStream,
    StatusByMonthStream,
)
from riskloom.streaming.uploads import UploadStream
from tests.compare import assert_same_rows, run_sql
from tests.helpers import to_pandas, rows, table
from tests.odd_tables import SKEWED_LOAN_ID


@contextmanager
def stopped_at(path_part: str, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a failure once table data is written, just before or after its commit."""
    original_publish = files.publish_json

    def publish_with_failure(spark, path, document):
        if after_commit or path_part not in path:
            original_publish(spark, path, document)
        if path_part in path:
            raise OSError("stopped by the test")

    with mock.patch.object(files, "publish_json", publish_with_failure):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped by the test"
        ):
            yield


def test_upserts_replace_and_delete_keys_before_and_after_compaction(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), "k", max_changes=2, buckets=1)
    make_df = partial(table, spark, ddl="k int, v string")
    store.replace(make_df([(1, "a"), (1, "b"), (2, "c"), (3, "d")]), "start")
    store.upsert(
        make_df([(1, "x"), (4, "y")]), "one", cleared=make_df([(1, None), (2, None)])
    )
    snapshot_df = store.read()
    store.upsert(make_df([(2, "back"), (4, "z")]), "two", source="feed")
    assert rows(snapshot_df) == [(1, "x"), (3, "d"), (4, "y")]
    assert rows(store.read()) == [(1, "x"), (2, "back"), (3, "d"), (4, "z")]
    assert rows(store.upserted("one")) == [(1, "x"), (4, "y")]
    assert store.notes() == {"source": "feed"}
    assert rows(spark.read.parquet(*store.live_folders())) == rows(store.read())
    assert store.has("one") and not store.has("ne")
    with pytest.raises(InputError, match="label"):
        store.has("*")


def test_only_buckets_at_change_limit_are_compacted(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), "k", max_changes=2, buckets=4)
    store.replace(spark.range(40).selectExpr("id AS k", "0 AS v"), "start")
    before = set(store.live_folders())
    for value in (1, 2):
        store.upsert(table(spark, [(7, value)], "k int, v int"), f"set-{value}")
    assert (
        len(before - set(store.live_folders()))
        == len(set(store.live_folders()) - before)
        == 1
    )
    assert rows(store.read()) == [(k, 2 * (k == 7)) for k in range(40)]
    assert rows(store.lookup(table(spark, [(7,), (None,), (99,)], "k int"))) == [(7, 2)]


def test_appends_are_compacted_at_change_limit(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), max_changes=2)
    folder_counts = []
    for batch_id in (0, 1, 2, 2, 3):
        store.append(spark.range(batch_id, batch_id + 1), f"add-{batch_id}")
        folder_counts.append(len(store.live_folders()))
    assert folder_counts == [1, 1, 2, 2, 1]
    assert rows(store.read()) == [(0,), (1,), (2,), (3,)]


@contextmanager
def one_bucket_per_table(folder: Path, *tables: str) -> Iterator[None]:
    """Assert that the block's reads and writes access exactly one bucket of each given table."""
    existing_paths = set(folder.rglob("_bucket=*"))
    read = DataFrameReader.parquet
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read
    ) as read_spy:
        yield
    accessed_paths = set(folder.rglob("_bucket=*")) - existing_paths
    accessed_paths |= {
        Path(path) for call in read_spy.call_args_list for path in call.args[1:]
    }
    buckets = {
        (path.relative_to(folder).parts[0], path.name) for path in accessed_paths
    }
    assert sorted(name for name, _ in buckets) == sorted(tables)


def test_single_loan_update_accesses_one_bucket_per_table(spark, odd_dir, tmp_path):
    loans = read_table(spark, odd_dir, "bureau")
    aggregate = partial(numeric_profile, key="sk_id_curr", prefix="bureau")
    profiles = BorrowerProfiles(spark, str(tmp_path), aggregate)
    profiles.initialise(loans)
    change = loans.where(f"sk_id_bureau = {SKEWED_LOAN_ID}").withColumn(
        "amount", F.lit(9e9)
    )
    change = change.selectExpr(
        "*", "1L change_id", "now() changed_at", "false withdrawn"
    )
    with one_bucket_per_table(tmp_path, "loans", "loans_by_borrower", "profiles"):
        profiles.apply(change, "one")
    assert profiles.read().where("bureau_amount_max = 9e9").count() == 1


def test_single_loan_statements_access_one_bucket_per_table(spark, tmp_path):
    loans = spark.range(50).selectExpr("id AS sk_id_bureau", "id + 100 AS sk_id_curr")
    statements = loans.selectExpr("sk_id_bureau", "'OK' AS status")
    store = StatementFeatures(spark, str(tmp_path), loans.select("sk_id_curr"), loans)
    store.add(statements, "all")
    tables = "statement_totals", "owners_by_loan", "owners_by_borrower", "features"
    with one_bucket_per_table(tmp_path, *tables):
        store.add(statements.where("sk_id_bureau = 7"), "one")
    updated_df = store.read().where("client_bureau_balance_status_OK_count_sum = 2")
    assert rows(updated_df.select("sk_id_curr")) == [(107,)]


def test_refreshed_predictions_match_full_rescoring(spark, odd_dir, tmp_path):
    inputs = Inputs.from_folder(spark, odd_dir)
    model_dir = f"{tmp_path}/saved_models"
    with stopped_at("predictions/manifests/0000000001"):
        maintenance.prediction_refresh(spark, odd_dir, str(tmp_path))
    store = PredictionStore(spark, str(tmp_path), model_dir)
    scorer = Scorer.load(spark, model_dir)
    assert store.read().where("NOT touched").count() == inputs.test.count()
    changes = read_table(spark, odd_dir, "bureau_updates")
    store.refresh(changes, "feed")
    actual = to_pandas(store.read(), "sk_id_curr")
    store.refresh(changes, "same-changes-again")
    assert to_pandas(store.read(), "sk_id_curr").equals(actual)

    merged_loans = spark.createDataFrame(run_sql(odd_dir, maintenance_sql.LOAN_UPSERT))
    for column, loans in (
        ("target_before", inputs.loans.distinct()),
        ("target", merged_loans),
    ):
        scores = scorer.score(inputs.test, scorer.history(loans, inputs.statements))
        np.testing.assert_allclose(
            actual[column], to_pandas(scores, "sk_id_curr").target, rtol=1e-12
        )
    loan_counts = dict(merged_loans.groupBy("sk_id_curr").count().collect())
    assert actual.n_loans.tolist() == [
        loan_counts.get(applicant, 0) for applicant in actual.index
    ]
    affected = inputs.loans.unionByName(merged_loans).join(
        changes, "sk_id_bureau", "left_semi"
    )
    assert (
        actual.touched
        == actual.index.isin([row.sk_id_curr for row in affected.collect()])
    ).all()
    assert actual.query("not touched").eval("target == target_before").all()


def test_interrupted_merge_leaves_loans_readable(spark, odd_dir, tmp_path):
    book = LoanBook(spark, str(tmp_path))
    changes = read_table(spark, odd_dir, "bureau_updates")
    with pytest.raises(MissingInputError):
        book.loans()
    book.initialise(read_table(spark, odd_dir, "bureau"))
    before = rows(book.loans())
    with stopped_at("feed"):
        book.apply(changes, "feed")
    assert rows(book.loans()) == before
    for label in ("feed", "feed", "same-changes-again"):
        book.apply(changes, label)
    assert_same_rows(
        book.loans().toArrow(), run_sql(odd_dir, maintenance_sql.LOAN_UPSERT)
    )
    assert book.borrowers_affected_by("same-changes-again").isEmpty()


def test_profiles_recover_from_failure_between_table_commits(spark, odd_dir, tmp_path):
    aggregate = partial(numeric_profile, key="sk_id_curr", prefix="bureau")
    profiles = BorrowerProfiles(spark, str(tmp_path), aggregate)
    profiles.initialise(read_table(spark, odd_dir, "bureau"))
    changes = read_table(spark, odd_dir, "bureau_updates")
    with stopped_at("profiles/manifests"):
        profiles.apply(changes, "feed")
    profiles.apply(changes, "feed")
    written_paths = sorted(tmp_path.rglob("*"))
    profiles.apply(changes, "feed")
    assert sorted(tmp_path.rglob("*")) == written_paths
    expected = run_sql(odd_dir, maintenance_sql.LOAN_PROFILE_REFRESH)
    assert_same_rows(profiles.read().toArrow(), expected)


def test_statement_batches_are_idempotent_and_match_full_rebuild(
    spark, odd_dir, tmp_path
):
    loans, statements = (
        read_table(spark, odd_dir, name) for name in ("bureau", "bureau_balance")
    )
    borrowers = loans.select("sk_id_curr").dropna().distinct()
    store = StatementFeatures(spark, str(tmp_path), borrowers, loans)
    new_status_filter = "status <=> 'PH' OR sk_id_bureau IS NULL"
    known_status_df = statements.where(f"NOT ({new_status_filter})")
    small_batch_filter = "sk_id_bureau < 1100 AND month_offset <=> -2"

    def assert_matches_rebuild(ingested_df):
        expected = client_profile(
            count_loan_borrower_pairs(loans), statement_profile(ingested_df)
        )
        assert_same_rows(store.read().toArrow(), expected.toArrow())

    store.add(known_status_df.where(f"NOT ({small_batch_filter})"), "first")
    with stopped_at("features/manifests"):
        store.add(known_status_df.where(small_batch_filter), "second")
    assert_matches_rebuild(known_status_df.where(f"NOT ({small_batch_filter})"))
    for _ in range(2):
        store.add(known_status_df.where(small_batch_filter), "second")
    assert_matches_rebuild(known_status_df)
    upserted_count = (
        VersionedTable(spark, f"{tmp_path}/features").upserted("second").count()
    )
    assert (
        0
        < upserted_count
        == store.touched_by("second").count()
        < store.read().count() / 2
    )
    store.add(statements.where(new_status_filter), "third")
    assert_matches_rebuild(statements)


def _run_stream_with_restarts(make_job, source_df, split_expr: str, input_dir: str):
    """Stream the source in two batches, attempting the second three times with a new job each."""

    def run_job():
        job = make_job()
        job.start(
            read_parquet_stream(job.spark, input_dir, source_df.schema)
        ).awaitTermination()
        return job

    source_df.where(f"hash({split_expr}) > 0").write.parquet(f"{input_dir}/first")
    assert not run_job().result().isEmpty()
    source_df.where(f"hash({split_expr}) <= 0").write.parquet(f"{input_dir}/second")
    for after_commit in (False, True):
        with stopped_at("batch-1", after_commit):
            run_job()
    return run_job()


@pytest.mark.parametrize(
    ("job", "source", "unit", "sql"),
    [
        (
            LoanProfileStream,
            "bureau_balance",
            "balance",
            streams_sql.STREAM_MONTHLY_PROFILE,
        ),
        (
            StatusByMonthStream,
            "bureau_balance",
            "balance",
            streams_sql.STREAM_STATUS_BY_MONTH,
        ),
        (
            CorrelationStream,
            "application_train",
            "offset",
            streams_sql.STREAM_TARGET_CORRELATION,
        ),
        (UploadStream, "application_csv", "file_id = 0", streams_sql.STREAM_CSV_INGEST),
    ],
    ids=["loan profiles", "status by month", "correlations", "uploads"],
)
def test_streams_process_rows_exactly_once(
    spark, odd_dir, tmp_path, job, source, unit, sql
):
    make_job = partial(job, spark, f"{tmp_path}/job")
    source_df = read_table(spark, odd_dir, source)
    finished_job = _run_stream_with_restarts(
        make_job, source_df, unit, f"{tmp_path}/in"
    )
    assert_same_rows(finished_job.result().toArrow(), run_sql(odd_dir, sql))
    if job is UploadStream:
        quarantine = rows(finished_job.quarantine())
        assert len(set(quarantine)) == len(quarantine)
        assert "the line has no applicant id" in {reason for *_, reason in quarantine}


def test_loan_category_stream_processes_changes_exactly_once(spark, odd_dir, tmp_path):
    loans, changes = (
        read_table(spark, odd_dir, name) for name in ("bureau", "bureau_updates")
    )
    make_job = partial(LoanCategoryStream, spark, f"{tmp_path}/job", loans)
    finished_job = _run_stream_with_restarts(
        make_job, changes, "change_id", f"{tmp_path}/in"
    )
    expected = run_sql(odd_dir, streams_sql.STREAM_LOAN_CATEGORY_PROFILE)
    assert_same_rows(finished_job.result().toArrow(), expected)


def test_client_profile_stream_handles_new_status_in_later_batch(
    spark, odd_dir, tmp_path
):
    loans, statements = (
        read_table(spark, odd_dir, name) for name in ("bureau", "bureau_balance")
    )
    make_job = partial(ClientProfileStream, spark, f"{tmp_path}/job", loans)
    # hash(0) is positive and hash(1) is negative, so PH appears only in the second batch.
    split_expr = "int(status <=> 'PH' OR month_offset <=> 0)"
    finished_job = _run_stream_with_restarts(
        make_job, statements, split_expr, f"{tmp_path}/in"
    )
    assert spark.read.parquet(f"{tmp_path}/in/first").where("status = 'PH'").isEmpty()
    expected = run_sql(odd_dir, streams_sql.STREAM_NESTED_PROFILE)
    assert_same_rows(
        unpivot_features(finished_job.result(), "sk_id_curr").toArrow(), expected
    )


def test_backlog_is_split_into_batches_without_data_loss(spark, odd_dir, tmp_path):
    statements = read_table(spark, odd_dir, "bureau_balance")
    statements.repartition(3).write.parquet(f"{tmp_path}/in")
    job = StatusByMonthStream(spark, f"{tmp_path}/job")
    job.max_batch_bytes = 100
    job.follow(f"{tmp_path}/in", statements.schema).awaitTermination()
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 3
    assert_same_rows(
        job.result().toArrow(), run_sql(odd_dir, streams_sql.STREAM_STATUS_BY_MONTH)
    )


def test_upload_stream_handles_multi_batch_files_and_late_headers(
    spark, odd_dir, tmp_path
):
    lines = read_table(spark, odd_dir, "application_csv")
    early_df = lines.where("line_no % 2 = file_id % 2")
    late_df = lines.where("line_no % 2 != file_id % 2")
    job = UploadStream(spark, str(tmp_path))
    job.store(early_df, "early")
    assert rows(job.quarantine()) == rows(
        parse_uploads(early_df, require_applicant=True).rejects()
    )
    with stopped_at("held/manifests"):
        job.store(late_df, "late")
    job.store(late_df, "late")
    assert_same_rows(
        job.result().toArrow(), run_sql(odd_dir, streams_sql.STREAM_CSV_INGEST)
    )
    assert rows(job.quarantine()) == rows(
        parse_uploads(lines, require_applicant=True).rejects()
    )


def test_empty_correlation_stream_lists_every_feature(spark, tmp_path):
    empty_df = table(spark, [], "sk_id_curr long, target int, age int, segment string")
    result = backfill(CorrelationStream(spark, str(tmp_path)), empty_df, "sk_id_curr")
    assert rows(result) == [("age", 0, None), ("sk_id_curr", 0, None)]


def test_backfill_restores_shuffle_partitions_and_rejects_rerun(
    spark, odd_dir, tmp_path
):
    job = StatusByMonthStream(spark, str(tmp_path))
    empty_df = read_table(spark, odd_dir, "bureau_balance").limit(0)
    with mock.patch("riskloom.streaming.job._SMALL_STATE_PARTITIONS", 1):
        assert backfill(job, empty_df, "received_at").isEmpty()
    assert get_shuffle_partitions(spark) > 1
    assert [path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")] == ["0"]
    with pytest.raises(InputError, match="has run before"):
        backfill(job, empty_df, "received_at")


def test_scoring_stream_scores_applications_exactly_once(spark, odd_dir, tmp_path):
    inputs = Inputs.from_folder(spark, odd_dir)
    model_dir = f"{tmp_path}/models"
    history = (inputs.loans, inputs.statements)
    make_job = partial(ScoringStream, spark, f"{tmp_path}/job", *history, model_dir)
    with pytest.raises(MissingInputError, match="no saved models"):
        make_job()
    Scorer.fit(inputs.train, *history, LogisticLearner(), folds=2).save(
        spark, model_dir
    )
    with pytest.raises(MissingColumnError, match="amt_income, segment"):
        make_job().prepare(inputs.test.drop("segment", "amt_income"))
    scores = _run_stream_with_restarts(
        make_job, inputs.test, "sk_id_curr", f"{tmp_path}/in"
    ).result()
    assert rows(scores.select("sk_id_curr")) == rows(inputs.test.select("sk_id_curr"))


def test_resumed_training_skips_completed_steps(spark, odd_dir, tmp_path):
    make_job = partial(
        ResumableTraining, spark, Locations.in_folder(spark, odd_dir), str(tmp_path)
    )
    with stopped_at("fold-1"):
        make_job(LogisticLearner(), 3).run()
    assert not (tmp_path / "logreg_combined").exists()
    with pytest.raises(InputError, match="another job"):
        make_job(LogisticLearner(c=1.0), 3).run()
    job = make_job(LogisticLearner(), 3)
    with mock.patch.object(
        Inputs, "load", side_effect=AssertionError("features were rebuilt")
    ):
        assert job.run() == [1, 2]
        scores = rows(job.test_scores())
        assert job.run() == []
    assert rows(job.test_scores()) == scores
    assert {(fold, run_no) for _, fold, _, run_no in scores} == {(0, 1), (1, 2), (2, 2)}
    assert (
        spark.read.csv(f"{tmp_path}/logreg_combined", header=True).count()
        == len(scores) / 3
    )
