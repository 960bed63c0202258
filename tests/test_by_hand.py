"""Tests for audits, uploads and deduplication against hand-computed results. All data is synthetic."""

import math
from datetime import UTC, datetime

import pytest

from riskloom.plans import (
    audit,
    correlations,
    maintenance,
    preparation,
    streams,
    uploads,
)
from tests.helpers import rows, table, write_tables

_CSV_HEADER = "sk_id_curr,target,ext_source_3"


def _utc_timestamp(month: int, day: int = 1, *time_parts: int) -> datetime:
    return datetime(2024, month, day, *time_parts, tzinfo=UTC)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    train = [
        (1, 1, "a", 2.0),
        (2, 0, "a", math.nan),
        (3, 0, "B", -1.0),
        (4, 0, None, None),
    ]
    test = [(5, "a", None), (6, "", None)]
    loans = [(10, 1, 5.0, True), (10, 1, 5.0, True), (11, 2, math.nan, None)]
    loans += [(12, None, 1.0, False), (13, 99, 1.0, False)]
    statements = [
        (10, 0, "OK", None, _utc_timestamp(1, 31, 23, 59, 59)),
        (10, 0, "OK", math.nan, _utc_timestamp(1, 31, 23, 59, 59)),
        (10, -1, "OK", 1.0, _utc_timestamp(1)),
        (10, -1, "ok", 1.0, _utc_timestamp(1)),
        (13, 0, "OK", 1.0, _utc_timestamp(2)),
        (77, None, "OK", 1.0, _utc_timestamp(1)),
        (None, 0, None, 1.0, _utc_timestamp(3)),
    ]
    changes = [
        (9, _utc_timestamp(1), False, 10, 1, 100.0, True),
        (1, _utc_timestamp(2), None, 10, 3, None, None),
        (2, _utc_timestamp(2), True, 12, 4, 2.0, True),
        (3, _utc_timestamp(2), False, 12, 4, 3.0, True),
        (5, _utc_timestamp(2), True, 13, 99, 1.0, False),
        (4, _utc_timestamp(2), False, 13, 99, 7.0, False),
        (6, _utc_timestamp(2), True, 50, 1, 1.0, False),
        (7, _utc_timestamp(2), False, 51, 2, math.nan, False),
    ]
    files = {
        1: [
            _CSV_HEADER,
            "1,0,0.1",
            "2,1,NA",
            "2,0,7",
            "",
            '3,"0',
            "3,0,1,extra",
            "004,true",
        ],
        2: ["target,sk_id_curr,ext_source_3", "1,1", "1,NA,0.9"],
        3: ["sk_id_curr,Target", "2,"],
    }
    lines = [
        (f, n, line)
        for f, file_lines in files.items()
        for n, line in enumerate(file_lines, start=1)
    ]
    loan_schema = "sk_id_bureau long, sk_id_curr long, amount double, disputed boolean"
    statement_schema = (
        "sk_id_bureau long, month_offset int, status string, balance double"
    )
    change_schema = "change_id long, changed_at timestamp, withdrawn boolean"
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        application_train=table(
            spark, train, "sk_id_curr long, target int, tag string, x double"
        ),
        application_test=table(spark, test, "sk_id_curr long, tag string, x double"),
        bureau=table(spark, loans, loan_schema),
        bureau_balance=table(
            spark, statements, f"{statement_schema}, received_at timestamp"
        ),
        bureau_updates=table(spark, changes * 2, f"{change_schema}, {loan_schema}"),
        application_csv=table(
            spark, lines, "file_id long, line_no int, line_text string"
        ),
    )


def test_key_audit(spark, folder):
    assert rows(audit.key_audit(spark, folder)) == [
        ("application_test", 2, 0, 2, 0, 0, 1),
        ("application_train", 4, 0, 4, 0, 0, 1),
        ("bureau", 5, 0, 4, 1, 0, 2),
        ("bureau_balance", 7, 2, 3, 2, 1, 2),
    ]


def test_history_coverage(spark, folder):
    assert rows(audit.history_coverage(spark, folder)) == [
        ("application_test", "no_loans", 2, 1),
        ("application_train", "linked", 1, 1 / 4),
        ("application_train", "no_loans", 2, 2 / 4),
        ("application_train", "no_statements", 1, 1 / 4),
        ("bureau", "linked", 2, 2 / 5),
        ("bureau", "no_application", 1, 1 / 5),
        ("bureau", "no_statements", 1, 1 / 5),
        ("bureau", "null_key", 1, 1 / 5),
        ("bureau_balance", "linked", 4, 4 / 7),
        ("bureau_balance", "no_application", 1, 1 / 7),
        ("bureau_balance", "no_loan", 1, 1 / 7),
        ("bureau_balance", "null_key", 1, 1 / 7),
    ]


def test_column_roles(spark, folder):
    assert rows(
        audit.column_roles(spark, folder).where("table_name != 'bureau_balance'")
    ) == [
        ("application_test", "sk_id_curr", 1, "id", 0, 0, None, None),
        ("application_test", "tag", 2, "categorical", 0, 0, None, None),
        ("application_test", "x", 3, "numeric", 2, 1, None, None),
        ("application_train", "sk_id_curr", 1, "id", 0, 0, None, None),
        ("application_train", "tag", 3, "categorical", 1, 0.25, None, None),
        ("application_train", "target", 2, "label", 0, 0, 0, 1),
        ("application_train", "x", 4, "numeric", 2, 0.5, -1, 2),
        ("bureau", "amount", 3, "numeric", 1, 0.2, 1, 5),
        ("bureau", "disputed", 4, "ignored", 1, 0.2, None, None),
        ("bureau", "sk_id_bureau", 1, "id", 0, 0, None, None),
        ("bureau", "sk_id_curr", 2, "id", 1, 0.2, None, None),
    ]


def test_align_columns(spark, folder):
    assert rows(preparation.align_columns(spark, folder)) == [
        ("tag_", "indicator", 0, 1, False),
        ("tag_B", "indicator", 1, 0, False),
        ("tag_a", "indicator", 2, 1, True),
        ("x", "numeric", 2, 0, True),
    ]


def test_category_vocabulary(spark, folder):
    assert rows(audit.category_vocabulary(spark, folder)) == [
        ("application_test", "tag", "", 1, 1, 1 / 2),
        ("application_test", "tag", "a", 2, 1, 1 / 2),
        ("application_train", "tag", "B", 1, 1, 1 / 4),
        ("application_train", "tag", "a", 2, 2, 2 / 4),
        ("bureau_balance", "status", "OK", 1, 5, 5 / 7),
        ("bureau_balance", "status", "ok", 2, 1, 1 / 7),
    ]


def test_indicator_target_correlation(spark, folder):
    assert rows(correlations.indicator_target_correlation(spark, folder)) == [
        ("tag", "B", 1, 0, round(-1 / 3, 9)),
        ("tag", "a", 2, 0.5, round(1 / math.sqrt(3), 9)),
    ]


def test_csv_file_validation(spark, folder):
    assert rows(uploads.csv_file_validation(spark, folder)) == [
        (1, 3, "", True, 1, 1, 1, 1, 3),
        (2, 3, "", True, 0, 0, 0, 1, 1),
        (3, 2, "target,ext_source_3", False, 0, 0, 0, 0, 1),
    ]


def test_csv_type_inference(spark, folder):
    assert rows(uploads.csv_type_inference(spark, folder)) == [
        (1, 1, "sk_id_curr", 4, "bigint"),
        (1, 2, "target", 4, "string"),
        (1, 3, "ext_source_3", 2, "double"),
        (2, 1, "target", 2, "bigint"),
        (2, 2, "sk_id_curr", 1, "bigint"),
        (2, 3, "ext_source_3", 1, "double"),
        (3, 1, "sk_id_curr", 1, "bigint"),
        (3, 2, "Target", 0, "double"),
    ]


def test_upsert_applies_latest_change_and_breaks_ties_by_highest_id(spark, folder):
    assert rows(maintenance.loan_upsert(spark, folder)) == [
        (10, 3, None, None),
        (11, 2, None, None),
        (12, 4, 3.0, True),
        (51, 2, None, False),
    ]


def test_latest_accepted_upload_replaces_entire_record(spark, folder):
    latest = [row[:5] for row in rows(streams.stream_csv_ingest(spark, folder))]
    assert latest == [(1, 4, 2, 0, 7.0), (1, 8, 4, None, None), (2, 2, 1, 1, None)]


def test_statement_is_late_after_following_month_ends(spark, folder):
    assert rows(streams.stream_status_by_month(spark, folder)) == [
        (-1, "OK", 1, 1 / 2, 1),
        (-1, "ok", 1, 1 / 2, 1),
        (0, "OK", 3, 3 / 4, 1),
    ]
