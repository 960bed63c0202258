"""Tests for profiles and the feature table, using cases small enough to verify by hand."""

import math
from dataclasses import replace

import pytest

from riskloom.errors import InputError, MissingColumnError
from riskloom.jobs.features import FeatureTable
from riskloom.operators import profiles
from riskloom.operators.encoding import one_hot
from riskloom.operators.history import (
    HistoryLayout,
    history_features,
    loan_history,
    statement_profile,
)
from riskloom.operators.projection import drop_columns
from riskloom.operators.vocabulary import MAX_CATEGORIES, fit_vocabularies
from riskloom.plans.preparation import assemble_features, one_hot_encode
from riskloom.plans.profiles import monthly_category_profile
from riskloom.sources.inputs import Inputs
from tests.helpers import rows, table, write_tables


@pytest.fixture(scope="module")
def inputs(spark) -> Inputs:
    """Applicant 1 has three loans, 2 has one without statements, and 3 has none."""
    loans = [(1, 10, 100.0, "Active"), (1, 11, 300.0, "Closed"), (1, 12, None, None)]
    statements = [
        (10, 0, "C"),
        (10, -1, "C"),
        (10, -2, "0"),
        (11, -5, None),
        (99, -1, "X"),
    ]
    train = [("x", 1, 0), ("y", 2, 1), ("x", 3, 0)]
    return Inputs(
        table(spark, train, "tag string, sk_id_curr long, target int"),
        table(spark, [("z", 1)], "tag string, sk_id_curr long"),
        table(
            spark,
            [*loans, (2, 20, math.nan, "Active")],
            "sk_id_curr long, sk_id_bureau long, amount double, state string",
        ),
        table(spark, statements, "sk_id_bureau long, month int, status string"),
    )


def test_feature_table_distinguishes_zero_from_null(inputs):
    train = (
        FeatureTable.build(inputs)
        .wide("train")
        .orderBy("sk_id_curr")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "bureau_state_Active_count": [1, 1, None],
        "bureau_state_Active_count_norm": [1 / 3, 1, None],
        "bureau_amount_count": [2, 0, None],
        "bureau_amount_mean": [200, None, None],
        "bureau_amount_max": [300, None, None],
        "bureau_amount_min": [100, None, None],
        "bureau_amount_sum": [400, 0, None],
        "client_bureau_balance_month_count_sum": [4, 0, None],
        "client_bureau_balance_month_mean_count": [2, 0, None],
        "client_bureau_balance_month_mean_mean": [-3, None, None],
        "client_bureau_balance_month_mean_sum": [-6, 0, None],
        "client_bureau_balance_status_C_count_norm_mean": [1 / 3, None, None],
        "client_bureau_balance_status_X_count_max": [0, None, None],
    }
    assert {name: train[name] for name in expected} == expected


def test_wide_tables_have_application_columns_then_shared_history_columns(
    inputs, tmp_path
):
    feature_table = FeatureTable.build(inputs).stored(str(tmp_path))
    history_cols = feature_table.history_columns()
    assert feature_table.wide("train").columns == inputs.train.columns + history_cols
    assert feature_table.wide("test").columns == inputs.test.columns + history_cols
    assert len(history_cols) == 64
    assert [history_cols[0], history_cols[4], history_cols[9]] == [
        "bureau_state_Active_count",
        "bureau_amount_count",
        "client_bureau_balance_month_count_count",
    ]
    assert (
        feature_table.wide("train").count(),
        feature_table.wide("test").count(),
    ) == (3, 1)
    test_partition_df = inputs.test.sparkSession.read.parquet(f"{tmp_path}/split=test")
    assert test_partition_df.columns == inputs.test.columns + history_cols


def test_history_of_empty_tables_has_only_numeric_features(inputs):
    history = history_features(inputs.loans.limit(0), inputs.statements.limit(0))
    assert (history.count(), len(history.columns)) == (0, 1 + 5 + 25)


def test_loan_history_preserves_duplicate_loan_rows(inputs):
    loans = inputs.loans.selectExpr("*", "explode(sequence(10, sk_id_bureau))")
    per_loan = statement_profile(inputs.statements)
    expected = loans.select("sk_id_bureau", "sk_id_curr").join(
        per_loan, "sk_id_bureau", "left"
    )
    assert rows(loan_history(loans, per_loan, run_length=3)) == rows(expected)


def test_fitted_layout_requires_source_columns(inputs):
    layout = HistoryLayout.fit(inputs.loans, inputs.statements)
    with pytest.raises(MissingColumnError, match="status"):
        history_features(inputs.loans, inputs.statements.drop("status"), layout)


def test_numeric_profile_skips_nan_null_keys_ids_and_booleans(spark):
    records = [(1, 5, 1.0, True), (1, 6, math.nan, False), (None, 7, 9.0, True)]
    df = table(spark, records, "k int, SK_ID_OTHER int, x double, b boolean")
    profile = profiles.numeric_profile(df, "k", "p")
    assert profile.columns == ["k", *(f"p_x_{name}" for name in profiles.STATISTICS)]
    assert rows(profile) == [(1, 1, 1.0, 1.0, 1.0, 1.0)]


def test_category_share_denominator_includes_nulls(spark):
    df = table(spark, [("k", c) for c in ("a", None, "b", "a")], "key string, c string")
    assert rows(profiles.category_profile(df, "key", "p")) == [("k", 2, 0.5, 1, 0.25)]
    sparse_rows = rows(profiles.sparse_category_profile(df, "key"))
    assert sparse_rows == [("k", "c", "a", 2, 0.5), ("k", "c", "b", 1, 0.25)]


def test_category_profile_without_string_columns_returns_distinct_keys(spark):
    df = table(spark, [(1, 2), (1, 3)], "k int, x int")
    assert rows(profiles.category_profile(df, "k", "p")) == [(1,)]


def test_one_hot_encodes_only_categories_in_both_splits(spark):
    train = table(spark, [(1, "a"), (2, "b"), (3, None)], "id int, c string")
    test = table(spark, [(4, "b"), (5, "z")], "id int, c string")
    [vocabulary] = fit_vocabularies((train, test))
    assert one_hot(train, vocabulary).columns == ["id", "c_b"]
    assert rows(one_hot(train.union(test), vocabulary)) == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 0),
    ]


def test_exceeding_category_limit_raises_instead_of_truncating(spark):
    df = spark.range(30).selectExpr("string(id % 2) AS flag", "string(id) AS free_text")
    with pytest.raises(InputError, match="free_text has 30"):
        fit_vocabularies(df, limit=20)


def test_category_limit_ignores_train_only_categories(spark, inputs, tmp_path):
    train = spark.range(MAX_CATEGORIES + 5).selectExpr(
        "if(id < 2, 'z', string(id)) AS tag",
        "id AS sk_id_curr",
        "int(id % 2) AS target",
    )
    data_dir = write_tables(tmp_path, **replace(inputs, train=train).by_name())
    nonzero_df = (
        one_hot_encode(spark, data_dir).where("value = 1").drop("column_name", "value")
    )
    assert rows(nonzero_df) == [("test", 1, "z"), ("train", 0, "z"), ("train", 1, "z")]
    vectors = assemble_features(spark, data_dir)
    names = vectors.schema["features"].metadata["names"]
    assert [name for name in names if name.startswith("tag")] == ["tag_z"]
    assert vectors.count() == MAX_CATEGORIES + 6


def test_long_format_profile_has_no_category_limit(spark, tmp_path):
    count = MAX_CATEGORIES + 1
    statements = [(1, str(n)) for n in range(count)] + [
        (2, "7"),
        (2, None),
        (None, "loose"),
    ]
    df = table(spark, statements, "sk_id_bureau long, status string")
    profile = rows(
        monthly_category_profile(spark, write_tables(tmp_path, bureau_balance=df))
    )
    assert len(profile) == 2 * (count + 1)
    expected_nonzero = [(1, str(n), 1, 1 / count) for n in range(count)] + [
        (2, "7", 1, 0.5)
    ]
    assert [row for row in profile if row[2:] != (0, 0)] == sorted(expected_nonzero)


def test_drop_columns_rejects_unknown_column(inputs):
    assert drop_columns(inputs.train, ["target", "tag"]).columns == ["sk_id_curr"]
    with pytest.raises(MissingColumnError, match="tags"):
        drop_columns(inputs.train, ["target", "tags"])
