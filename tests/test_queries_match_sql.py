"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import importlib
import importlib.util

import pytest

from riskloom.operators.joins import lookup_join
from riskloom.plans.catalog import all_queries
from tests.compare import assert_same_rows, run_sql


def _get_reference_sql(query) -> str | None:
    module = f"{query.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query.__name__.upper(), None)


QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if _get_reference_sql(query)
]


def _assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(data_dir, _get_reference_sql(query))
    )


def test_only_model_and_approximate_queries_lack_reference_sql():
    training = {
        name for name, query in QUERIES.items() if query.__module__.endswith("training")
    }
    approximate = {name for name in QUERIES if name.startswith("approx_")}
    scoring = {"stream_application_scoring", "prediction_refresh"}
    assert QUERIES.keys() - QUERIES_WITH_SQL == training | scoring | approximate


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["csv_scan", "stream_csv_ingest", "loan_profile_refresh"]
)
def test_query_matches_sql_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup_join, "__defaults__", (0,))
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "feature_table",
        "assemble_features",
        "correlation_report",
        "csv_scan",
        "loan_upsert",
    ],
)
def test_query_matches_sql_on_sample_tables(spark, small_dir, name):
    _assert_query_matches_sql(spark, name, small_dir)
