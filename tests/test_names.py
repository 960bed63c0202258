"""Tests that arbitrary category strings round-trip as column names and SQL literals."""

from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions.columns import disambiguate_names, strip_case_suffix
from riskloom.functions.sql import constant_array, quote, text
from tests.odd_tables import EDGE_CASE_STRINGS

_NAMES_STRATEGY = st.lists(
    st.sampled_from(["a", "A", "__case1", "__case2", "__CASE2", "ß", "ss"])
)


@given(st.lists(_NAMES_STRATEGY.map("".join)))
def test_disambiguated_names_are_case_insensitively_unique_and_reversible(names):
    columns = disambiguate_names(names)
    assert len({column.lower() for column in columns}) == len(names)
    assert [strip_case_suffix(column) for column in columns] == names


def test_only_later_case_variants_are_renamed():
    assert disambiguate_names(["OK", "L1", "ok"]) == ["OK", "L1", "ok__case2"]


def test_literals_and_column_names_preserve_special_characters(spark):
    columns = disambiguate_names(f"c_{value}" for value in EDGE_CASE_STRINGS)
    wide_df = spark.range(1).selectExpr(*map(text, EDGE_CASE_STRINGS)).toDF(*columns)
    assert list(wide_df.selectExpr(*map(quote, columns)).first()) == EDGE_CASE_STRINGS
    assert (
        spark.range(1)
        .selectExpr(constant_array(EDGE_CASE_STRINGS, "string"))
        .first()[0]
        == EDGE_CASE_STRINGS
    )


def test_constant_arrays_preserve_double_precision(spark):
    values = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    assert (
        spark.range(1).selectExpr(constant_array(values, "double")).first()[0] == values
    )
