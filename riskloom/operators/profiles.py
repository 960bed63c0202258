"""Per-key aggregations (profiles) of numeric and categorical columns.

Numeric columns produce a count, mean, max, min and sum; each category produces a count and its
share of the key's rows. Every statistic is partially aggregated before the shuffle, so even a
heavily skewed key shuffles just one row per input partition. Categories are counted in long format
first, so the per-category expressions run on the aggregated counts rather than on every input row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import disambiguate_names
from riskloom.functions.sql import Formula, number, quote, text
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordered import running_totals
from riskloom.operators.projection import (
    drop_id_columns,
    select_categorical,
    select_numeric,
    unpivot_expressions,
)
from riskloom.operators.vocabulary import (
    Vocabulary,
    unpivot_categories,
    entries,
    fit_vocabularies,
)
from riskloom.sources.scratch import materialize

STATISTICS = ("count", "mean", "max", "min", "sum")

# Maps each partial aggregate to the SQL function that merges it.
_MERGE_FUNCTIONS = {"count": "sum", "max": "max", "min": "min", "sum": "sum"}


@dataclass(frozen=True)
class AggregateExprs:
    """SQL expressions for the four aggregates used to derive a numeric column's statistics."""

    count: str
    max: str
    min: str
    sum: str

    @classmethod
    def of_values(cls, column: str) -> AggregateExprs:
        """Build expressions that aggregate the column's non-missing values."""
        value = number(column)
        return cls(f"count({value})", f"max({value})", f"min({value})", f"sum({value})")

    @classmethod
    def of_subtotals(cls, column: str) -> AggregateExprs:
        """Build expressions that merge the output of :func:`compute_partial_aggregates`."""
        return cls(
            **{
                k: f"{merge}({quote(f'{column}_{k}')})"
                for k, merge in _MERGE_FUNCTIONS.items()
            }
        )


def compute_partial_aggregates(
    table: DataFrame,
    group_cols: Sequence[str],
    numeric_cols: Sequence[str],
    merge: bool = False,
) -> DataFrame:
    """Compute ``n_rows`` and each numeric column's count, max, min and sum per group.

    With ``merge``, the input is treated as partial aggregates to be merged.
    """
    build_exprs = AggregateExprs.of_subtotals if merge else AggregateExprs.of_values
    agg_exprs = (
        F.expr(f"{sql} AS {quote(f'{column}_{statistic}')}")
        for column in numeric_cols
        for statistic, sql in asdict(build_exprs(column)).items()
    )
    n_rows = F.sum("n_rows") if merge else F.count("*")
    return table.groupBy(*map(quote, group_cols)).agg(
        n_rows.alias("n_rows"), *agg_exprs
    )


def numeric_formulas(
    columns: Sequence[str],
    prefix: str,
    build_exprs: Callable[[str], AggregateExprs] = AggregateExprs.of_values,
) -> list[Formula]:
    """Build a ``{prefix}_{column}_{statistic}`` formula for each column and statistic.

    If a group has no values, its count and sum are 0 and the other statistics are null.
    """
    formulas = []
    for column in columns:
        aggs = build_exprs(column)
        statistics = {
            "count": aggs.count,
            "mean": f"try_divide({aggs.sum}, {aggs.count})",
            "max": aggs.max,
            "min": aggs.min,
            "sum": f"coalesce({aggs.sum}, 0D)",
        }
        formulas += [
            Formula(f"{prefix}_{column}_{name}", statistics[name])
            for name in STATISTICS
        ]
    return formulas


def category_formulas(
    vocabulary: Vocabulary, prefix: str, weight_col: str | None = None
) -> list[Formula]:
    """Build the ``{prefix}_{column}_{category}_count`` and ``_count_norm`` formulas.

    The normalized count divides by all of the key's rows, including those where the column is
    null. For pre-aggregated input, ``weight_col`` names the column holding the row counts.
    """
    total_rows = f"sum({weight_col})" if weight_col else "count(1)"
    formulas = []
    for column, category in entries(vocabulary):
        name = f"{prefix}_{column}_{category}_count"
        matches = f"{quote(column)} = {text(category)}"
        count = (
            f"sum(if({matches}, {weight_col}, 0))"
            if weight_col
            else f"count(if({matches}, 1, NULL))"
        )
        formulas += [
            Formula(name, count),
            Formula(f"{name}_norm", f"{count} / {total_rows}"),
        ]
    return formulas


def aggregate(table: DataFrame, key: str, formulas: Sequence[Formula]) -> DataFrame:
    """Evaluate aggregate formulas for every non-null key in a single shuffle."""
    non_null_df = table.where(f"{quote(key)} IS NOT NULL")
    if not formulas:
        return non_null_df.selectExpr(quote(key)).distinct()
    agg_exprs = (
        F.expr(f"{formula.sql} AS _{index}") for index, formula in enumerate(formulas)
    )
    profile = non_null_df.groupBy(F.expr(quote(key))).agg(*agg_exprs)
    return profile.toDF(key, *disambiguate_names(f.name for f in formulas))


def numeric_profile(table: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute the count, mean, max, min and sum of every non-ID numeric column per key."""
    numeric_df = select_numeric(drop_id_columns(table, key), key)
    return aggregate(numeric_df, key, numeric_formulas(numeric_df.columns[1:], prefix))


def numeric_profile_rows(table: DataFrame, key: str) -> DataFrame:
    """Return the numeric profile in long format for reporting, one row per key and column."""
    numeric_df = select_numeric(drop_id_columns(table, key), key)
    profile = numeric_profile(numeric_df, key, "profile")
    columns = [quote(name) for name in profile.columns[1:]]
    by_statistic = {
        name: columns[i :: len(STATISTICS)] for i, name in enumerate(STATISTICS)
    }
    outputs = {
        "column_name string": [text(name) for name in numeric_df.columns[1:]],
        "n_values bigint": by_statistic.pop("count"),
        **{f"{name}_value double": values for name, values in by_statistic.items()},
    }
    return unpivot_expressions(profile, [key], outputs)


def category_profile(
    table: DataFrame, key: str, prefix: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Compute each category's count and share per key, fitting a vocabulary if none is given."""
    categorical_df = select_categorical(table, key)
    if vocabulary is None:
        [vocabulary] = fit_vocabularies(categorical_df.drop(key))
    counts = compute_partial_aggregates(categorical_df, categorical_df.columns, [])
    return aggregate(counts, key, category_formulas(vocabulary, prefix, "n_rows"))


def category_profile_rows(table: DataFrame, key: str) -> DataFrame:
    """Return the category profile with one row per key and category, including zero counts.

    Categories are indexed on the executors and only their count is collected to the driver, so
    there is no cardinality limit.
    """
    entry_cols = ["column_name", "category"]
    long_df = unpivot_categories(table, [key])
    counts = materialize(long_df.groupBy(key, *entry_cols).agg(F.expr("count(*) AS n")))
    categories = counts.select(*entry_cols).dropna().distinct()
    categories = categories.selectExpr(
        "*", "struct(*) AS entry", "0 AS everything", "1 AS entries"
    )
    indexed_df = running_totals(categories, ["everything"], "entry", ["entries"])
    vocabulary = materialize(
        indexed_df.selectExpr(*entry_cols, "int(entries_so_far) - 1 AS place")
    )

    column_totals = (
        counts.where(f"{quote(key)} IS NOT NULL").groupBy(key, "column_name").sum("n")
    )
    row_counts = column_totals.groupBy(key).agg(F.max("sum(n)").alias("n_rows"))
    index_expr = (
        f"posexplode(array_repeat(0, {vocabulary.count()})) AS (place, nothing)"
    )
    grid = lookup_join(
        row_counts.selectExpr("*", index_expr), vocabulary, "place", "inner", key
    )
    return grid.join(counts, [key, *entry_cols], "left").selectExpr(
        key,
        *entry_cols,
        "coalesce(n, 0) AS category_count",
        "coalesce(n, 0) / n_rows AS count_norm",
    )


def sparse_category_profile(table: DataFrame, key: str) -> DataFrame:
    """Like :func:`category_profile_rows`, but omit zero counts so no vocabulary is needed."""
    long_df = unpivot_categories(table.where(f"{quote(key)} IS NOT NULL"), [key])
    counts = long_df.groupBy(*long_df.columns).agg(F.expr("count(*) AS category_count"))
    total_rows = f"sum(category_count) OVER (PARTITION BY {quote(key)}, column_name)"
    shares = counts.withColumn("count_norm", F.expr(f"category_count / {total_rows}"))
    return shares.where("category IS NOT NULL")
