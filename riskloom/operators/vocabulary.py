"""Vocabularies of string columns, which determine the output columns of profiles and encodings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.columns import category_columns
from riskloom.functions.sql import quote, text
from riskloom.operators.ordered import running_totals
from riskloom.operators.projection import union_all

# Maps each string column, in schema order, to its categories sorted by code point.
Vocabulary = dict[str, list[str]]

# Wide tables have at least one column per category, and Spark cannot plan them much wider than
# this. Long-format results have no limit, since their categories are never collected.
MAX_CATEGORIES = 10_000
MAX_CATEGORIES_SETTING = "spark.riskloom.maxWideCategories"


def unpivot_categories(table: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the string columns into rows of ``keep_cols``, ``column_name`` and ``category``."""
    columns = [name for name in category_columns(table) if name not in keep_cols]
    if not columns:
        null_exprs = ("string(NULL) AS column_name", "string(NULL) AS category")
        return table.selectExpr(*keep_cols, *null_exprs).limit(0)
    pairs = ", ".join(f"{text(name)}, {quote(name)}" for name in columns)
    return table.selectExpr(
        *keep_cols, f"stack({len(columns)}, {pairs}) AS (column_name, category)"
    )


def fit_vocabularies(
    *sources: DataFrame | tuple[DataFrame, ...], limit: int | None = None
) -> list[Vocabulary]:
    """Fit a vocabulary for each source in a single query that reads only string columns.

    For a tuple of tables, only the per-column intersection of their categories is collected.
    Vocabularies are never truncated: more than ``limit`` categories in one source raises
    ``InputError``, which usually means the inputs include a free-text or ID column. The limit
    defaults to the session's ``spark.riskloom.maxWideCategories``.
    """
    vocabularies: list[Vocabulary] = []
    slots: list[tuple[str, list[str]]] = []
    scans = []
    for source in sources:
        tables = source if isinstance(source, tuple) else (source,)
        first_cols, *other_cols = map(category_columns, tables)
        vocabularies.append(
            {
                name: []
                for name in first_cols
                if all(name in cols for cols in other_cols)
            }
        )
        if columns := list(vocabularies[-1]):
            distinct_dfs = (
                _unpivot_indexed_categories(table, columns, len(slots)).distinct()
                for table in tables
            )
            scans.append(reduce(DataFrame.intersect, distinct_dfs))
            slots += vocabularies[-1].items()
    if not scans:
        return vocabularies
    categories = union_all(scans).where("category IS NOT NULL")
    limit = limit or int(
        categories.sparkSession.conf.get(MAX_CATEGORIES_SETTING, str(MAX_CATEGORIES))
    )
    for slot, category in sorted(categories.limit(limit * len(scans) + 1).collect()):
        slots[slot][1].append(category)
    if any(len(entries(vocabulary)) > limit for vocabulary in vocabularies):
        slot, count = (
            categories.groupBy("slot").count().orderBy(F.desc("count")).first()
        )
        raise InputError(
            f"more than {limit} categories cannot be made columns; {slots[slot][0]} has {count}. "
            f"Drop that column or raise {MAX_CATEGORIES_SETTING}"
        )
    return vocabularies


def _unpivot_indexed_categories(
    table: DataFrame, columns: list[str], first_slot: int
) -> DataFrame:
    """Like :func:`unpivot_categories`, but identify columns by index for cheaper grouping."""
    if len(columns) == 1:
        return table.selectExpr(
            f"{first_slot} AS slot", f"{quote(columns[0])} AS category"
        )
    pairs = ", ".join(
        f"{slot}, {quote(name)}" for slot, name in enumerate(columns, first_slot)
    )
    return table.selectExpr(f"stack({len(columns)}, {pairs}) AS (slot, category)")


def entries(vocabulary: Vocabulary) -> list[tuple[str, str]]:
    """Return all (column, category) pairs in output column order."""
    return [
        (column, category)
        for column, values in vocabulary.items()
        for category in values
    ]


def category_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each category's ordinal, row count and share within its table and column.

    Nothing is collected to the driver, so this also works for columns whose cardinality is too
    high to encode.
    """
    group_cols = ["table_name", "column_name"]
    long_df = union_all(
        unpivot_categories(table).selectExpr(f"{text(name)} AS table_name", "*")
        for name, table in tables.items()
    )
    counts = long_df.groupBy(*group_cols, "category").agg(F.expr("count(*) AS n_rows"))
    counts = counts.withColumn("categories", F.expr("int(category IS NOT NULL)"))
    ranked_df = running_totals(counts, group_cols, "category", ["categories", "n_rows"])
    return ranked_df.where("category IS NOT NULL").selectExpr(
        *group_cols,
        "category",
        "int(categories_so_far) AS ordinal",
        "n_rows",
        "n_rows / n_rows_total AS share",
    )
