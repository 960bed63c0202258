"""One-hot encoding and column alignment for separately encoded tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    category_columns,
    disambiguate_names,
    feature_columns,
)
from riskloom.functions.sql import Formula, constant_array, quote, text
from riskloom.operators.projection import unpivot_expressions, union_all
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import Vocabulary, unpivot_categories, entries


def indicator_formulas(vocabulary: Vocabulary) -> list[Formula]:
    """Build ``{column}_{category}`` indicators that are 1 on an exact match and 0 otherwise."""
    return [
        Formula(
            f"{column}_{category}", f"int(string({quote(column)}) <=> {text(category)})"
        )
        for column, category in entries(vocabulary)
    ]


def one_hot(
    df: DataFrame, vocabulary: Vocabulary, passthrough: Collection[str] = ()
) -> DataFrame:
    """Replace string columns with the vocabulary's indicators, appended after the other columns.

    No level is dropped as a baseline. Null and unknown values give 0 in all indicators.
    Non-string columns and string columns listed in ``passthrough`` are retained.
    """
    encoded_columns = set(category_columns(df)).difference(passthrough)
    retained = [
        Formula(name, quote(name)) for name in df.columns if name not in encoded_columns
    ]
    formulas = [*retained, *indicator_formulas(vocabulary)]
    encoded = df.selectExpr(*(formula.sql for formula in formulas))
    return encoded.toDF(*disambiguate_names(formula.name for formula in formulas))


def unpivot_indicators(
    encoded: DataFrame, vocabulary: Vocabulary, id_columns: Collection[str]
) -> DataFrame:
    """Unpivot the output of :func:`one_hot` to one row per input row and indicator."""
    indicators = entries(vocabulary)
    indicator_columns = encoded.columns[len(encoded.columns) - len(indicators) :]
    outputs = {
        "column_name string": [text(column) for column, _ in indicators],
        "category string": [text(category) for _, category in indicators],
        "value int": [quote(name) for name in indicator_columns],
    }
    return unpivot_expressions(encoded, list(id_columns), outputs)


def unseen_count_sql(vocabulary: Vocabulary) -> str:
    """Build SQL that counts the out-of-vocabulary values in each row."""
    unseen_flags = (
        f"int(array_contains({constant_array(categories, 'string')}, string({quote(column)})) IS FALSE)"
        for column, categories in vocabulary.items()
    )
    return " + ".join(["0", *unseen_flags])


def alignment_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """List the columns produced by encoding each table separately, and flag those in both.

    ``n_train`` and ``n_test`` count the rows that match the category or have a non-null number.
    """
    feature_counts = []
    for is_train, df in ((True, train), (False, test)):
        numeric_features = Features.pack(df, feature_columns(df))
        non_null_counts = (
            numeric_features.observations()
            .groupBy("position")
            .agg(F.expr("count(value) AS n"))
        )
        categories = unpivot_categories(df).where("category IS NOT NULL")
        category_counts = categories.groupBy("column_name", "category").agg(
            F.expr("count(*) AS n")
        )
        split_flag = f"{is_train} AS is_train"
        feature_counts += [
            numeric_features.named(non_null_counts).selectExpr(
                "feature", "'numeric' AS origin", split_flag, "n"
            ),
            category_counts.selectExpr(
                "concat(column_name, '_', category) AS feature",
                "'indicator' AS origin",
                split_flag,
                "n",
            ),
        ]
    return (
        union_all(feature_counts)
        .groupBy("feature", "origin")
        .agg(
            F.expr("sum(if(is_train, n, 0)) AS n_train"),
            F.expr("sum(if(is_train, 0, n)) AS n_test"),
            F.expr("bool_or(is_train) AND bool_or(NOT is_train) AS kept"),
        )
    )
