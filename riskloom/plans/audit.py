"""Data quality queries that profile the inputs and check the assumptions other jobs rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import text
from riskloom.models.data import encode_applications, stage_shapes
from riskloom.models.layout import FeatureLayout
from riskloom.operators import column_summary
from riskloom.operators.key_checks import audit_keys, join_coverage
from riskloom.operators.projection import union_all
from riskloom.operators.vocabulary import category_frequencies
from riskloom.schema import APPLICANT_ID, LOAN_ID, LOANS, STATEMENTS, TEST, TRAIN
from riskloom.sources.inputs import Inputs

EXPECTED_KEYS = {
    TRAIN: [APPLICANT_ID],
    TEST: [APPLICANT_ID],
    LOANS: [LOAN_ID],
    STATEMENTS: [LOAN_ID, "month_offset"],
}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns after each stage to detect dropped or duplicated applications."""
    inputs = Inputs.from_folder(spark, data_dir)
    layout = FeatureLayout.fit(inputs)
    vectors = encode_applications(inputs, layout).rows
    long_df = vectors.selectExpr(
        "split", "posexplode_outer(features) AS (position, value)"
    )
    count_exprs = F.count("*").alias("n_rows"), F.count("value").alias("n_values")
    counts = long_df.groupBy("split", "position").agg(*count_exprs).collect()
    n_fitted_features = sum(row.split == "train" and row.n_values > 0 for row in counts)
    return stage_shapes(
        inputs, layout, {row.split: row.n_rows for row in counts}, n_fitted_features
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input column's role in feature engineering, missing rate and range."""
    tables = Inputs.from_folder(spark, data_dir).by_name()
    return column_summary.union_table_reports(tables, column_summary.column_roles)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's cardinality to predict output width and find constants."""
    tables = Inputs.from_folder(spark, data_dir).by_name()
    return column_summary.union_table_reports(tables, column_summary.distinct_estimates)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories of every string column with their frequencies."""
    return category_frequencies(Inputs.from_folder(spark, data_dir).by_name())


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each input table."""
    return union_all(
        audit_keys(table, EXPECTED_KEYS[name]).selectExpr(
            f"{text(name)} AS table_name", "*"
        )
        for name, table in Inputs.from_folder(spark, data_dir).by_name().items()
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage: applications with history, and unmatched loans and statements."""
    return join_coverage(Inputs.from_folder(spark, data_dir))
