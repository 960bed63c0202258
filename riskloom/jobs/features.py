"""Jobs that build and export the wide feature tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import measure_columns
from riskloom.incremental.statement_features import StatementFeatures
from riskloom.operators.column_summary import control_totals, union_table_reports
from riskloom.operators.history import history_features, loan_profile
from riskloom.operators.joins import left_join_profile
from riskloom.operators.projection import keep_columns, nan_to_null
from riskloom.operators.vectors import Features
from riskloom.operators.vocabulary import fit_vocabularies
from riskloom.schema import APPLICANT_ID
from riskloom.sources.csv_files import read_csv_verbatim, write_csv
from riskloom.sources.inputs import Inputs, Locations, union_applications
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import write_table


@dataclass(frozen=True)
class FeatureTable:
    """All applications with a ``split`` column, their source columns, then history features."""

    rows: DataFrame
    own_columns: dict[str, list[str]]

    @classmethod
    def build(cls, inputs: Inputs) -> FeatureTable:
        """Left-join history features to the applications. Those without loans get null features."""
        history_df = history_features(inputs.loans, inputs.statements)
        applications_df = union_applications(inputs.train, inputs.test)
        return cls.over(
            left_join_profile(applications_df, history_df, APPLICANT_ID), inputs
        )

    @classmethod
    def over(cls, df: DataFrame, inputs: Inputs) -> FeatureTable:
        """Wrap a DataFrame that holds the applications in ``inputs`` plus their features."""
        available_columns = set(df.columns)
        test_columns = [
            name for name in inputs.test.columns if name in available_columns
        ]
        return cls(df, {"train": inputs.train.columns, "test": test_columns})

    def history_columns(self) -> list[str]:
        """Return the loan category, loan statistic and client feature columns, in that order."""
        base_columns = {"split", *self.own_columns["train"], *self.own_columns["test"]}
        return [name for name in self.rows.columns if name not in base_columns]

    def wide(self, split: str) -> DataFrame:
        """Return the ``train`` or ``test`` split in wide format, one row per application."""
        columns = [*self.own_columns[split], *self.history_columns()]
        return keep_columns(self.rows.where(f"split = '{split}'"), columns)

    def long(self) -> DataFrame:
        """Unpivot to long format, one row per application and history feature."""
        keys = ("split", APPLICANT_ID)
        return Features.pack(self.rows, self.history_columns(), keys).long(*keys)

    def stored(self, path: str) -> FeatureTable:
        """Write the wide tables to partitions ``split=train`` and ``split=test`` and reload them."""
        spark = self.rows.sparkSession
        materialized = replace(self, rows=materialize(self.rows))
        tables = {
            f"{path}/split={split}": materialized.wide(split)
            for split in self.own_columns
        }
        run_concurrently(
            spark, [partial(write_table, df, dest) for dest, df in tables.items()]
        )
        stored_df = spark.read.schema(self.rows.schema).parquet(path)
        return replace(self, rows=keep_columns(stored_df, self.rows.columns))


def write_feature_table(
    spark: SparkSession, locations: Locations, output_dir: str
) -> FeatureTable:
    """Build the feature table and write it as Parquet to ``feature_table``."""
    return FeatureTable.build(Inputs.load(spark, locations)).stored(
        f"{output_dir}/feature_table"
    )


def export_feature_table(
    spark: SparkSession, locations: Locations, output_dir: str
) -> DataFrame:
    """Write ``train_bureau_raw`` and ``test_bureau_raw`` as CSV, overwriting existing output.

    Returns control totals per ``split`` and column, computed by reading the files back.
    """
    table = FeatureTable.build(Inputs.load(spark, locations))
    table = replace(table, rows=materialize(nan_to_null(table.rows)))

    def export_split(split: str) -> DataFrame:
        path = f"{output_dir}/{split}_bureau_raw"
        wide_df = table.wide(split)
        write_csv(wide_df, path)
        return read_csv_verbatim(spark, path, wide_df.schema)

    splits = list(table.own_columns)
    exported_dfs = run_concurrently(
        spark, [partial(export_split, split) for split in splits]
    )
    return union_table_reports(dict(zip(splits, exported_dfs)), control_totals, "split")


def refreshable_feature_table(inputs: Inputs, table_dir: str) -> StatementFeatures:
    """Return a persisted feature table that is updated incrementally from statement batches.

    The statements in ``inputs`` are not read; the first batch initializes the table.
    """
    [vocabulary] = fit_vocabularies(inputs.loans)
    loan_profile_df = loan_profile(
        inputs.loans, measure_columns(inputs.loans), vocabulary
    )
    applications_df = left_join_profile(
        union_applications(inputs.train, inputs.test), loan_profile_df, APPLICANT_ID
    )
    return StatementFeatures(
        applications_df.sparkSession, table_dir, applications_df, inputs.loans
    )
