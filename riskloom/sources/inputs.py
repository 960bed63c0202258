"""The four input tables used to build features and models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.columns import is_numeric
from riskloom.functions.sql import quote
from riskloom.schema import LABEL, LOANS, STATEMENTS, TEST, TRAIN
from riskloom.sources.tables import resolve_table_path, read_input

INPUT_NAMES = (TRAIN, TEST, LOANS, STATEMENTS)


class Locations(NamedTuple):
    """Input table locations: Parquet or CSV paths, or ``table:NAME`` for catalog tables."""

    train: str
    test: str
    loans: str
    statements: str

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Locations:
        """Resolve the paths of all four tables in a folder by their standard names."""
        return cls(*(resolve_table_path(spark, folder, name) for name in INPUT_NAMES))


@dataclass(frozen=True)
class Inputs:
    """Labeled and unlabeled applications, previous loans, and their monthly statements."""

    train: DataFrame
    test: DataFrame
    loans: DataFrame
    statements: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, locations: Locations) -> Inputs:
        """Read the tables, failing on a missing input, key column or label."""
        read_tasks = [
            partial(read_input, spark, *args) for args in zip(locations, INPUT_NAMES)
        ]
        return cls(*run_concurrently(spark, read_tasks))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Inputs:
        """Read the tables from a folder by their standard names."""
        return cls.load(spark, Locations.in_folder(spark, folder))

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by their standard table names."""
        return dict(
            zip(INPUT_NAMES, (self.train, self.test, self.loans, self.statements))
        )


def union_applications(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test applications, adding a leading ``split`` column.

    Downstream joins then run once instead of twice. Test rows have a null label. Columns with
    incompatible types, e.g. when one is empty in one of two CSV files, are cast to string.
    """
    test_df = test_df.drop(LABEL)
    test_fields = {field.name: field for field in test_df.schema}
    string_casts = {}
    for field in train_df.schema:
        test_field = test_fields.get(field.name, field)
        if field.dataType != test_field.dataType and not (
            is_numeric(field) and is_numeric(test_field)
        ):
            string_casts[field.name] = F.expr(f"string({quote(field.name)})")
    if string_casts:
        train_df, test_df = train_df.withColumns(string_casts), test_df.withColumns(
            string_casts
        )
    return train_df.selectExpr("'train' AS split", "*").unionByName(
        test_df.selectExpr("'test' AS split", "*"), allowMissingColumns=True
    )
