"""Ingest raw CSV files into typed tables so downstream jobs do not have to parse them again."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.concurrency import run_concurrently
from riskloom.errors import InputError, MissingInputError
from riskloom.operators.column_summary import control_totals, union_table_reports
from riskloom.schema import REQUIRED_COLUMNS, UPLOADS
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv
from riskloom.sources.inputs import INPUT_NAMES, Locations
from riskloom.sources.scratch import cached
from riskloom.sources.tables import read_input, normalize_required_columns, write_table
from riskloom.sources.uploads import parse_uploads


def load_csv_inputs(
    spark: SparkSession,
    locations: Locations,
    output_dir: str,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Write the four CSV inputs as Parquet under their standard names, overwriting existing tables.

    The schema is inferred for any table missing from ``schemas``. All headers are validated before
    anything is written. Returns control totals per table and column, from the written tables.
    """

    def read_and_validate(name: str, path: str) -> DataFrame:
        if not files.exists(spark, path):
            raise MissingInputError(f"{name}: there is no file or folder {path}")
        if any(
            files.contains(spark, f"{output_dir}/{table}", path)
            for table in INPUT_NAMES
        ):
            raise InputError(
                f"writing the tables to {output_dir} would overwrite the input {path}"
            )
        df = read_csv(spark, path, (schemas or {}).get(name))
        return normalize_required_columns(
            df, REQUIRED_COLUMNS[name], f"{name} ({path})"
        )

    dfs = run_concurrently(
        spark,
        [partial(read_and_validate, *entry) for entry in zip(INPUT_NAMES, locations)],
    )
    writes = [
        partial(write_table, df, f"{output_dir}/{name}")
        for name, df in zip(INPUT_NAMES, dfs)
    ]
    return union_table_reports(
        dict(zip(INPUT_NAMES, run_concurrently(spark, writes))), control_totals
    )


def load_uploads(
    spark: SparkSession, uploads_location: str, output_dir: str
) -> DataFrame:
    """Write parsed upload records to ``uploaded_applications`` and rejects to ``quarantine``."""
    parsed = parse_uploads(read_input(spark, uploads_location, UPLOADS))
    with cached(parsed.lines):
        write_table(parsed.rejects(), f"{output_dir}/quarantine")
        return write_table(parsed.records(), f"{output_dir}/uploaded_applications")
