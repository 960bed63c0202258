"""Locating, reading and writing whole tables."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.functions.columns import require_columns
from riskloom.schema import REQUIRED_COLUMNS
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv

CATALOG_PREFIX = "table:"
_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table in a folder: ``name.parquet``, ``name.csv`` or ``name``."""
    for suffix in (".parquet", *_CSV_SUFFIXES, ""):
        path = f"{folder}/{name}{suffix}"
        if files.exists(spark, path):
            return path
    raise MissingInputError(f"{folder} holds no {name}, neither as Parquet nor as CSV")


def read_input(
    spark: SparkSession,
    location: str,
    name: str,
    also_required: Sequence[str] = (),
    csv_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table and validate that its required columns are present.

    ``location`` is a Parquet or CSV file, folder or glob, or ``table:NAME`` for a catalog table.
    CSV column types are inferred unless specified in ``csv_types``.
    """
    df = _read_location(spark, location, name, csv_types)
    required = (*REQUIRED_COLUMNS[name], *also_required)
    return normalize_required_columns(df, required, f"{name} ({location})")


def normalize_required_columns(
    table: DataFrame, required: Sequence[str], table_name: str
) -> DataFrame:
    """Validate required columns case-insensitively and rename them to the expected case."""
    canonical_names = {
        column.lower(): column for column in required if column not in table.columns
    }
    if canonical_names:
        table = table.toDF(
            *(canonical_names.get(column.lower(), column) for column in table.columns)
        )
    require_columns(table, required, table_name)
    return table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a folder."""
    return read_input(spark, resolve_table_path(spark, folder, name), name)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any existing output, and read it back."""
    table.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    # Restore the original column order, since Spark puts partition columns last.
    return stored_df.to(StructType([stored_df.schema[name] for name in table.columns]))


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame, e.g. one row per feature, that is inlined in the query plan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_location(
    spark: SparkSession, location: str, name: str, csv_types: Mapping[str, str] | None
) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        identifier = location.removeprefix(CATALOG_PREFIX)
        if not spark.catalog.tableExists(identifier):
            raise MissingInputError(f"{name}: the catalog has no table {identifier}")
        return spark.table(identifier)
    if not files.find_last_glob_match(spark, location):
        raise MissingInputError(f"{name}: there is no file or folder {location}")
    if location.lower().endswith(_CSV_SUFFIXES) or files.find_last_glob_match(
        spark, f"{location}/*.csv*"
    ):
        return read_csv(spark, location, known_types=csv_types)
    return spark.read.parquet(location)
