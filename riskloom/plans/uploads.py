"""Queries over the CSV files uploaded by branches."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.loading import load_uploads
from riskloom.plans.common import resolve_output_folder
from riskloom.schema import UPLOADS
from riskloom.sources.tables import resolve_table_path, read_table
from riskloom.sources.uploads import infer_column_types, validate_files


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return typed records from valid uploads and quarantine rejected lines and files."""
    return load_uploads(
        spark,
        resolve_table_path(spark, data_dir, UPLOADS),
        resolve_output_folder(spark, output),
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload from all of its values."""
    return infer_column_types(read_table(spark, data_dir, UPLOADS))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's missing required columns and its line counts by line type."""
    return validate_files(read_table(spark, data_dir, UPLOADS))
