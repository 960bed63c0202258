"""Read and write CSV files with headers, preserving string and numeric values exactly."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.functions import csv_text
from riskloom.functions.columns import require_columns
from riskloom.functions.sql import quote, text
from riskloom.sources.scratch import new_scratch_path

# Escape quotes by doubling rather than with a backslash, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Using this as nullValue lets Spark distinguish a quoted empty string from a missing value.
_SENTINEL_TEXT = "\uffff\ufffe"

# Types ruled out by this initial sample are not checked in the full scan.
_INFERENCE_SAMPLE_ROWS = 1000


def write_csv(df: DataFrame, path: str, keep_empty: bool = False) -> None:
    """Write a folder of CSV part files, each with a header, overwriting any existing output.

    Nulls and empty strings are written as empty fields. With ``keep_empty``, empty strings are
    quoted.
    """
    df.write.options(
        **_CSV_OPTIONS,
        emptyValue='""' if keep_empty else "",
        lineSep="\n",
        timestampFormat=f"{_TIMESTAMP_FORMAT}XXX",
        timestampNTZFormat=_TIMESTAMP_FORMAT,
    ).csv(path, mode="overwrite")


def read_csv_verbatim(
    spark: SparkSession, path: str, schema: StructType, keep_empty: bool = False
) -> DataFrame:
    """Read :func:`write_csv` output, failing on malformed rows. Only empty fields become null."""
    options = {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
    }
    null_value = _SENTINEL_TEXT if keep_empty else ""
    return spark.read.options(**options, nullValue=null_value).csv(path, schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    known_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read source CSV files into a typed DataFrame, converting missing-value tokens to null.

    The files are parsed once and staged as Parquet in the shared scratch space. Short records are
    padded with nulls; extra fields or an unclosed quote raise an error that names the file.

    With a schema, columns are matched by name and a value that cannot be cast fails the job.
    Without one, columns that are not in ``known_types`` get the narrowest type that fits all
    their values. Spark's schema inference is not used because a single ``NA`` would make a numeric
    column categorical. ISO dates and times become timestamps, since as strings each distinct
    value would be a category.
    """
    raw_df = _stage_raw_fields(spark, path)
    if schema is None:
        return _cast_to_inferred_types(raw_df, known_types or {})
    require_columns(raw_df, schema.names, path)
    casts = [
        _checked_cast(field.name, field.dataType.simpleString()) for field in schema
    ]
    return raw_df.selectExpr(*casts).toDF(*schema.names)


def _stage_raw_fields(spark: SparkSession, path: str) -> DataFrame:
    multiline = _has_quoted_line_breaks(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, multiLine=multiline
    )
    header_df = reader.csv(path)
    if not header_df.columns:
        return header_df
    schema = StructType(list(header_df.schema)).add("_misfit", "string")
    too_long = f"{csv_text.field_count('_misfit')} > {len(header_df.columns)}"
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord="_misfit")
    raw_df = raw_df.withColumn(
        "_misfit", F.expr(f"if({too_long}, _metadata.file_path, NULL)")
    )
    staging_path = new_scratch_path(spark)
    raw_df.write.parquet(staging_path)
    staged_df = spark.read.schema(raw_df.schema).parquet(staging_path)
    if corrupt_row := staged_df.select("_misfit").dropna().first():
        raise InputError(
            f"{corrupt_row[0]} has a record with more fields than its header"
        )
    return staged_df.drop("_misfit")


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether ``multiLine`` is needed, since it prevents splitting a file across tasks."""
    lines_df = spark.read.text(path).where("""contains(value, '"')""")
    quote_stats_df = lines_df.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.expr(f"any({csv_text.ends_inside_quotes('value')}) AS continued"),
        F.expr(f"sum({csv_text.quote_count('value')}) % 2 AS unclosed"),
    )
    flagged_row = (
        quote_stats_df.where("continued").orderBy(F.desc("unclosed"), "file").first()
    )
    if flagged_row and flagged_row.unclosed:
        raise InputError(f"{flagged_row.file} has a quote that is never closed")
    return flagged_row is not None


def _checked_cast(name: str, type_name: str) -> str:
    value_expr = csv_text.null_if_missing(quote(name))
    if type_name == "string":
        return value_expr
    error_expr = f"concat({text(f'column {name} needs {type_name} values, not: ')}, {quote(name)})"
    cast_expr = (
        f"coalesce(try_cast({quote(name)} AS {type_name}), raise_error({error_expr}))"
    )
    return f"if({value_expr} IS NULL, NULL, {cast_expr})"


def _cast_to_inferred_types(df: DataFrame, known_types: Mapping[str, str]) -> DataFrame:
    casts = {
        name: _checked_cast(name, known_types[name])
        for name in df.columns
        if name in known_types
    }
    if untyped_columns := [name for name in df.columns if name not in known_types]:
        all_candidates = dict.fromkeys(untyped_columns, csv_text.TYPE_PATTERNS)
        sample_masks = _compute_type_masks(
            df.limit(_INFERENCE_SAMPLE_ROWS), all_candidates
        ).first()
        sample_candidates = zip(untyped_columns, map(csv_text.types_in, sample_masks))
        inferred_types = dict.fromkeys(untyped_columns, "string")
        if candidates := {name: types for name, types in sample_candidates if types}:
            masks_df = _compute_type_masks(df, candidates)
            types_df = masks_df.selectExpr(
                *map(csv_text.narrowest_type, masks_df.columns)
            )
            inferred_types.update(zip(candidates, types_df.first()))
        for name, type_name in inferred_types.items():
            casts[name] = (
                f"CAST({csv_text.null_if_missing(quote(name))} AS {type_name})"
            )
    return df.selectExpr(*map(casts.get, df.columns)).toDF(*df.columns)


def _compute_type_masks(
    df: DataFrame, candidates: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return one row with a bitmask per column of the candidate types that fit all its values."""
    mask_exprs = (
        csv_text.fitting_types(quote(name), types) for name, types in candidates.items()
    )
    return df.selectExpr(
        *(f"bit_and({mask}) c{i}" for i, mask in enumerate(mask_exprs))
    )
