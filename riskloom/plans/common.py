"""Helpers shared by the query modules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.analysis import build_labelled_history_features
from riskloom.operators.vectors import Features
from riskloom.schema import LOANS, STATEMENTS, TRAIN
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the shared scratch space."""
    return output or new_scratch_path(spark)


def training_history(
    spark: SparkSession,
    data_dir: str,
    select_cols: Callable[[DataFrame], list[str]] | None = None,
) -> Features:
    """Build labelled history features for the training applications.

    ``select_cols`` optionally chooses application columns to prepend to the history features.
    """
    train, loans, statements = (
        read_table(spark, data_dir, t) for t in (TRAIN, LOANS, STATEMENTS)
    )
    return build_labelled_history_features(
        train, loans, statements, select_cols(train) if select_cols else []
    )


def unpivot_features(wide_df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot a wide profile to one row per key and ``feature``."""
    columns = [name for name in wide_df.columns if name not in keys]
    return Features.pack(wide_df, columns, keys).long(*keys)
