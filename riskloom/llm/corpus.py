"""Shared corpus helpers for deduplication by id, checkpointing, skewed joins and sampling."""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import riskloom
from riskloom.sources.scratch import materialize

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(riskloom)


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one complete row per key, dropping rows with a null key.

    Among duplicates, the row with the greatest ``content_col`` is kept, and the other columns
    break ties. Keys are counted first, so full rows are shuffled only if there are duplicates.
    """
    keyed_df = df.where(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().where("count > 1").count() == 0:
        return keyed_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content_col, F.to_json(row)))
    return keyed_df.groupBy(key).agg(max_row.alias("winner")).select("winner.*")


def select_encoded_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` encoded with :func:`to_utf8_bytes`."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8_bytes().alias("text")
    )


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Hash-join an arbitrarily skewed DataFrame to a lookup table with one row per join key.

    The join is null-safe. This also forces Spark to reshuffle both sides, even a lookup that was
    just aggregated, which adaptive query execution requires to split a hot key across tasks.
    """
    key_aliases = {key: f"lookup_{key}" for key in join_keys}
    right_df = lookup_df.withColumnsRenamed(key_aliases).hint("shuffle_hash")
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(right_df, join_conditions, how).drop(*key_aliases.values())


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by row hash, with roughly equal counts per label.

    Adds ``draw``, uniform on [0, 1) within each label, and ``weight``, the number of input rows
    that a sampled row represents. The sample does not depend on partitioning.
    """
    label_counts = df.groupBy(label_col).count().limit(max_rows + 1).collect()
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than the {max_rows} rows of the sample"
        )
    weight = F.lit(1.0)
    if label_counts:
        weights = [
            (label, max(1.0, count * len(label_counts) / max_rows))
            for label, count in label_counts
        ]
        weight = F.create_map(*(F.lit(value) for pair in weights for value in pair))[
            F.col(label_col)
        ]
    uniform_hash = F.pmod(F.xxhash64(*df.columns), 1 << 52) / (1 << 52)
    sampled_df = df.withColumns(
        {"draw": uniform_hash * weight, "weight": weight}
    ).where("draw < 1")
    return sampled_df.distinct().orderBy("draw", *df.columns).limit(max_rows)
