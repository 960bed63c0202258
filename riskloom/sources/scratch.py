"""Shared scratch space that lets intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError

SCRATCH_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"set {SCRATCH_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{get_scratch_root(spark)}/riskloom-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared scratch space, truncating its lineage."""
    get_scratch_root(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(
    table: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    table.persist(level)
    try:
        yield table
    finally:
        table.unpersist()
