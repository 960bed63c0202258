"""Helpers for controlling shuffle parallelism and running independent Spark jobs concurrently."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_THREADS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def limit_shuffle_partitions(df: DataFrame, max_partitions: int) -> DataFrame:
    """Rebind ``df`` to a cloned session with at most ``max_partitions`` shuffle partitions."""
    spark = df.sparkSession
    new_session = df.sparkSession.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    new_session.conf.set(
        _SHUFFLE_PARTITIONS_KEY, min(get_shuffle_partitions(spark), max_partitions)
    )
    view = f"riskloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return new_session.table(
            f"{new_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Any]],
    max_workers: int = _MAX_THREADS,
) -> list:
    """Run the actions on up to ``max_workers`` threads and return their results in order.

    While one job is being planned or waits for its last task, the others use the idle executors.
    The threads inherit the caller's job group and tags, so cancellation propagates to them.
    """
    with ThreadPoolExecutor(min(max_workers, _MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
