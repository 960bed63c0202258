"""Base classes for checkpointed streaming jobs that commit one labelled write per micro-batch."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.concurrency import limit_shuffle_partitions
from riskloom.sources.versioned import VersionedTable

MAX_BATCH_BYTES = 64 << 30

_SMALL_STATE_PARTITIONS = 4


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories.

    A backlog is split into batches of up to ``max_batch_bytes``; a larger file gets its own batch.
    """
    rate_limit = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """Incrementally updates a stored result from a stream with exactly-once semantics.

    On restart, Spark replays the unfinished batch with the same batch ID. Writes are labelled
    with that ID, so those already committed are not applied twice.
    """

    output_mode: ClassVar[str] = "append"
    max_batch_bytes: int | None = MAX_BATCH_BYTES

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir
        self.checkpoint = f"{job_dir}/checkpoint"

    def follow(
        self, input_dir: str, schema: StructType | str, interval: str | None = None
    ) -> StreamingQuery:
        """Call :meth:`start` on the files in ``input_dir``, rate-limited by ``max_batch_bytes``."""
        return self.start(
            read_parquet_stream(self.spark, input_dir, schema, self.max_batch_bytes),
            interval,
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without an ``interval``, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored result. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""


class RunningAggregate(StreamJob):
    """A low-cardinality streaming aggregation that overwrites its full result after each batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._table = VersionedTable(spark, f"{job_dir}/result")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start with few state partitions, since each batch commits one file per partition."""
        return super().start(
            limit_shuffle_partitions(stream_df, _SMALL_STATE_PARTITIONS), interval
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Overwrite the result even on replay, since a batch must be consumed to commit its state."""
        self._table.replace(self.finish(batch_df), label)

    def finish(self, agg_df: DataFrame) -> DataFrame:
        """Apply any post-processing that is not supported in a streaming query."""
        return agg_df

    def result(self) -> DataFrame:
        """Return the result as of the latest batch."""
        return self._table.read()
