"""Backfill a streaming job by replaying a table of historical data."""

from pyspark.sql import DataFrame

from riskloom.errors import InputError
from riskloom.sources import files
from riskloom.sources.scratch import new_scratch_path
from riskloom.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def backfill(
    job: StreamJob,
    df: DataFrame,
    batch_key: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
    by_time: bool = False,
) -> DataFrame:
    """Replay ``df`` through a new streaming job in batches and return the job's result.

    Rows with equal ``batch_key`` columns land in the same batch. Batches are assigned by hash, or
    chronologically with ``by_time``, which requires a timestamp key. For each batch, the job
    resumes from its checkpoint and stops once caught up, as it would under a scheduler.
    """
    spark = df.sparkSession
    if files.exists(spark, job.checkpoint):
        raise InputError(
            f"the job in {job.folder} has run before, so rows might count twice"
        )
    staging_dir = new_scratch_path(spark)
    input_dir = f"{staging_dir}/inbox"
    hash_expr = f"pmod(xxhash64({batch_key}), {num_batches})"
    batch_expr = _period_index_sql(df, batch_key, num_batches) if by_time else hash_expr
    batched_df = df.selectExpr("*", f"{batch_expr} AS delivery")
    batched_df.write.partitionBy("delivery").parquet(f"{staging_dir}/waiting")
    batch_dirs = [
        f"{staging_dir}/waiting/delivery={batch_id}" for batch_id in range(num_batches)
    ]
    batch_dirs = [
        batch_dir for batch_dir in batch_dirs if files.exists(spark, batch_dir)
    ]
    if not batch_dirs:
        # Run one batch even for empty input, so that the job writes an empty result.
        batch_dirs = [f"{staging_dir}/empty"]
        df.write.parquet(batch_dirs[0])
    files.make_folder(spark, input_dir)
    for batch_id, batch_dir in enumerate(batch_dirs):
        files.move(spark, batch_dir, f"{input_dir}/{batch_id}")
        job.follow(input_dir, df.schema).awaitTermination()
    return job.result()


def _period_index_sql(df: DataFrame, timestamp_col: str, num_periods: int) -> str:
    """Build SQL that assigns rows to consecutive time periods with roughly equal row counts."""
    seconds_expr = f"coalesce(unix_seconds({timestamp_col}), 0)"
    probabilities = [i / num_periods for i in range(1, num_periods)]
    boundaries = df.selectExpr(f"{seconds_expr} AS at").approxQuantile(
        "at", probabilities, 0.01
    )
    return " + ".join(
        ["0", *(f"int({seconds_expr} > {boundary}D)" for boundary in boundaries)]
    )
