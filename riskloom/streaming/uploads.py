"""Streaming ingestion of branch uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import lookup_join
from riskloom.schema import APPLICANT_ID
from riskloom.sources.scratch import cached
from riskloom.sources.uploads import parse_uploads
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.job import StreamJob

_LINE_KEYS = ["file_id", "line_no"]


class UploadStream(StreamJob):
    """Maintains the latest uploaded record per applicant and quarantines rejected lines.

    Lines may arrive out of order, and an upload may span any number of batches. Headers are
    retained to parse later lines, and data lines are buffered until their header arrives.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._applicants = VersionedTable(spark, f"{job_dir}/applicants", APPLICANT_ID)
        self._quarantine = VersionedTable(spark, f"{job_dir}/quarantine")
        self._held = VersionedTable(spark, f"{job_dir}/held", _LINE_KEYS)

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Quarantine invalid lines, upsert the latest valid records and buffer the remaining lines.

        The buffer is committed last, so a retried batch sees the same buffered lines.
        """
        if self._held.has(label):
            return
        with cached(self._with_held_lines(batch_df)) as lines_df:
            parsed = parse_uploads(lines_df.where("has_header"), require_applicant=True)
            with cached(parsed.lines):
                seen_headers_df = lines_df.where("line_no = 1 AND NOT is_new")
                self._quarantine.append(
                    parsed.rejects().join(seen_headers_df, _LINE_KEYS, "anti"), label
                )
                if not self._applicants.has(label):
                    self._applicants.upsert(self._winners(parsed.records()), label)
            to_buffer_df = lines_df.where(
                "is_new AND (line_no = 1 OR has_header IS NULL)"
            )
            flushed_df = lines_df.where("NOT is_new AND line_no != 1 AND has_header")
            self._held.upsert(
                to_buffer_df.select(*_LINE_KEYS, "line_text"), label, cleared=flushed_df
            )

    def result(self) -> DataFrame:
        """Return the latest valid record for each applicant."""
        return self._applicants.read()

    def quarantine(self) -> DataFrame:
        """Return rejected lines and lines still missing a header, with their text and reason."""
        pending = parse_uploads(self._held.read().where("line_no != 1"))
        return self._quarantine.read().unionByName(pending.rejects())

    def _with_held_lines(self, batch_df: DataFrame) -> DataFrame:
        """Union the batch with its uploads' buffered lines and add ``has_header`` (true or null)."""
        lines_df = batch_df.selectExpr(*_LINE_KEYS, "line_text", "true AS is_new")
        if self._held.exists():
            lines_df = lines_df.unionByName(
                self._held.lookup(batch_df).selectExpr("*", "false AS is_new")
            )
        header_flags_df = lines_df.where("line_no = 1").selectExpr(
            "file_id", "true AS has_header"
        )
        return lookup_join(lines_df, header_flags_df, "file_id", "left", "line_no")

    def _winners(self, records_df: DataFrame) -> DataFrame:
        if self._applicants.exists():
            records_df = records_df.unionByName(self._applicants.lookup(records_df))
        latest = F.expr("max_by(struct(*), struct(file_id, line_no)) AS latest")
        return records_df.groupBy(APPLICANT_ID).agg(latest).select("latest.*")
