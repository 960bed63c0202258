"""Streaming jobs for loan applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import numeric_columns
from riskloom.models.scorer import Scorer
from riskloom.operators.correlation import label_moments
from riskloom.operators.moments import PEARSON
from riskloom.operators.vectors import Features
from riskloom.schema import APPLICANT_ID, LABEL
from riskloom.sources.versioned import VersionedTable
from riskloom.streaming.job import RunningAggregate, StreamJob


class ScoringStream(StreamJob):
    """Scores incoming applications using saved models and precomputed credit history."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        loans: DataFrame,
        statements: DataFrame,
        model_folder: str,
    ) -> None:
        super().__init__(spark, job_dir)
        self._scorer = Scorer.load(spark, model_folder)
        self._loans = loans
        self._statements = statements
        self._history = VersionedTable(spark, f"{job_dir}/history", APPLICANT_ID)
        self._predictions = VersionedTable(spark, f"{job_dir}/predictions")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Validate the schema and aggregate credit history once for all batches and restarts."""
        self._scorer.check(stream_df)
        if not self._history.exists():
            self._history.replace(
                self._scorer.history(self._loans, self._statements), "history"
            )
        return stream_df

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Append the batch's predictions, reading history only for applicants in the batch."""
        self._predictions.append(
            self._scorer.score(batch_df, self._history.lookup(batch_df)), label
        )

    def result(self) -> DataFrame:
        """Return all predictions written so far."""
        return self._predictions.read()


class CorrelationStream(RunningAggregate):
    """Maintains the running correlation between each numeric column and the label."""

    _features: Features

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate central moments, so the state is one small row per column."""
        self._features = Features.pack(
            stream_df, numeric_columns(stream_df, exclude=[LABEL]), [LABEL]
        )
        pairs_df = self._features.values(LABEL).selectExpr(
            "position",
            f"if({LABEL} IS NULL, NULL, value) AS value",
            f"if(value IS NULL, NULL, {LABEL}) AS {LABEL}",
        )
        return label_moments(pairs_df).selectExpr(
            "position", "n_pairs", f"{PEARSON} AS corr"
        )

    def finish(self, agg_df: DataFrame) -> DataFrame:
        """Return one row per feature, even if no data has arrived yet."""
        positions_df = agg_df.sparkSession.range(len(self._features.names)).selectExpr(
            "int(id) position"
        )
        return self._features.named(
            positions_df.join(agg_df, "position", "left").fillna({"n_pairs": 0})
        )
