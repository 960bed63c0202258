"""Cross-validation that can be interrupted at any point and resumed."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.jobs.training import predictions_path
from riskloom.models.base import Learner, TrainingSet
from riskloom.models.data import IS_TEST, IS_TRAIN, ModelData
from riskloom.models.logistic import LogisticLearner
from riskloom.operators.auc import compute_fold_metrics
from riskloom.operators.vectors import Features
from riskloom.schema import APPLICANT_ID, DEFAULT_FOLDS, LABEL
from riskloom.sources import files
from riskloom.sources.csv_files import write_csv
from riskloom.sources.inputs import Inputs, Locations
from riskloom.sources.scratch import materialize
from riskloom.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


class ResumableTraining:
    """Training job that checkpoints prepared features and per-fold scores to a working directory.

    Both are versioned tables, so a partially written fold is never treated as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        work_dir: str,
        learner: Learner,
        folds: int = DEFAULT_FOLDS,
    ) -> None:
        self._spark = spark
        self._locations = locations
        self._folder = work_dir
        self._learner = learner
        self._folds = folds
        self._features = VersionedTable(spark, f"{work_dir}/features")
        self._scores = VersionedTable(spark, f"{work_dir}/scores")

    def run(self, max_folds: int | None = None) -> list[int]:
        """Fit the pending folds, or only the first ``max_folds``, and return their indices.

        The predictions are written once all folds are complete.
        """
        run_no = self._register_run()
        pending_folds = [
            fold for fold in range(self._folds) if not self._scores.has(f"fold-{fold}")
        ]
        folds_to_fit = pending_folds[:max_folds]
        if folds_to_fit:
            vectors, training_set = self._prepared()
            # Logistic folds share passes over the data, so fit them together. Tree models are slow
            # enough that each fold is worth checkpointing before the next one starts.
            fit_jointly = isinstance(self._learner, LogisticLearner)
            for fold_batch in (
                [folds_to_fit] if fit_jointly else [[fold] for fold in folds_to_fit]
            ):
                self._fit_and_store(
                    vectors, training_set.only_folds(fold_batch), run_no
                )
        if folds_to_fit == pending_folds and not self.is_finished():
            predictions_df = (
                self.test_scores()
                .groupBy(APPLICANT_ID)
                .agg(F.avg("probability").alias(LABEL))
            )
            write_csv(
                predictions_df, predictions_path(self._folder, self._learner.model_type)
            )
            files.write_json(
                self._spark, f"{self._folder}/finished.json", {"run_no": run_no}
            )
        return folds_to_fit

    def is_finished(self) -> bool:
        """Return whether all folds are fitted and the predictions are written."""
        return files.exists(self._spark, f"{self._folder}/finished.json")

    def test_scores(self) -> DataFrame:
        """Return the probability and run number for each test application and completed fold."""
        scores_df = self._scores.read().where(IS_TEST)
        return scores_df.selectExpr(
            APPLICANT_ID, "model_fold AS fold", "score AS probability", "run_no"
        )

    def metrics(self) -> DataFrame:
        """Return the training and validation AUC of the completed folds."""
        return compute_fold_metrics(self._scores.read().where(IS_TRAIN))

    def _fit_and_store(
        self, vectors: Features, training_set: TrainingSet, run_no: int
    ) -> None:
        _log.info("run %d is fitting folds %s", run_no, list(training_set.class_counts))
        scored_df = materialize(self._learner.fit(training_set).score(vectors.rows))
        for i, fold in enumerate(training_set.class_counts):
            fold_scores_df = scored_df.selectExpr(
                "*",
                f"{fold} AS model_fold",
                f"probabilities[{i}] AS score",
                f"{run_no} AS run_no",
            )
            self._scores.append(fold_scores_df.drop("probabilities"), f"fold-{fold}")

    def _register_run(self) -> int:
        """Record this run and return its number. Raise if the job configuration has changed."""
        job_config = {
            "inputs": list(self._locations),
            "model_type": self._learner.model_type,
            "settings": asdict(self._learner),
            "folds": self._folds,
        }
        last_path = files.find_last_glob_match(
            self._spark, f"{self._folder}/runs/*.json"
        )
        last_run = (
            files.read_json(self._spark, last_path)
            if last_path
            else {"run_no": 0, "job": job_config}
        )
        if last_run["job"] != job_config:
            raise InputError(
                f"{self._folder} holds the work of another job: {last_run['job']}"
            )
        run_no = last_run["run_no"] + 1
        path = f"{self._folder}/runs/{run_no:06d}.json"
        files.publish_json(self._spark, path, {"run_no": run_no, "job": job_config})
        return run_no

    def _prepared(self) -> tuple[Features, TrainingSet]:
        if not self._features.exists():
            data = ModelData.build(
                Inputs.load(self._spark, self._locations), self._folds
            )
            vectors = data.vectors(self._learner.needs_scaling)
            training_set = data.training_set(vectors)
            counts = list(training_set.class_counts.values())
            self._features.replace(
                vectors.rows,
                "prepared",
                names=vectors.names,
                n_rows=training_set.rows,
                counts=counts,
            )
        metadata = self._features.notes()
        vectors = Features(self._features.read(), metadata["names"])
        class_counts = dict(enumerate(map(tuple, metadata["counts"])))
        return vectors, TrainingSet(
            vectors.where(IS_TRAIN), metadata["n_rows"], class_counts
        )
