"""A fitted scoring pipeline that can be saved and used without the training table."""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import MissingInputError
from riskloom.functions.columns import require_columns, get_column_role
from riskloom.models.base import FoldModels, Learner
from riskloom.models.cross_validation import MEAN_PROBABILITY
from riskloom.models.data import ModelData
from riskloom.models.layout import FeatureLayout
from riskloom.models.learners import learner_for
from riskloom.operators.encoding import unseen_count_sql
from riskloom.operators.history import history_features
from riskloom.operators.joins import bloom_prefilter
from riskloom.operators.scaling import FeatureStatistics, Scaling
from riskloom.schema import (
    APPLICANT_ID,
    DEFAULT_FOLDS,
    LABEL,
    LOAN_ID,
    LOANS,
    STATEMENTS,
    TEST,
)
from riskloom.sources import files
from riskloom.sources.inputs import Inputs

_METADATA_FILE = "scorer.json"


@dataclass(frozen=True)
class Scorer:
    """Categories, feature order, medians, ranges and fold models, all fixed at training time.

    ``csv_types`` holds each input's column types from training. CSV files to score are read with
    those types, since schema inference on a small file might give different ones.
    """

    learner: Learner
    layout: FeatureLayout
    scaling: Scaling | None
    models: FoldModels
    csv_types: dict[str, dict[str, str]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        loans: DataFrame,
        statements: DataFrame,
        learner: Learner,
        folds: int = DEFAULT_FOLDS,
    ) -> Scorer:
        """Fit without aligning to a test table, so every training category has an indicator."""
        data = ModelData.build(
            Inputs(train, train.limit(0), loans, statements), folds, align=False
        )
        models = learner.fit(data.training_set(data.vectors(learner.needs_scaling)))
        tables = {TEST: train.drop(LABEL), LOANS: loans, STATEMENTS: statements}
        csv_types = {name: _get_csv_types(table) for name, table in tables.items()}
        scaling = data.scaling if learner.needs_scaling else None
        return cls(learner, data.layout, scaling, models, csv_types)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer:
        """Load a scorer written by :meth:`save`."""
        if not files.exists(spark, f"{folder}/{_METADATA_FILE}"):
            raise MissingInputError(f"{folder} holds no saved models")
        metadata = files.read_json(spark, f"{folder}/{_METADATA_FILE}")
        learner = learner_for(metadata["model_type"], **metadata["settings"])
        statistics = [FeatureStatistics(*row) for row in metadata["statistics"]]
        return cls(
            learner,
            FeatureLayout.from_dict(metadata["layout"]),
            Scaling(statistics) if learner.needs_scaling else None,
            learner.load(spark, f"{folder}/{metadata['models']}"),
            metadata["csv_types"],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the models to a new subfolder before writing the metadata that references it."""
        models_subfolder = f"models-{uuid.uuid4().hex}"
        self.models.save(spark, f"{folder}/{models_subfolder}")
        metadata = {
            "model_type": self.learner.model_type,
            "settings": asdict(self.learner),
            "layout": asdict(self.layout),
            "features": self.layout.names(),
            "statistics": self.scaling.statistics if self.scaling else [],
            "csv_types": self.csv_types,
            "models": models_subfolder,
        }
        files.write_json(spark, f"{folder}/{_METADATA_FILE}", metadata)

    def history(
        self,
        loans: DataFrame,
        statements: DataFrame,
        applications: DataFrame | None = None,
    ) -> DataFrame:
        """Compute the same history features as in training, for use with :meth:`score`.

        If ``applications`` is given, a Bloom filter drops most other borrowers before any shuffle.
        """
        if applications is not None:
            loans = bloom_prefilter(loans, applications, APPLICANT_ID)
            statements = bloom_prefilter(statements, loans, LOAN_ID)
        return history_features(loans, statements, self.layout.history)

    def check(self, applications: DataFrame) -> None:
        """Raise if ``applications`` is missing a required column."""
        require_columns(
            applications, self.layout.application_columns(), "the table to score"
        )

    def score(self, applications: DataFrame, history: DataFrame) -> DataFrame:
        """Return the models' mean probability of default per application, in the label column.

        ``has_loans`` flags applicants with any history, and ``n_unseen`` counts categories not
        seen in training. Each row is scored independently of the others.
        """
        self.check(applications)
        passthrough = [
            APPLICANT_ID,
            "_found IS NOT NULL AS has_loans",
            f"{unseen_count_sql(self.layout.indicators)} AS n_unseen",
        ]
        vectors = self.layout.encode(
            applications, history.selectExpr("*", "1 AS _found"), passthrough
        )
        preprocessed = self.scaling.apply(vectors) if self.scaling else vectors
        return self.models.score(preprocessed.rows).selectExpr(
            APPLICANT_ID, "has_loans", f"{MEAN_PROBABILITY} AS {LABEL}", "n_unseen"
        )


def _get_csv_types(table: DataFrame) -> dict[str, str]:
    """Return the column types for reading CSV input, widening numeric features to double.

    A feature with only integers in training may have fractional values at scoring time.
    """
    return {
        field.name: (
            "double"
            if get_column_role(field) == "numeric"
            else field.dataType.simpleString()
        )
        for field in table.schema
        if get_column_role(field) != "ignored"
    }
