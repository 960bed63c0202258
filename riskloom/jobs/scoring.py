"""Separate training and batch scoring jobs that share only a directory of saved models."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.learners import learner_for
from riskloom.models.scorer import Scorer
from riskloom.schema import DEFAULT_FOLDS, LOANS, STATEMENTS, TEST, TRAIN
from riskloom.sources.tables import read_input


def fit_and_save(
    spark: SparkSession,
    train: str,
    loans: str,
    statements: str,
    model_folder: str,
    model_type: str = "logreg",
    folds: int = DEFAULT_FOLDS,
    **settings: Any,
) -> None:
    """Fit one model per fold on the input tables and save all artifacts needed for scoring."""
    learner = learner_for(model_type, **settings)
    scorer = Scorer.fit(
        read_input(spark, train, TRAIN),
        read_input(spark, loans, LOANS),
        read_input(spark, statements, STATEMENTS),
        learner,
        folds,
    )
    scorer.save(spark, model_folder)


def score_applications(
    spark: SparkSession,
    applications: str,
    loans: str,
    statements: str,
    model_folder: str,
) -> DataFrame:
    """Load applications and score them with saved models; see :meth:`Scorer.score`."""
    scorer = Scorer.load(spark, model_folder)

    def read_source(location: str, name: str, *required_columns: str) -> DataFrame:
        return read_input(
            spark, location, name, required_columns, scorer.csv_types[name]
        )

    history_sources = read_source(loans, LOANS), read_source(statements, STATEMENTS)
    applications_df = read_source(
        applications, TEST, *scorer.layout.application_columns()
    )
    return scorer.score(
        applications_df, scorer.history(*history_sources, applications_df)
    )
