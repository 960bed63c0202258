"""Cross-validation that keeps every fold's model and never refits on all rows."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom.models.base import FoldModels, Learner
from riskloom.models.data import IS_TEST, IS_TRAIN, ModelData
from riskloom.operators import importance
from riskloom.operators.auc import compute_fold_metrics
from riskloom.operators.vectors import Features
from riskloom.schema import APPLICANT_ID, LABEL
from riskloom.sources.tables import small_table, write_table

MEAN_PROBABILITY = (
    "aggregate(probabilities, 0D, (total, p) -> total + p) / size(probabilities)"
)


@dataclass(frozen=True)
class CrossValidation:
    """Fitted models, their feature names, and their ``probabilities`` for every application."""

    models: FoldModels
    names: list[str]
    scores: DataFrame

    def stored(self, path: str) -> CrossValidation:
        """Write the scores to ``path`` and return a copy backed by the written table."""
        return replace(self, scores=write_table(self.scores, path))

    def probabilities(self) -> DataFrame:
        """Return one ``probability`` per application, using only models not trained on its label.

        Training rows get their out-of-fold prediction, and test rows get the mean of all models.
        """
        probability_expr = (
            f"if({IS_TRAIN}, probabilities[fold], {MEAN_PROBABILITY}) AS probability"
        )
        return self.scores.selectExpr(
            "split", APPLICANT_ID, "fold", LABEL, probability_expr
        )

    def out_of_fold(self) -> DataFrame:
        """Return the training rows of :meth:`probabilities`."""
        return self.probabilities().where(IS_TRAIN).drop("split")

    def predictions(self) -> DataFrame:
        """Return the test rows of :meth:`probabilities`, with the probability as the label."""
        return (
            self.probabilities()
            .where(IS_TEST)
            .selectExpr(APPLICANT_ID, f"probability AS {LABEL}")
        )

    def metrics(self) -> DataFrame:
        """Compute the ``train`` and ``valid`` AUC per ``fold`` and overall."""
        explode_expr = "posexplode_outer(probabilities) AS (model_fold, score)"
        return compute_fold_metrics(
            self.scores.where(IS_TRAIN).selectExpr("fold", LABEL, explode_expr)
        )

    def importances(self) -> DataFrame | None:
        """Return feature importances averaged over the folds, or None if unsupported."""
        fold_importances = self.models.importances()
        if fold_importances is None:
            return None
        rows = (
            pair
            for values in fold_importances.tolist()
            for pair in zip(self.names, values)
        )
        importances_df = small_table(
            self.scores.sparkSession, rows, "feature string, importance double"
        )
        return importance.mean_over_folds(importances_df)

    def importance_ranking(self) -> DataFrame | None:
        """Return :meth:`importances` with each feature's share of the total and its rank."""
        importances_df = self.importances()
        return None if importances_df is None else importance.ranked(importances_df)


def cross_validate(
    data: ModelData, learner: Learner, vectors: Features | None = None
) -> CrossValidation:
    """Fit a model per fold and score all applications. Pass ``vectors`` to use a feature subset."""
    vectors = vectors or data.vectors(learner.needs_scaling)
    models = learner.fit(data.training_set(vectors))
    return CrossValidation(models, vectors.names, models.score(vectors.rows))
