"""Recursive feature elimination by importance, stopping when validation AUC degrades."""

from collections import ChainMap, Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.errors import InputError
from riskloom.models.base import Learner, TrainingSet
from riskloom.models.data import ModelData
from riskloom.operators.auc import OVERALL, compute_fold_metrics
from riskloom.operators.projection import union_all
from riskloom.schema import APPLICANT_ID, LABEL
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import small_table


@dataclass(frozen=True)
class FoldFit:
    """One fold's result at one pruning step: candidate features, features used, and scores."""

    offered: list[str]
    used: list[tuple[str, float]]
    scores: DataFrame


@dataclass(frozen=True)
class PruningStep:
    """One cross-validation run: its largest candidate feature count, AUCs and selected features.

    ``used`` holds the top features by mean importance, limited to the most any one model used.
    """

    n_features: int
    train: float
    valid: float
    used: list[tuple[str, float]]
    accepted: bool


def prune_features(
    data: ModelData,
    learner: Learner,
    keep_share: float = 1 / 3,
    tolerance: float = 0.002,
) -> list[PruningStep]:
    """Evaluate the steps of :func:`iter_pruning_fits` until validation AUC degrades.

    A step is accepted if its validation AUC is at most ``tolerance`` below the best so far. The
    selected features are those ``used`` by the last accepted step, most important first.
    """
    training = data.training_set(data.vectors(learner.needs_scaling))
    steps: list[PruningStep] = []
    for fits in iter_pruning_fits(training, learner, keep_share):
        metrics = compute_fold_metrics(union_all(fit.scores for fit in fits))
        _, train_auc, valid_auc = metrics.where(f"fold = '{OVERALL}'").first()
        if valid_auc is None:
            raise InputError("pruning needs both repaid and unpaid applications")
        totals = sum((Counter(dict(fit.used)) for fit in fits), Counter())
        ranked = _rank_by_importance(
            {name: total / len(fits) for name, total in totals.items()}
        )
        selected = ranked[: max(len(fit.used) for fit in fits)]
        accepted = all(valid_auc >= step.valid - tolerance for step in steps)
        steps.append(
            PruningStep(
                max(len(f.offered) for f in fits),
                train_auc,
                valid_auc,
                selected,
                accepted,
            )
        )
        if not accepted:
            break
    return steps


def iter_pruning_fits(
    training: TrainingSet, learner: Learner, keep_share: float
) -> Iterator[list[FoldFit]]:
    """Yield the fits of all folds, with fewer features at each step.

    Each fold is refitted on the top ``keep_share`` of the features its own previous model used,
    so validation labels never leak into its feature selection. Folds with the same candidate
    features, as in the first step, share their passes over the data.
    """
    if not 0 < keep_share < 1:
        raise InputError(f"keep_share must lie between 0 and 1, not {keep_share}")

    def fit_folds(names_by_fold: dict[int, list[str]]) -> dict[int, FoldFit]:
        features = training.features.select(next(iter(names_by_fold.values())))
        class_counts = {fold: training.class_counts[fold] for fold in names_by_fold}
        models = learner.fit(TrainingSet(features, training.rows, class_counts))
        if (importances := models.importances()) is None:
            raise InputError(
                f"{learner.model_type} models have no importances to prune by"
            )
        scored_df = materialize(models.score(features.rows))
        group_fits = {}
        for i, fold in enumerate(names_by_fold):
            scores = scored_df.selectExpr(
                APPLICANT_ID,
                "fold",
                LABEL,
                f"{fold} AS model_fold",
                f"probabilities[{i}] AS score",
            )
            ranked = _rank_by_importance(
                dict(zip(features.names, importances[i].tolist()))
            )
            group_fits[fold] = FoldFit(names_by_fold[fold], ranked, scores)
        return group_fits

    candidates = [training.features.names] * len(training.class_counts)
    while all(candidates):
        fold_groups = defaultdict(dict)
        for fold, names in zip(training.class_counts, candidates):
            fold_groups[frozenset(names)][fold] = names
        jobs = [
            partial(fit_folds, names_by_fold) for names_by_fold in fold_groups.values()
        ]
        fits_by_fold = ChainMap(
            *run_concurrently(training.features.rows.sparkSession, jobs)
        )
        fits = [fits_by_fold[fold] for fold in training.class_counts]
        yield fits
        candidates = [
            [name for name, _ in f.used[: int(len(f.used) * keep_share)]] for f in fits
        ]


def build_steps_table(spark: SparkSession, steps: Sequence[PruningStep]) -> DataFrame:
    """Return one row per pruning step, with its feature counts and AUCs."""
    rows = (
        (index, step.n_features, len(step.used), step.train, step.valid, step.accepted)
        for index, step in enumerate(steps)
    )
    schema = "step int, n_features int, n_used int, train double, valid double, accepted boolean"
    return small_table(spark, rows, schema)


def build_selected_features_table(
    spark: SparkSession, steps: Sequence[PruningStep]
) -> DataFrame:
    """Return the selected features, with the validation AUC before and after pruning."""
    last_accepted = [step for step in steps if step.accepted][-1]
    rows = (
        (name, importance, rank, steps[0].valid, last_accepted.valid)
        for rank, (name, importance) in enumerate(last_accepted.used, start=1)
    )
    ranking_schema = "feature string, importance double, feature_rank int"
    return small_table(
        spark, rows, f"{ranking_schema}, valid_before double, valid_after double"
    )


def _rank_by_importance(importances: dict[str, float]) -> list[tuple[str, float]]:
    """Return features with positive importance in descending order, breaking ties by name."""
    used_features = [pair for pair in importances.items() if pair[1] > 0]
    return sorted(used_features, key=lambda pair: (-pair[1], pair[0]))
