"""Exact areas under the ROC curve for any number of groups of any size.

The AUC is the fraction of (default, repaid) pairs in which the default has the higher score, with
a tie counting half. Pairs are never materialised: rows are counted per distinct score, then the
concordant pair counts (``wins``) of adjacent score ranges are merged within and then across slices.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import constant_array
from riskloom.operators.ordered import (
    ROWS_PER_TASK,
    assign_range_slices,
    running_totals,
    cumulative_window,
)
from riskloom.operators.runs import Run, Series, summarise_slices
from riskloom.operators.vectors import Features
from riskloom.schema import LABEL

OVERALL = "overall"

_AUC_EXPR = "try_divide(wins, double(positives) * negatives)"


def auc(scored_df: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auc`` (null if a class is absent) per group.

    Rows with a null score are ignored, but their group still appears in the output.
    """
    score_counts = assign_range_slices(_count_ties(scored_df, by, score), [*by, score])
    return _auc_from_slices(
        _merge_score_ranges(_with_tie_credit(score_counts), [*by, "slice"], score), by
    )


def series_auc(
    df: DataFrame, n_rows: int, series: Series, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the exact :func:`auc` per ``series``, for rows that each have hundreds of scores.

    Given a batch, ``series`` yields each series ID with the scores of repaid and defaulted rows.
    """
    schema = "positives long, negatives long, wins double"
    return _auc_from_slices(
        summarise_slices(
            df, n_rows, series, _count_concordant_pairs, schema, rows_per_task
        ),
        ["series"],
    )


def estimate_auc(features: Features, max_error: float = 0.002) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` within ``max_error`` per ``position``.

    One pass sketches evenly spaced quantiles of each class, and the AUC of those quantiles
    approximates that of the rows. Regardless of ties or outliers, each class's CDF error is at
    most half a quantile step plus the sketch's rank error. The AUC error is bounded by the sum
    over both classes: 0.75 of ``max_error``.
    """
    n_quantiles = int(2 / max_error)
    levels = constant_array(
        ((i + 0.5) / n_quantiles for i in range(n_quantiles)), "double"
    )
    sketches = (
        features.observations(LABEL)
        .groupBy("position", LABEL)
        .agg(
            F.expr("count(value) AS n"),
            F.expr(
                f"percentile_approx(value, {levels}, {4 * n_quantiles}) AS quantiles"
            ),
        )
    )
    value_counts = (
        sketches.repartition("position")
        .selectExpr("position", LABEL, "n", "explode_outer(quantiles) AS value")
        .groupBy("position", "value")
        .agg(
            F.expr(f"sum(if({LABEL} = 1, n, 0)) AS positives"),
            F.expr(f"sum(if({LABEL} = 0, n, 0)) AS negatives"),
        )
    )
    return _merge_score_ranges(
        _with_tie_credit(value_counts), ["position"], "value"
    ).selectExpr(
        "position",
        f"positives div {n_quantiles} AS n_positive",
        f"negatives div {n_quantiles} AS n_negative",
        f"least({_AUC_EXPR}, if(positives > 0 AND negatives > 0, 1D, NULL)) AS auc_estimate",
    )


def compute_roc_curve(
    scored_df: DataFrame, by: Sequence[str], score: str = "score"
) -> DataFrame:
    """Compute the ROC curve, one row per distinct ``cutoff``. Higher scores mean lower risk.

    Rejecting every application at or below the cutoff rejects ``n_caught`` defaults (true
    positive rate ``tpr``) and ``n_false_alarms`` good applications (false positive rate ``fpr``).
    """
    score_counts = _count_ties(scored_df.where(f"{score} IS NOT NULL"), by, score)
    return running_totals(
        score_counts, by, score, ["positives", "negatives"]
    ).selectExpr(
        *by,
        f"{score} AS cutoff",
        "positives_so_far AS n_caught",
        "negatives_so_far AS n_false_alarms",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def compute_fold_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the ``train`` and ``valid`` AUC of every ``fold``, plus an ``overall`` row.

    ``scored_df`` holds one score per training row and ``model_fold``, along with the row's own
    ``fold``. In the overall row, ``train`` is the mean over the folds, while ``valid`` is the AUC
    of the pooled out-of-fold scores.
    """
    held_out_groups_expr = f"array(string(model_fold), '{OVERALL}')"
    exploded_df = scored_df.selectExpr(
        *by,
        f"explode(if(fold = model_fold, {held_out_groups_expr}, array(string(model_fold)))) AS part",
        "fold = model_fold AS held_out",
        score,
        LABEL,
    )
    auc_df = auc(exploded_df, [*by, "part", "held_out"], score)
    fold_expr = f"explode(if(held_out, array(part), array(part, '{OVERALL}'))) AS fold"
    return (
        auc_df.selectExpr(*by, fold_expr, "held_out", "auc")
        .groupBy(*by, "fold")
        .agg(
            F.expr("avg(if(held_out, NULL, auc)) AS train"),
            F.expr("max(if(held_out, auc, NULL)) AS valid"),
        )
    )


def _auc_from_slices(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    return _merge_score_ranges(slices, by, "slice").selectExpr(
        *by, "positives AS n_positive", "negatives AS n_negative", f"{_AUC_EXPR} AS auc"
    )


def _count_concordant_pairs(negatives: Run, positives: Run) -> dict:
    cum_negatives = np.append(0, negatives.counts.cumsum())
    n_below, n_at_or_below = (
        cum_negatives[np.searchsorted(negatives.points, positives.points, side)]
        for side in ("left", "right")
    )
    n_concordant = (positives.counts * ((n_below + n_at_or_below) / 2)).sum()
    return {
        "positives": [positives.counts.sum()],
        "negatives": [cum_negatives[-1]],
        "wins": [n_concordant],
    }


def _count_ties(scored_df: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    return scored_df.groupBy(*by, score).agg(
        F.expr(f"count_if({score} IS NOT NULL AND {LABEL} = 1) AS positives"),
        F.expr(f"count_if({score} IS NOT NULL AND {LABEL} = 0) AS negatives"),
    )


def _with_tie_credit(score_counts: DataFrame) -> DataFrame:
    return score_counts.withColumn("wins", F.expr("double(positives) * negatives / 2"))


def _merge_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each group's score ranges. Positives also outrank all negatives in lower ranges."""
    lower_negatives = F.sum("negatives").over(cumulative_window(by, order_by)) - F.col(
        "negatives"
    )
    return (
        score_ranges.withColumn("lower_negatives", lower_negatives)
        .groupBy(*by)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr("sum(wins + double(positives) * lower_negatives) AS wins"),
        )
    )
