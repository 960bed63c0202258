"""Test data builders and brute-force reference implementations of the distributed computations."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.base import TrainingSet
from riskloom.operators.vectors import Features
from riskloom.sources.tables import small_table

table = small_table


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    records = map(tuple, df.collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``index_cols``."""
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def write_tables(output_dir, **tables: DataFrame) -> str:
    """Write each table to ``{name}.parquet`` and return the output directory."""
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def make_features(
    spark: SparkSession, matrix, labels=None, partitions: int = 3
) -> Features:
    """Build features ``f0``, ``f1``, ... with zero-based IDs, a label, and ``id % 2`` as the fold."""
    matrix = np.asarray(matrix, dtype=float)
    names = [f"f{column}" for column in range(matrix.shape[1])]
    labels = [0] * len(matrix) if labels is None else labels
    records = [
        (i, int(y), i % 2, *x) for i, (x, y) in enumerate(zip(matrix.tolist(), labels))
    ]
    schema = "sk_id_curr bigint, target int, fold int, " + ", ".join(
        f"{n} double" for n in names
    )
    wide_df = table(spark, records, schema).repartition(partitions)
    return Features.pack(wide_df, names, ["sk_id_curr", "target", "fold"])


def training_set(
    spark: SparkSession, matrix, labels, partitions: int = 3
) -> TrainingSet:
    """Build a training set with :func:`make_features`. Fold 0's model trains on the odd IDs."""
    class_counts = {
        k: tuple(np.bincount(labels[1 - k :: 2], minlength=2).tolist()) for k in (0, 1)
    }
    return TrainingSet(
        make_features(spark, matrix, labels, partitions), len(labels), class_counts
    )


def pairwise_auc(scores, labels) -> float:
    """Compute AUC by comparing every positive (defaulted) row with every negative (repaid) row."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def pairwise_fold_metrics(scores: np.ndarray, labels, folds) -> np.ndarray:
    """Compute per-fold and overall training and validation AUC from one score column per model."""
    labels, folds = np.asarray(labels), np.asarray(folds, dtype=int)
    fold_aucs = [
        [
            pairwise_auc(fold_scores[mask], labels[mask])
            for mask in (folds != fold, folds == fold)
        ]
        for fold, fold_scores in enumerate(scores.T)
    ]
    pooled_auc = pairwise_auc(scores[np.arange(len(labels)), folds], labels)
    return np.array([*fold_aucs, [np.mean(fold_aucs, axis=0)[0], pooled_auc]])


def fit_reference_logistic(
    matrix: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit L2 logistic regression to convergence by Newton's method; return weights, then intercept."""
    design = np.column_stack([matrix, np.ones(len(matrix))])
    penalty = np.diag([1.0] * matrix.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ coefs))
        gradient = c * design.T @ (p - labels) + penalty @ coefs
        if np.abs(gradient).max() < 1e-12 * c:
            return coefs
        coefs -= np.linalg.solve(
            c * (design.T * (p * (1 - p))) @ design + penalty, gradient
        )
    raise AssertionError("the brute-force fit did not converge")
