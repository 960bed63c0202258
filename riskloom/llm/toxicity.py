"""Score toxicity severity with ordinal regression on hashed words and word stems."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.buffers import (
    iter_bounded_ranges,
    byte_view,
    objects,
    parent_indices,
    run_start_mask,
)
from riskloom.llm.corpus import (
    balanced_sample,
    select_encoded_texts,
    checkpoint_table,
    to_utf8_bytes,
)
from riskloom.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from riskloom.llm.words import TokenizedTexts
from riskloom.operators.batches import from_matrix

_FEATURE_BITS = 22
_STEM_LETTERS = 5
_NUM_REFITS = 4
_BATCH_BYTES = 1 << 18

# Smoothing prior: the number of pseudo-documents of average grade that contain every feature.
_PRIOR_DOCS = 4.0

# Added to every text's word count so that words in very short texts are not overweighted.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with the grades seen in training, their thresholds and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = 8000,
        max_bytes: int = 24 << 20,
        max_features: int = 1024,
        penalty: float = 0.03,
    ) -> ToxicityModel:
        """Fit on ``labels`` of ``(doc_id, grade)``, where 0 is harmless and higher is more severe.

        Samples at most ``max_docs`` whole documents and ``max_bytes`` of text, balanced across
        grades and reweighted to the true distribution. Documents larger than an eighth of
        ``max_bytes`` are excluded from training but can still be scored. Null labels and labels
        without a document are ignored; a document with several labels uses the highest grade. With
        a single grade the model always predicts that grade, and with none it predicts 0.
        """
        sample = _sample_labelled_docs(docs, labels, max_docs, max_bytes)
        grades, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
        if len(grades) < 2:
            return cls(np.resize(grades, 1), np.empty(0), np.empty(0, int), np.empty(0))
        texts = sample["text"].combine_chunks()
        features, ratios = _select_top_features(texts, ranks, max_features)
        row_weights = sample["weight"].to_numpy() / sample["weight"].to_numpy().mean()
        matrix = _build_feature_matrix(texts, features)
        weights = ratios
        # Reweighting by the previous fit turns ridge into lasso, dropping words that only co-occur.
        for _ in range(_NUM_REFITS):
            scales = np.sqrt(np.abs(weights) * ratios)
            scaled = replace(matrix, values=matrix.values * scales[matrix.columns])
            weights, thresholds = fit_ordinal(
                scaled, len(features), ranks, row_weights, penalty
            )
            weights = weights * scales
        return cls(grades, thresholds, features, weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of every grade for each UTF-8 text."""
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        scores = np.zeros(len(texts))
        for start, batch in _iter_feature_batches(texts):
            scores[start : start + batch.height] = batch.times(weights)
        return grade_probabilities(scores, self.thresholds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, expected_severity, grade, toxic_probability, toxic)`` for every row.

    ``grade`` is the most likely grade (the lowest on ties), and ``toxic`` is true if the probability
    of a grade above 0 exceeds 0.5. Text that is null, empty or without words has no features and is
    scored from the thresholds alone. Rows with null or duplicate ids are scored normally.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return from_matrix(model.probabilities(texts))

    grades = model.grades.tolist()
    probs = F.col("chances")
    toxic_prob = sum(
        (probs[k] for k, grade in enumerate(grades) if grade > 0), F.lit(0.0)
    )
    argmax_position = F.array_position(probs, F.array_max(probs)).cast("int")
    predicted_probs = F.arrow_udf(predict_proba, "array<double>")(to_utf8_bytes())
    return docs.select("doc_id", predicted_probs.alias("chances")).select(
        "doc_id",
        sum(probs[k] * grade for k, grade in enumerate(grades)).alias(
            "expected_severity"
        ),
        F.element_at(F.lit(grades), argmax_position).alias("grade"),
        toxic_prob.alias("toxic_probability"),
        (toxic_prob > 0.5).alias("toxic"),
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    grades_df = labels.select("doc_id", "grade").dropna().groupBy("doc_id").max("grade")
    balanced_df = balanced_sample(grades_df.toDF("doc_id", "grade"), "grade", max_docs)
    joined_df = select_encoded_texts(docs).join(F.broadcast(balanced_df), "doc_id")
    eligible_df = joined_df.where(F.length("text") <= max_bytes // 8)
    sample_df = checkpoint_table(
        eligible_df.groupBy(*balanced_df.columns).agg(F.max("text").alias("text"))
    )
    sizes = (
        sample_df.select("draw", F.length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        sample_df.where(F.col("draw") < float(over_budget_draws.min(initial=1)))
        .toArrow()
        .sort_by("doc_id")
    )


def _iter_feature_batches(texts: pa.Array) -> Iterator[tuple[int, SparseRows]]:
    """Yield each batch's start index and square-root term frequencies of its words and stems."""
    shift = np.uint64(64 - _FEATURE_BITS)
    for start, end in iter_bounded_ranges(byte_view(texts)[1], _BATCH_BYTES):
        words = TokenizedTexts(objects(texts[start:end]))
        lengths = np.diff(words.offsets)
        buckets = np.stack(
            [words.hashes() >> shift, ~words.hashes(_STEM_LETTERS) >> shift]
        )
        keys = np.sort(
            parent_indices(lengths) << _FEATURE_BITS | buckets.view(np.int64), axis=None
        )
        run_starts = np.flatnonzero(run_start_mask(keys))
        rows = keys[run_starts] >> _FEATURE_BITS
        columns = keys[run_starts] & (1 << _FEATURE_BITS) - 1
        values = np.sqrt(
            np.diff(run_starts, append=len(keys)) / (lengths[rows] + _PRIOR_WORDS)
        )
        yield start, SparseRows(rows, columns, values, end - start)


def _select_top_features(
    texts: pa.Array, ranks: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most associated with the grade and their log-count ratios for scaling.

    Scaling relaxes the penalty on features that occur at only one end of the grade range (Wang and
    Manning, 2012), so that a rare slur can outweigh hundreds of ordinary words.
    """
    severity = np.float32(ranks / ranks.max())
    doc_freq, severity_sums = np.zeros((2, 1 << _FEATURE_BITS), np.float32)
    for start, batch in _iter_feature_batches(texts):
        np.add.at(doc_freq, batch.columns, np.float32(1))
        np.add.at(severity_sums, batch.columns, severity[start + batch.rows])
    features = np.flatnonzero(doc_freq)
    prior = severity.mean()
    posterior = (severity_sums[features] + _PRIOR_DOCS * prior) / (
        doc_freq[features] + _PRIOR_DOCS
    )
    scores = np.abs(posterior - prior) * np.sqrt(doc_freq[features])
    top_indices = np.sort(np.argsort(-scores, kind="stable")[:max_features])
    return (
        features[top_indices],
        np.abs(np.log(posterior / (1 - posterior) * (1 - prior) / prior))[top_indices],
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse matrix with one row per text and one column per selected feature."""
    column_lookup = np.full(1 << _FEATURE_BITS, -1, np.int32)
    column_lookup[features] = np.arange(len(features))
    parts = []
    for start, batch in _iter_feature_batches(texts):
        is_selected = column_lookup[batch.columns] >= 0
        columns = column_lookup[batch.columns[is_selected]].astype(np.intp)
        parts.append(
            (start + batch.rows[is_selected], columns, batch.values[is_selected])
        )
    return SparseRows(*map(np.concatenate, zip(*parts)), len(texts))
