"""Language identification using a byte-level GRU over the full text of each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import gru
from riskloom.llm.buffers import byte_view, objects, parent_indices, concat_ranges
from riskloom.llm.corpus import balanced_sample, to_utf8_bytes

UNDETERMINED = "und"

# Training and inference both split texts into windows of this size and process them in batches.
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024
_WINDOWS_PER_SAMPLE = 4


@dataclass(frozen=True)
class LanguageModel:
    """A GRU classifier and its language labels. Without training data, it has neither."""

    languages: list[str]
    network: gru.ByteGRU | None

    @classmethod
    def fit(
        cls, docs: DataFrame, max_docs: int = 6000, units: int = 8, steps: int = 200
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Samples at most ``max_docs`` documents, balanced by language, and takes 512 bytes from each
        at a pseudo-random offset. Increase ``units`` and ``steps`` for more than a few languages.
        """
        excerpt_bytes = _WINDOW_BYTES * _WINDOWS_PER_SAMPLE
        excerpt_start = F.pmod(
            F.hash("text"),
            F.greatest(F.octet_length("text") - excerpt_bytes + 1, F.lit(1)),
        )
        excerpts_df = docs.where(F.col("lang").isNotNull() & has_letter()).select(
            F.col("lang").cast("string").alias("lang"),
            F.substring(to_utf8_bytes(), excerpt_start + 1, excerpt_bytes).alias(
                "excerpt"
            ),
        )
        sample = balanced_sample(excerpts_df, "lang", max_docs).toArrow()
        if not sample.num_rows:
            return cls([], None)
        languages, labels = np.unique(objects(sample["lang"]), return_inverse=True)
        data, offsets = byte_view(sample["excerpt"].combine_chunks())
        text_idx, starts = _window_starts(offsets)
        windows = _extract_windows(data, starts, offsets[text_idx + 1])
        return cls(
            languages.tolist(), gru.train(windows, labels[text_idx], units, steps)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each UTF-8 text, averaged over its bytes."""
        data, offsets = byte_view(texts)
        text_idx, starts = _window_starts(offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_text_idx = text_idx[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = _extract_windows(
                data,
                starts[batch_start : batch_start + _WINDOWS_PER_BATCH],
                offsets[batch_text_idx + 1],
            )
            np.add.at(totals, batch_text_idx, self.network.label(windows).sum(axis=1).T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, column: str = "text") -> Column:
        """Return a ``(lang_pred, score)`` struct with the top language and its mean probability.

        The result is ``('und', 0)`` if the text is null or has no letters, or if the model had no
        training data. Ties are broken alphabetically.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return undetermined

        def predict_batch(texts: pa.Array) -> pa.Array:
            mean_probs = self.probabilities(texts)
            predictions = pa.array(self.languages).take(mean_probs.argmax(axis=1))
            scores = mean_probs.max(axis=1).clip(0, 1)
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

        # Mark the UDF nondeterministic so Spark does not copy it into a filter and run it twice.
        predict_udf = F.arrow_udf(
            predict_batch, "lang_pred string, score double"
        ).asNondeterministic()
        return F.when(has_letter(column), predict_udf(to_utf8_bytes(column))).otherwise(
            undetermined
        )


def has_letter(column: str = "text") -> Column:
    """Return whether the text contains a Unicode letter, or null if the text is null."""
    return F.col(column).rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, even with a null or duplicate id."""
    return docs.select("doc_id", model.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose predicted language has a score of at least ``min_score``.

    Texts without letters are always dropped. A model with no training data keeps all other rows.
    """
    with_letters_df = docs.where(has_letter())
    return (
        with_letters_df.where(model.predict()["score"] >= min_score)
        if model.languages
        else with_letters_df
    )


def _window_starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting byte offset of each window covering the texts."""
    window_counts = -(-np.diff(offsets) // _WINDOW_BYTES)
    text_idx = parent_indices(window_counts)
    return text_idx, offsets[text_idx] + _WINDOW_BYTES * concat_ranges(0, window_counts)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.uint8(gru.PADDING)
    )
