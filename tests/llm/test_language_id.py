"""Test GRU gradients, pooling over full texts, and accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.gru import PADDING, ByteGRU
from riskloom.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
)
from riskloom.llm.queries import read_corpus_table, document_languages
from tests.helpers import to_pandas, rows, table
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)

# Syllables for each synthetic language.
_SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "ak ol im un ep", "cc": "ж ду ля щи"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    training_rows = [
        (generate_text(n, 30, syllables), lang)
        for lang, syllables in _SYLLABLES.items()
        for n in range(20)
    ]
    training_rows += [(None, "aa"), ("1234", "dd"), (generate_text(0, 9), None)]
    return LanguageModel.fit(table(spark, training_rows, "text string, lang string"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(
        *(w.astype(float) for w in vars(ByteGRU.random(3, 4, rng)).values())
    )
    windows = rng.integers(97, 101, (9, 5), np.uint8)
    classes = np.array([0, 1, 2, 1, 0])
    windows[6:, 0] = PADDING

    def compute_loss() -> float:
        true_class_probs = network.label(windows)[classes, :, np.arange(5)]
        return -np.log(true_class_probs[windows.T != PADDING]).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, classes)
    ):
        step = 1e-6 * rng.normal(size=weights.shape) * (gradient != 0)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
        weights += step


def test_gru_ignores_padding_and_is_bidirectional():
    network = ByteGRU.random(2, 4, np.random.default_rng(0))
    text = np.frombuffer(b"abcde", np.uint8)[:, None]
    padded_probs = network.label(np.vstack([text, np.full((4, 1), PADDING, np.uint8)]))
    np.testing.assert_allclose(padded_probs[:, :5], network.label(text), rtol=1e-5)
    assert not padded_probs[:, 5:].any()
    perturbed_probs = network.label(np.frombuffer(b"abXde", np.uint8)[:, None])
    assert (perturbed_probs != network.label(text)).all()


def test_pools_probabilities_over_all_bytes_of_long_text(model):
    prefix = generate_text(50, 6000, _SYLLABLES["aa"])
    suffix = generate_text(51, 24_000, _SYLLABLES["bb"])
    pooled_probs = model.probabilities(pa.array([f"{prefix} {suffix}".encode(), b""]))
    assert model.languages == ["aa", "bb", "cc"]
    np.testing.assert_allclose(pooled_probs, [[0.2, 0.8, 0], [0, 0, 0]], atol=0.04)


def test_handles_edge_case_documents(spark, model):
    input_rows = [
        (1, generate_text(77, 20, _SYLLABLES["cc"])),
        (2, "12 + 3 = 15 ²"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, input_rows)
    actual = rows(identify_languages(docs_df, model))
    assert len(actual) == len(input_rows)
    assert [row for row in actual if row[1] == "und"] == [
        (i, "und", 0) for i in (2, 901, 902, 903)
    ]
    assert all(0 <= score <= 1 for *_, score in actual)
    filtered_df = filter_by_language_score(docs_df, model, min_score=0.9)
    assert filtered_df.columns == docs_df.columns
    assert [row[0] for row in rows(filtered_df)] == [
        i for i, _, score in actual if score >= 0.9
    ]
    assert (1, "cc") in [row[:2] for row in actual if row[2] >= 0.9]


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    untrained_model = LanguageModel.fit(
        table(spark, [("word", None)], "text string, lang string")
    )
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert rows(identify_languages(docs_df, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert filter_by_language_score(docs_df, untrained_model).count() == 1
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    masked_lang_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    docs_df = read_corpus_table(spark, medium_dir).selectExpr(
        "doc_id", "text", masked_lang_expr
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = to_pandas(document_languages(spark, str(tmp_path)), "doc_id")
    assert list(predictions.held_out) == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in sorted(true_labels)
    ]
    assert "xx" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.index.map(true_labels))[
        predictions.held_out
    ].mean() > 0.98
