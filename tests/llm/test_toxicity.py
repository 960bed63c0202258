"""Test ordinal regression against known weights and toxicity scoring on held-out documents."""

import random

import numpy as np
import pytest

from riskloom.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from riskloom.llm.queries import read_corpus_table
from riskloom.llm.toxicity import ToxicityModel, score_toxicity
from riskloom.llm.words import TokenizedTexts
from tests.helpers import to_pandas, pairwise_auc, rows, table
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)

# Placeholder words for abusive language of increasing severity.
_TOXIC_WORDS_BY_GRADE = {
    0: [],
    1: ["grumble"],
    2: ["grumble", "snarl"],
    5: ["grumble", "snarl", "roar"],
}
_LABEL_SCHEMA = "doc_id long, grade int"


def test_word_hashes_ignore_case_punctuation_and_position():
    words = TokenizedTexts(
        [b"One, two", b"", "«ONE» étés—Étés ퟿".encode() + b"\xff", b"twos"]
    )
    (
        one_hash,
        two_hash,
        upper_one_hash,
        accented_hash,
        title_accented_hash,
        twos_hash,
    ) = words.hashes()
    assert words.offsets.tolist() == [0, 2, 2, 5, 6]
    assert (one_hash, accented_hash, two_hash) == (
        upper_one_hash,
        title_accented_hash,
        TokenizedTexts([b"two"]).hashes()[0],
    )
    assert len({one_hash, two_hash, accented_hash, twos_hash}) == 4
    assert words.hashes(3)[-1] == two_hash


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    true_weights = np.array([2.0, -1.0, 0.0])
    true_thresholds = np.array([-1.0, 0.5, 3.0])
    grades = np.searchsorted(
        true_thresholds, features @ true_weights + rng.logistic(size=20_000)
    )
    sparse_features = SparseRows(
        *np.nonzero(features), features[features != 0], len(features)
    )
    weights, thresholds = fit_ordinal(
        sparse_features, 3, grades, np.ones(len(features)), 0.01
    )
    np.testing.assert_allclose(weights, true_weights, atol=0.08)
    np.testing.assert_allclose(thresholds, true_thresholds, atol=0.08)
    probabilities = grade_probabilities(np.array([-1e4, 0.0, 1e4]), thresholds)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities.argmax(axis=1)[[0, 2]].tolist() == [0, 3]


def test_predicts_grades_for_held_out_and_edge_case_documents(spark):
    grades = dict(
        enumerate(
            random.Random(0).choices(list(_TOXIC_WORDS_BY_GRADE), [5, 1, 1, 1], k=800)
        )
    )
    input_rows = [
        (i, " ".join([generate_text(i, 60), *_TOXIC_WORDS_BY_GRADE[grade] * 2]))
        for i, grade in grades.items()
    ]
    training_labels = [
        *list(grades.items())[:600],
        (None, 1),
        (3, None),
        (4, 0),
        (5000, 2),
        (906, 0),
    ]
    docs_df = documents(spark, input_rows + make_edge_case_rows())
    model = ToxicityModel.fit(
        docs_df,
        table(spark, training_labels, _LABEL_SCHEMA),
        max_docs=400,
        max_bytes=120_000,
    )
    assert model.grades.tolist() == [0, 1, 2, 5]
    assert (np.diff(model.thresholds) > 0).all()
    actual = rows(score_toxicity(docs_df, model))
    assert len(actual) == len(input_rows) + len(make_edge_case_rows())
    for doc_id, severity, grade, _, is_toxic in actual:
        expected = grades.get(doc_id, 0)
        assert (grade, is_toxic) == (expected, expected > 0)
        assert severity == pytest.approx(expected, abs=0.5)


@pytest.mark.parametrize(("known", "grade"), [([], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(spark, known, grade):
    docs_df = documents(spark, [(1, "some text")])
    model = ToxicityModel.fit(docs_df, table(spark, known, _LABEL_SCHEMA))
    assert rows(score_toxicity(docs_df, model)) == [
        (1, grade, grade, min(grade, 1), grade > 0)
    ]
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_held_out_auc_and_accuracy_on_sample_corpus(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir)
    labels_df = read_corpus_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = ToxicityModel.fit(docs_df, labels_df.where("doc_id % 4 != 0"))
    scores = to_pandas(score_toxicity(docs_df, model), "doc_id")
    held_out = {
        i: y
        for i, y in read_table_rows(medium_dir, "labels", "doc_id", "toxic")
        if i % 4 == 0
    }
    predictions = scores.loc[list(held_out)]
    true_labels = np.array(list(held_out.values()))
    assert pairwise_auc(predictions.expected_severity, true_labels) > 0.9
    assert (predictions.toxic == true_labels).mean() > 0.95
