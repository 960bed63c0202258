"""Tests for BM25 retrieval against brute-force scoring and for benchmark leak detection."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.bm25 import Bm25Index
from riskloom.llm.buffers import lengths_to_offsets
from riskloom.llm.decontamination import (
    MAX_INDEX_BYTES,
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from riskloom.llm.queries import benchmark_contamination
from tests.helpers import rows, table
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)

_ITEM_SCHEMA = "item_id long, question string, answer string"


def _bm25(query: set, item: list, items: list[list]) -> float:
    length_norm = 1.2 * (0.25 + 0.75 * len(item) * len(items) / sum(map(len, items)))
    score = 0.0
    for term, term_freq in Counter(item).items():
        doc_freq = sum(term in other for other in items)
        idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        score += (term in query) * idf * term_freq * 2.2 / (term_freq + length_norm)
    return score


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8, 1.0])
def test_wand_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.4, rng.integers(1, 14)).tolist() for _ in range(23)]
    queries = [rng.zipf(1.4, size).tolist() for size in range(0, 90, 3)] + items[:5]
    index = Bm25Index.build(
        np.uint64(sum(items, [])), lengths_to_offsets([len(i) for i in items])
    )
    offsets = lengths_to_offsets([len(query) for query in queries])
    hits = index.search(
        np.uint64(sum(queries, [])), offsets[:-1], np.diff(offsets), threshold
    )
    scores = {
        (q, i): _bm25(set(query), item, items) / _bm25(set(item), item, items)
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
    }
    expected = sorted(
        (*pair, score) for pair, score in scores.items() if score >= threshold
    )
    np.testing.assert_allclose(sorted(hits), expected)


@pytest.mark.parametrize("index_bytes", [MAX_INDEX_BYTES, 2000])
def test_detects_injected_items_at_any_offset(spark, index_bytes):
    items = [
        (n, generate_text(n, 20 + n), generate_text(100 + n, 8)) for n in range(20)
    ]
    items += [
        items[0],
        (20, None, None),
        (21, "of two", "texts"),
        (22, generate_text(22, 12), None),
    ]
    items += [(None, generate_text(906, 30), "")]
    _, question, answer = items[3]
    input_rows = [
        (n, f"{generate_text(-1000, n)} {question} {answer} {generate_text(500, 99)}")
        for n in range(300)
    ]
    input_rows += [
        (300, f"Q: {question.upper().replace(' ', ', ')}?\nA: {answer}!"),
        (301, f"{question.replace(question.split()[9], 'edited')} {answer}"),
        (
            302,
            f"{generate_text(7000, 40_000)} {question} {answer} {generate_text(22, 12)}",
        ),
        (400, f"{question} {generate_text(400, 8)}"),
        (401, " ".join(sorted(f"{question} {answer}".split()))),
        (402, answer),
    ]
    docs_df = documents(spark, input_rows + make_edge_case_rows())
    leaks_df = find_leaks(
        docs_df, table(spark, items, _ITEM_SCHEMA), index_bytes=index_bytes
    )
    report = rows(contamination_report(docs_df, leaks_df))
    assert len(report) == len(input_rows) + len(make_edge_case_rows())
    actual = {
        doc_id: item_ids
        for doc_id, is_contaminated, item_ids, *_ in report
        if is_contaminated
    }
    assert actual == {**dict.fromkeys(range(302), [3]), 302: [3, 22]}
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert clean_df.count() == 3 + len(make_edge_case_rows()) - 1


def test_find_leaks_handles_empty_inputs(spark):
    assert (
        rows(
            find_leaks(documents(spark, [(1, "text")]), table(spark, [], _ITEM_SCHEMA))
        )
        == []
    )
    items_df = table(spark, [(1, generate_text(1, 9), "")], _ITEM_SCHEMA)
    assert rows(find_leaks(documents(spark, []), items_df)) == []


def test_splits_text_into_question_and_answer(spark):
    texts = ["Why? Say it.\nAnswer: so", "Who? What? That", "a b\nc d e", "", None]
    split_df = split_question_answer(
        table(spark, list(enumerate(texts)), "item_id long, text string")
    )
    expected = [
        ("Why? Say it.", " so"),
        ("Who? What?", " That"),
        ("a b c", "d e"),
        ("", ""),
    ]
    assert [row[1:] for row in rows(split_df)] == [*expected, (None, None)]


def test_benchmark_contamination_matches_substring_search(spark, medium_dir):
    def read_normalised_texts(table_name: str, id_col: str) -> list[tuple]:
        records = read_table_rows(medium_dir, table_name, id_col, "text")
        return [
            (i, f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} ")
            for i, text in records
        ]

    items = read_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_normalised_texts("documents", "doc_id")
    ]
    assert sum(bool(item_ids) for _, item_ids in expected) > 10
    assert (
        rows(benchmark_contamination(spark, medium_dir).select("doc_id", "item_ids"))
        == expected
    )
