"""Test that each pipeline stage handles injected bad records and preserves clean documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskloom.sources.tables import write_table
from tests.helpers import rows, table
from tests.llm.samples import make_edge_case_rows, documents, generate_text


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = table(
        spark, [(1, generate_text(5000, 30)), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _create_corpus_df(spark, input_rows: list[tuple]):
    lang = F.expr("if(doc_id % 5 = 0, NULL, 'aa')")
    columns = {
        "lang": lang,
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return documents(spark, input_rows).withColumns(columns)


def test_each_stage_produces_expected_output(spark, folder):
    clean_texts = {n: generate_text(n, 200) for n in range(20)} | {
        20: generate_text(20, 3000)
    }
    passage = " ".join(clean_texts[3].split()[20:90])
    dirty_texts = {
        30: "12345 !!!",
        31: clean_texts[1],
        32: clean_texts[20] + " more",
        33: f"{generate_text(33, 50)}|{passage}|{generate_text(34, 50)}",
        35: f"{generate_text(35, 80)} {generate_text(5000, 30)}",
    }
    docs_df = _create_corpus_df(
        spark, [*clean_texts.items(), *dirty_texts.items(), *make_edge_case_rows()]
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, write_table(
            stage(spark, docs_df, folder), f"{folder}/{name}"
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").subtract(docs_df.select("doc_id"))
        dropped_ids_by_stage[name] = {doc_id for (doc_id,) in rows(dropped_df)}
    assert dropped_ids_by_stage == {
        "language_id": {30, 901, 902, 903},
        "simhash_dedup": {None, 31, 32},
        "suffix_array_dedup": set(),
        "decontamination": {35},
    }
    remaining_docs = {
        i: (text, n_chars)
        for i, text, n_chars in rows(docs_df.select("doc_id", "text", "n_chars"))
    }
    expected = clean_texts | {33: dirty_texts[33].replace(passage, ""), 905: "a"}
    assert all(remaining_docs[i] == (text, len(text)) for i, text in expected.items())
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {i for (i,) in rows(packed_df.select("doc_id"))} == remaining_docs.keys()


def test_empty_input_returns_no_rows(spark, folder):
    _create_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
