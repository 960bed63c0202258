"""Test lossless round trips through PFOR blocks and token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import pfor
from riskloom.llm.queries import FILE_TOKENIZER, token_file_contents
from riskloom.llm.token_files import (
    TokenFile,
    serialize_token_file,
    read_token_files,
    read_token_index,
    write_token_files,
)
from riskloom.llm.tokenization import resolve_tokenizer_path
from tests.helpers import rows
from tests.llm.samples import (
    make_edge_case_rows,
    deduplicate_texts_by_id,
    documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)


def _index(token_ids_by_doc: dict[int, list[int]]) -> list[tuple]:
    token_counts = [len(token_ids) for token_ids in token_ids_by_doc.values()]
    return list(
        zip(token_ids_by_doc, np.cumsum([0, *token_counts]).tolist(), token_counts)
    )


@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 99),
    st.sampled_from([1, 90, 100]),
)
def test_pfor_round_trips_all_bit_widths(size, bit_width, seed, percentile):
    rng = np.random.default_rng(seed)
    values = rng.integers(
        0, 2 ** np.where(rng.random(size) < 0.05, 32, bit_width)
    ).astype("<u4")
    words, index = pfor.encode(values, percentile)
    assert pfor.decode(words, index[:-1])[:size].tolist() == values.tolist()


def test_pfor_encoding_matches_hand_computed_block():
    values = np.array([1000, 1001, 1002, 1003] * 32, "<u4")
    values[5] = 1001 + (0x1234 << 2)
    words, index = pfor.encode(values)
    assert words.tolist() == [1000, 0x03_01_02, *[0xE4E4E4E4] * 8, 0x1234_05]
    assert index.tolist() == [0, 11]


def test_token_file_supports_range_reads():
    token_ids = (
        np.random.default_rng(0).zipf(1.3, 600_000).clip(0, 50_000).astype("<u4")
    )
    parts = [*np.split(token_ids, [1, 300_001]), token_ids[:9]]
    batches = (
        (np.array([n]), part, np.array([0, len(part)])) for n, part in enumerate(parts)
    )
    first_file, second_file, third_file = (
        serialize_token_file(batches, 400_000, 90) for _ in range(3)
    )
    assert TokenFile(first_file).offsets.tolist() == [0, 1, 300_001, 600_000]
    assert (TokenFile(second_file).doc_ids.tolist(), third_file) == ([3], None)
    assert len(first_file) < 1.7 * len(token_ids)
    for start, end in [(0, 0), (0, 1), (127, 129), (262_100, 262_200), (5, 600_000)]:
        assert np.array_equal(
            TokenFile(first_file).ids(start, end), token_ids[start:end]
        )
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(first_file[1:])


def test_edge_case_documents_round_trip_in_order(spark, many_partitions, tmp_path):
    input_rows = [
        (3 * n, generate_text(n, n)) for n in range(100)
    ] + make_edge_case_rows()
    output_dir = tmp_path / "tokens"
    write_token_files(
        documents(spark, input_rows),
        str(output_dir),
        resolve_tokenizer_path(FILE_TOKENIZER),
        2,
    )
    expected = reference_token_ids(
        deduplicate_texts_by_id(input_rows), FILE_TOKENIZER, 2
    )
    actual = rows(read_token_files(spark, str(output_dir)))
    assert [
        (i, np.frombuffer(token_bytes, "<u4").tolist()) for i, token_bytes in actual
    ] == list(expected.items())
    assert rows(read_token_index(spark, str(output_dir))) == _index(expected)
    files = [
        TokenFile(np.memmap(path, mode="r"))
        for path in sorted(output_dir.glob("part-*"))
    ]
    assert len(files) > 1
    assert np.concatenate([file.doc_ids for file in files]).tolist() == list(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, resolve_tokenizer_path(FILE_TOKENIZER), 2
    )
    assert (
        rows(read_token_files(spark, output_dir))
        == rows(read_token_index(spark, output_dir))
        == []
    )


def test_matches_reference_on_sample_corpus(spark, small_dir):
    token_ids_by_doc = reference_token_ids(
        deduplicate_texts_by_id(
            read_table_rows(small_dir, "documents", "doc_id", "text")
        ),
        FILE_TOKENIZER,
        2,
    )
    expected = [
        (*row, zlib.crc32(np.array(token_ids_by_doc[row[0]], "<u4")))
        for row in _index(token_ids_by_doc)
    ]
    assert rows(token_file_contents(spark, small_dir)) == expected
