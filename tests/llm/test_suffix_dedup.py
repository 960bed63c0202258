"""Test suffix array construction and substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.anchors import iter_anchored_segments
from riskloom.llm.buffers import lengths_to_offsets
from riskloom.llm.difference_cover import build_suffix_array
from riskloom.llm.queries import repeated_passages
from riskloom.llm.suffix_dedup import ANCHOR_BYTES, remove_repeats, strip_repeats
from tests.helpers import rows
from tests.llm.samples import (
    make_edge_case_rows,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    read_table_rows,
)


def _brute_force_dedup(texts: dict[int, str], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, retained_bytes))
    return results


@given(st.lists(st.sampled_from([1, 2, 2**21 - 1]), max_size=90), st.integers(1, 4))
def test_suffix_array_sorts_all_suffixes(symbols, repeats):
    symbols *= repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@given(st.lists(st.text("ab", max_size=60), max_size=4), st.integers(1, 14))
def test_segments_cover_each_window_once_and_duplicates_share_anchor(texts, length):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    batches = iter_anchored_segments(
        data, lengths_to_offsets([len(text) for text in texts]), length
    )
    segments = [segment for batch in batches for segment in zip(*batch)]
    covered_windows = [
        (t, s + k, anchor) for t, s, count, anchor in segments for k in range(count)
    ]
    expected_positions = [
        (t, s) for t, text in enumerate(texts) for s in range(len(text) - length + 1)
    ]
    assert [window[:2] for window in covered_windows] == expected_positions
    window_counts = Counter(
        (texts[t][s : s + length], anchor) for t, s, anchor in covered_windows
    )
    assert len(window_counts) == len({window for window, _ in window_counts})
    segments_per_anchor = Counter(anchor for *_, anchor in segments)
    assert all(
        segments_per_anchor[anchor] > 1
        for (_, anchor), count in window_counts.items()
        if count > 1
    )


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(100, ANCHOR_BYTES), (100, 600), (12, 200)]
)
def test_remove_repeats_matches_brute_force(
    spark, many_partitions, length, anchor_bytes
):
    rng = random.Random(0)
    source = generate_text(0, 400)
    input_rows = [
        (1, source),
        (2, "#" + source[:99]),
        (3, "#" + source[50:150] + "#"),
        (4, "xyz" * 35),
    ]
    # These adjacent documents would form a duplicate passage if matches could cross document boundaries.
    input_rows += [(5, source[300:360]), (6, source[360:440])]
    for doc_id in range(10, 60):
        offsets = [rng.randrange(len(source)) for _ in range(3)]
        parts = [
            source[offset : offset + rng.randint(80, 260)] + generate_text(offset, 9)
            for offset in offsets
        ]
        input_rows.append((doc_id, "é".join(parts)))
    input_rows += make_edge_case_rows()
    actual = rows(remove_repeats(documents(spark, input_rows), length, anchor_bytes))
    assert actual == _brute_force_dedup(deduplicate_texts_by_id(input_rows), length)


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(1, 40)
    # In UTF-8, ä and Ĥ share their last byte, and é and è share their first byte.
    input_rows = [
        (1, f"ä{shared_text}é"),
        (2, f"xĤ{shared_text}èy"),
        (3, shared_text),
        (4, None),
        (5, ""),
        (None, "z"),
    ]
    docs_df = documents(spark, input_rows)
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    assert [row[:2] for row in rows(stripped_df)] == [
        input_rows[0],
        (2, "xy"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeats(documents(spark, []))) == []


def test_matches_reference_on_sample_corpus(spark, small_dir):
    texts = deduplicate_texts_by_id(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in _brute_force_dedup(texts, 100)
    ]
    assert rows(repeated_passages(spark, small_dir)) == expected
