"""Test packing plans against known optima and packed sequences against reference token IDs."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from riskloom.llm.packing_plan import (
    pack_best_fit,
    solve_knapsack,
    plan_sequences,
    solve_configurations,
)
from riskloom.llm.queries import PACKING_TOKENIZER, packed_sequences
from riskloom.llm.tokenization import resolve_tokenizer_path
from tests.helpers import to_pandas, rows, table
from tests.llm.samples import (
    make_edge_case_rows,
    deduplicate_texts_by_id,
    documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
)


@given(
    st.dictionaries(st.integers(1, 20), st.tuples(*[st.integers(1, 5)] * 2), max_size=4)
)
def test_knapsack_solution_is_optimal(items):
    lengths, prices, limits = (
        np.array([(k, *v) for k, v in items.items()], int).reshape(-1, 3).T
    )
    feasible_solutions = [
        c for c in product(*(range(n + 1) for n in limits)) if np.dot(c, lengths) <= 20
    ]
    solution = solve_knapsack(lengths, prices, limits, 20)
    assert tuple(solution) in feasible_solutions
    assert solution @ prices == max(
        np.dot(candidate, prices) for candidate in feasible_solutions
    )


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 9) | st.integers(1, 10**11), max_size=8
    )
)
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([counts.get(length, 0) for length in range(31)])
    planned_counts = Counter()
    for lengths, num_sequences in plan_sequences(demand, 30).items():
        assert sum(lengths) <= 30 and num_sequences > 0
        planned_counts.update(
            {length: num_sequences * lengths.count(length) for length in lengths}
        )
    assert planned_counts == counts


def test_linear_program_finds_optimum_missed_by_best_fit():
    demand = np.bincount(
        np.repeat([510, 270, 260, 230], [600, 600, 600, 1200]), minlength=1001
    )
    assert pack_best_fit(Counter(), demand, 1000).total() == 1100
    assert sum(
        solve_configurations(demand, 1000, 0.005, 0.005).values()
    ) == pytest.approx(900)
    assert plan_sequences(demand, 1000).total() == 900


@pytest.mark.parametrize(
    ("law", "shape"), [("lognormal", (4, 1)), ("uniform", (0, 512))]
)
def test_plan_is_within_tolerance_of_near_optimal_best_fit(law, shape):
    lengths = getattr(np.random.default_rng(0), law)(*shape, 9000)
    demand = np.bincount(np.ceil(lengths).clip(1, 512).astype(int))
    assert (
        plan_sequences(demand, 512).total()
        <= 1.002 * pack_best_fit(Counter(), demand, 512).total()
    )


def test_sequences_contain_each_document_exactly_once(spark, many_partitions):
    input_rows = [
        (n, generate_text(n, n % 50)) for n in range(200)
    ] + make_edge_case_rows()
    chunks_df = tokenize_and_chunk(
        documents(spark, input_rows), resolve_tokenizer_path(PACKING_TOKENIZER), 1, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    sequences = {
        row[0]: np.frombuffer(row[3], "<u4")
        for row in rows(assemble_sequences(packed_df))
    }
    expected = reference_token_ids(
        deduplicate_texts_by_id(input_rows), PACKING_TOKENIZER, 1
    )
    reconstructed = {doc_id: [] for doc_id in expected}
    for doc_id, chunk_index, start, length, _, sequence_id, offset in rows(packed_df):
        assert (start, length) == (
            64 * chunk_index,
            min(64, len(expected[doc_id]) - start),
        )
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert reconstructed == expected
    total_tokens = sum(map(len, expected.values()))
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == 64
    assert (
        list(sequences) == list(range(len(sequences)))
        and len(sequences) <= total_tokens / 64 + 4
    )


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark):
    schema = "doc_id long, piece int, length long"
    assert rows(pack_chunks(table(spark, [], schema), 8)) == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(table(spark, [(1, 0, 9), (2, 0, None)], schema), 8)


def test_matches_reference_on_sample_corpus(spark, small_dir):
    texts = deduplicate_texts_by_id(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
        for doc_id, token_ids in reference_token_ids(
            texts, PACKING_TOKENIZER, 1
        ).items()
        for start in range(0, len(token_ids), 4096)
        for chunk in [np.array(token_ids[start : start + 4096], "<u4")]
    ]
    actual = to_pandas(packed_sequences(spark, small_dir), "sequence_id", "offset")
    assert sorted(actual.itertuples(index=False, name=None)) == expected
    end_offsets = actual.groupby("sequence_id").length.cumsum()
    assert list(end_offsets - actual.length) == list(
        actual.index.get_level_values("offset")
    )
    assert end_offsets.max() <= 4096
    assert len(actual.index.levels[0]) <= actual.length.sum() / 4096 + 2
