"""Test SimHash fingerprints and clusters against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm.queries import simhash_duplicates
from riskloom.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.helpers import rows, table
from tests.llm.samples import (
    make_edge_case_rows,
    deduplicate_texts_by_id,
    documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
)


def _reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _reference_connected_components(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def test_handles_edge_case_documents(spark):
    long_text = generate_text(1, 2000)
    input_rows = [
        (1, long_text),
        (2, long_text.upper()),
        (3, f"{long_text} more"),
        (4, "É"),
        (5, "é"),
    ]
    input_rows += make_edge_case_rows()
    fingerprints = {
        doc_id: _reference_simhash(text)
        for doc_id, text in deduplicate_texts_by_id(input_rows).items()
    }
    clusters = _reference_connected_components(fingerprints)
    docs_df = documents(spark, input_rows)
    actual = [
        (i, value % 2**64, cluster_id)
        for i, value, cluster_id in rows(cluster_by_simhash(docs_df))
    ]
    assert actual == [(i, fingerprints[i], clusters[i]) for i in fingerprints]
    assert [clusters[i] for i in (2, 3, 5, 902, 903)] == [1, 1, 5, 901, 901]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduplicated_df)] == sorted(set(clusters.values()))


@pytest.mark.parametrize(
    ("radius", "cell_variants"), [(3, 10**7), (3, 30_000), (2, 50), (0, 50)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, radius, cell_variants
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(250):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    fingerprints = dict(enumerate(set(values)))
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = find_hamming_edges(
        table(spark, signed_rows, "node long, fingerprint long"), radius, cell_variants
    )
    assert reference_connected_components(
        fingerprints, rows(edges_df)
    ) == _reference_connected_components(fingerprints, radius)


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_by_simhash(documents(spark, []))) == []


def test_matches_reference_on_sample_corpus(spark, small_dir):
    texts = deduplicate_texts_by_id(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    fingerprints = {doc_id: _reference_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (i, f"{fingerprints[i]:016x}", cluster_id)
        for i, cluster_id in _reference_connected_components(fingerprints).items()
    ]
    assert rows(simhash_duplicates(spark, small_dir)) == expected
