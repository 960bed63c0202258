"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``radius`` if and only if some variant lies within half
the radius of both, rounded down for one and up for the other. Each fingerprint therefore emits all
variants within half the radius, and fingerprints that share a variant are compared.

Variants are shuffled into buckets keyed by their low bits (the ``cell`` column). A fingerprint's
variants in one bucket are represented by a single row and expanded after the shuffle: at radius 3,
the 2,081 variants take 37 rows. Oversized buckets are split on additional bits.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.buffers import distinct, objects
from riskloom.llm.components import connected_components, contract_to_stars
from riskloom.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    skew_join,
    checkpoint_table,
)

# Maximum number of variants that one task expands at a time.
MAX_BUCKET_VARIANTS = 8_000_000

_FINGERPRINT_BITS = 64
_SEED = 42
_SPLIT_BITS = 8
_CHUNK_SIZE = 1 << 16
_FILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    max_variants: int = MAX_BUCKET_VARIANTS,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null, empty and blank
    texts have fingerprint 0 and are clustered like any other. Rows with a null id are dropped, and
    the rest are deduplicated by id. Fingerprints are deduplicated before variants are generated.
    """
    return _assign_clusters(
        deduplicate_by_id(docs), shingle_words, radius, max_variants
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the lowest-id document in each :func:`cluster_by_simhash` cluster, with all columns."""
    docs = deduplicate_by_id(docs)
    canonical_docs = _assign_clusters(
        docs, shingle_words, radius, MAX_BUCKET_VARIANTS
    ).where("doc_id = component_id")
    return docs.join(
        canonical_docs.select("doc_id").hint("shuffle_hash"), "doc_id", "semi"
    ).to(docs.schema)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash and return ``(doc_id, fingerprint)``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A to Z are lowercased. Repeated shingles count every time, and a text
    with fewer than ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(
                _compute_fingerprint(text, shingle_words)
                for text in objects(batch["text"])
            )
            fingerprints = np.frombuffer(packed, "<i8")
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_encoded_texts(docs).mapInArrow(
        hash_texts, "doc_id long, fingerprint long"
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int, max_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return ``node`` pairs that connect all distinct ``fingerprint`` values within ``radius``."""
    max_flips = (radius + 1) // 2
    num_variants = nodes.count() * _hamming_ball_size(_FINGERPRINT_BITS, max_flips)
    bucketed = nodes.select("node", "fingerprint", F.lit(0).cast("long").alias("cell"))
    bucketed = bucketed.withColumn("flips", F.lit(0))
    edge_dfs = []
    for key_bits in range(_SPLIT_BITS, _FINGERPRINT_BITS + 1, _SPLIT_BITS):
        bucketed = _split_buckets(bucketed, key_bits, max_flips)
        if key_bits < _FINGERPRINT_BITS and num_variants >> key_bits > max_variants:
            continue
        oversized = checkpoint_table(
            _find_oversized_buckets(bucketed, key_bits, max_flips, max_variants)
        )
        if key_bits == _FINGERPRINT_BITS or not oversized.count():
            edge_dfs.append(_find_edges_within_buckets(bucketed, key_bits, radius))
            break
        edge_dfs.append(
            _find_edges_within_buckets(
                bucketed.join(oversized, "cell", "anti"), key_bits, radius
            )
        )
        bucketed = checkpoint_table(bucketed.join(oversized, "cell", "semi"))
    return reduce(DataFrame.union, edge_dfs)


def _assign_clusters(
    docs: DataFrame, shingle_words: int, radius: int, max_variants: int
) -> DataFrame:
    fingerprints = checkpoint_table(compute_fingerprints(docs, shingle_words))
    nodes = checkpoint_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(find_hamming_edges(nodes, radius, max_variants))
    labels = nodes.join(roots.hint("shuffle_hash"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    clustered = skew_join(fingerprints, labels, ["fingerprint"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE - 1):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE - 1].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _hamming_ball_size(num_bits: int, max_flips: int) -> int:
    return sum(comb(num_bits, count) for count in range(max_flips + 1))


def _hamming_ball_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return every mask that sets at most ``max_flips`` of the given bit positions."""
    bits = [1 << position for position in positions]
    masks = [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]
    return np.array(masks, np.uint64)


def _split_buckets(bucketed: DataFrame, key_bits: int, max_flips: int) -> DataFrame:
    """Extend bucket keys to ``key_bits``, emitting every key a row's remaining bit flips allow."""
    shift = key_bits - _SPLIT_BITS
    masks = [
        _hamming_ball_masks(range(_SPLIT_BITS), max_flips - flips).tolist()
        for flips in range(max_flips + 1)
    ]
    original_bits = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(
        (1 << _SPLIT_BITS) - 1
    )
    return bucketed.withColumn("mask", F.explode(F.lit(masks)[F.col("flips")])).select(
        "node",
        "fingerprint",
        F.shiftleft(original_bits.bitwiseXOR(F.col("mask")), shift)
        .bitwiseOR(F.col("cell"))
        .alias("cell"),
        (F.col("flips") + F.bit_count("mask")).alias("flips"),
    )


def _find_oversized_buckets(
    bucketed: DataFrame, key_bits: int, max_flips: int, max_variants: int
) -> DataFrame:
    ball_sizes = F.lit(
        [
            _hamming_ball_size(_FINGERPRINT_BITS - key_bits, max_flips - flips)
            for flips in range(max_flips + 1)
        ]
    )
    bucket_sizes = bucketed.groupBy("cell").agg(
        F.sum(ball_sizes[F.col("flips")]).alias("variants")
    )
    return bucket_sizes.where(F.col("variants") > max_variants).select("cell")


def _find_edges_within_buckets(
    bucketed: DataFrame, key_bits: int, radius: int
) -> DataFrame:
    def find_edges(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
        left, right = _find_collisions(
            fingerprints, bucket["flips"].to_numpy(), key_bits, radius
        )
        in_radius = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        nodes = bucket["node"].to_numpy()
        return pa.table(
            list(contract_to_stars(nodes[left[in_radius]], nodes[right[in_radius]])),
            ["node", "root"],
        )

    return bucketed.groupBy("cell").applyInArrow(find_edges, "node long, root long")


def _iter_variants(
    fingerprints: np.ndarray, used_flips: np.ndarray, key_bits: int, max_flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of a bucket's row indices, each with a matrix of their variants' high bits."""
    for flips in range(max_flips + 1):
        masks = _hamming_ball_masks(
            range(_FINGERPRINT_BITS - key_bits), max_flips - flips
        )
        rows = np.flatnonzero(used_flips == flips)
        for chunk in np.array_split(rows, 1 + len(rows) * len(masks) // _CHUNK_SIZE):
            yield chunk, (fingerprints[chunk, None] >> np.uint64(key_bits)) ^ masks


def _find_collisions(
    fingerprints: np.ndarray, used_flips: np.ndarray, key_bits: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs of rows that emit the same variant.

    A row within ``radius // 2`` of a variant is within ``radius`` of every row that emits it.
    Pairing them with that one hub row gives the same connected components as emitting all pairs.
    """
    inner_chunks = list(_iter_variants(fingerprints, used_flips, key_bits, radius // 2))
    inner_variants, first_indices = np.unique(
        np.concatenate([v.ravel() for _, v in inner_chunks]), return_index=True
    )
    hub_rows = np.concatenate(
        [np.repeat(rows, v.shape[1]) for rows, v in inner_chunks]
    )[first_indices]
    bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
    bloom_filter[_hash_to_slot(inner_variants)] = True
    pairs = []
    for rows, variants in _iter_variants(
        fingerprints, used_flips, key_bits, (radius + 1) // 2
    ):
        candidate_indices = np.flatnonzero(bloom_filter[_hash_to_slot(variants)])
        candidates = variants.ravel()[candidate_indices]
        positions = np.minimum(
            np.searchsorted(inner_variants, candidates), len(inner_variants) - 1
        )
        pair_keys = (
            hub_rows[positions] * len(fingerprints)
            + rows[candidate_indices // variants.shape[1]]
        )
        pairs.append(distinct(pair_keys[inner_variants[positions] == candidates]))
    return np.divmod(distinct(np.concatenate(pairs)), len(fingerprints))


def _hash_to_slot(variants: np.ndarray) -> np.ndarray:
    return (
        (variants * _HASH_MULTIPLIER) >> np.uint64(_FINGERPRINT_BITS - _FILTER_BITS)
    ).view(np.int64)
