"""Exact substring deduplication using a distributed suffix array.

Only suffixes with a long common prefix need to be co-located. Suffixes are therefore partitioned
into shards by the anchor of their first ``min_bytes`` bytes (see :mod:`riskloom.llm.anchors`), and
consecutive ones are shuffled together as one text segment. Each shard is sorted with the
difference-cover algorithm, and comparing adjacent prefixes finds each substring's first occurrence.

Hashes are used only for partitioning, so the result is exact. Segments with a unique anchor cannot
match another segment and are not shuffled; identical segments are deduplicated to the earliest one.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.anchors import iter_anchored_segments
from riskloom.llm.buffers import (
    iter_bounded_batches,
    byte_view,
    objects,
    parent_indices,
    run_start_mask,
)
from riskloom.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    checkpoint_table,
    to_utf8_bytes,
)
from riskloom.llm.difference_cover import build_suffix_array

# An anchor with more text than this is a hot key: partition its suffixes by full prefix instead.
ANCHOR_BYTES = 2 << 20

# Whole anchor groups are combined into shards of about this size, so sorting fits in the CPU cache.
_SHARD_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, max_anchor_bytes: int = ANCHOR_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)``.

    ``spans`` lists the removed UTF-8 byte ranges, and ``kept`` holds the remaining bytes. A byte is
    removed if it is covered by a substring of ``min_bytes`` bytes that also starts earlier, in the
    same document or one with a smaller id. Substrings never cross documents, may overlap, and are
    matched against the original input. Null text is treated as empty. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    texts = select_encoded_texts(deduplicate_by_id(docs))
    spans = _find_repeated_spans(texts, min_bytes, max_anchor_bytes)
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(F.col("text"), F.col("spans"), whole_characters=False).alias(
            "kept"
        ),
    )


def strip_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving all other columns.

    Partially removed characters are dropped entirely, as are documents that lose all their text.
    Texts without duplicates, including null and empty ones, are unchanged.
    """
    docs = deduplicate_by_id(docs)
    spans = _find_repeated_spans(select_encoded_texts(docs), min_bytes, ANCHOR_BYTES)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    remaining_text = _remove_spans(
        to_utf8_bytes("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    is_fully_removed = F.expr(
        "spans[0].end - spans[0].start <=> octet_length(row.text)"
    )
    is_unchanged = F.col("spans").isNull()
    text = F.when(is_unchanged, F.col("row.text")).otherwise(remaining_text)
    return (
        rows.join(spans.hint("shuffle_hash"), "doc_id", "left")
        .where(is_unchanged | ~is_fully_removed)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return ``(doc_id, spans)`` for documents that have duplicate spans to remove."""
    if length < 1:
        raise ValueError("min_bytes must be positive")
    candidates = _find_candidate_segments(texts, length, max_anchor_bytes)
    first_occurrences = _partition_segments(texts, candidates, length).mapInArrow(
        partial(_find_first_occurrences, length=length),
        "doc_id long, start int, end int",
    )
    first_bounds = checkpoint_table(first_occurrences).selectExpr(
        "doc_id", "array(start, end) AS bounds"
    )
    candidate_bounds = candidates.selectExpr(
        "doc_id",
        "concat(pieces.start, transform(pieces, p -> p.start + p.windows)) AS bounds",
    )
    bounds = (
        candidate_bounds.union(first_bounds)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("bounds")))
    )
    merge_spans = partial(_merge_duplicate_spans, length=length)
    return checkpoint_table(
        bounds.toDF("doc_id", "bounds").mapInArrow(
            merge_spans, f"doc_id long, spans {_SPANS_TYPE}"
        )
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return, per document, the locations of segments whose anchor occurs more than once."""

    def locate_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
            if chunks := list(
                iter_anchored_segments(*byte_view(batch["text"]), length)
            ):
                rows, starts, window_counts, anchors = map(np.concatenate, zip(*chunks))
                columns = [
                    batch["doc_id"].take(rows),
                    np.int32(starts),
                    np.int32(window_counts),
                    anchors,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "windows", "anchor"])

    segments = texts.mapInArrow(
        locate_segments, "doc_id long, start int, windows int, anchor long"
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("pieces"),
        (F.sum(F.col("windows") + length) > max_anchor_bytes).alias("hot"),
    )
    shared_anchors = checkpoint_table(anchor_stats.where("pieces > 1").drop("pieces"))
    segment = F.struct("start", "windows", "anchor", "hot")
    candidates = segments.join(shared_anchors.hint("shuffle_hash"), "anchor")
    return checkpoint_table(
        candidates.groupBy("doc_id").agg(F.collect_list(segment).alias("pieces"))
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the listed segments' bytes, keeping the earliest of any duplicates within a batch."""
    for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        rows = parent_indices(batch["pieces"].value_lengths().to_numpy())
        starts, window_counts, anchors, _ = map(
            objects, batch["pieces"].flatten().flatten()
        )
        doc_ids = batch["doc_id"].to_numpy()[rows]
        latest_first = np.lexsort((starts, doc_ids))[::-1]
        byte_starts = (offsets[rows] + starts)[latest_first]
        slices = map(
            slice,
            byte_starts.tolist(),
            (byte_starts + window_counts[latest_first] + length - 1).tolist(),
        )
        earliest_by_segment = dict(
            zip(map(data.tobytes().__getitem__, slices), latest_first.tolist())
        )
        unique_indices = np.fromiter(earliest_by_segment.values(), np.int64)
        columns = [column[unique_indices] for column in (doc_ids, starts, anchors)]
        columns.append(pa.array(list(earliest_by_segment), pa.binary()))
        yield pa.record_batch(columns, ["doc_id", "start", "anchor", "piece"])


def _partition_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Partition and sort each segment's earliest copy by anchor, splitting hot keys to avoid skew."""

    def extract_candidates(hot: bool) -> DataFrame:
        filtered = candidates.withColumn(
            "pieces", F.filter("pieces", lambda segment: segment["hot"] == hot)
        )
        joined = texts.join(
            filtered.where("size(pieces) > 0").hint("shuffle_hash"), "doc_id"
        )
        schema = "doc_id long, start int, anchor long, piece binary"
        return joined.mapInArrow(partial(_extract_segments, length=length), schema)

    def deduplicate(segments: DataFrame) -> DataFrame:
        first_location = F.min(F.struct("doc_id", "start")).alias("place")
        return (
            segments.groupBy("anchor", "piece")
            .agg(first_location)
            .select("place.*", "anchor", "piece")
        )

    shifts_expr = f"explode(sequence(0, length(piece) - {length})) AS shift"
    window_expr = f"substring(piece, shift + 1, {length})"
    hot_windows = (
        deduplicate(extract_candidates(hot=True))
        .selectExpr("*", shifts_expr)
        .selectExpr(
            "doc_id",
            "start + shift AS start",
            f"xxhash64({window_expr}) AS anchor",
            f"{window_expr} AS piece",
        )
    )
    partitioned = (
        extract_candidates(hot=False)
        .union(deduplicate(hot_windows))
        .repartition("anchor")
    )
    return deduplicate(partitioned).sortWithinPartitions("anchor")


def _split_at_anchor_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split a sorted stream of segments into shards, keeping each anchor in a single shard."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        shard_starts = group_starts[
            run_start_mask(byte_view(batch["piece"])[1][group_starts] // _SHARD_BYTES)
        ]
        for start, end in zip(shard_starts, shard_starts[1:]):
            yield batch[start:end]
        pending = [batch[start:] for start in shard_starts[-1:]]
    yield from pending


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of positions where a substring of ``length`` bytes occurs for the first time."""
    for shard in _split_at_anchor_boundaries(batches):
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = byte_view(shard["piece"])
        segment_ids = parent_indices(np.diff(offsets))
        suffixes = build_suffix_array(data + np.int64(1))
        fits_in_segment = np.arange(len(data)) + length <= offsets[1:][segment_ids]
        suffixes = suffixes.compress(fits_in_segment[suffixes])

        prefixes = sliding_window_view(data, length)[suffixes]
        is_new_prefix = np.concatenate(
            [[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)]
        )
        first_positions = np.sort(
            np.minimum.reduceat(suffixes, np.flatnonzero(is_new_prefix))
        )

        segment_ids = segment_ids[first_positions]
        runs = np.flatnonzero(
            run_start_mask(first_positions - np.arange(len(first_positions)))
            | run_start_mask(segment_ids)
        )
        starts = (shard["start"].to_numpy() - offsets[:-1])[
            segment_ids[runs]
        ] + first_positions[runs]
        ends = starts + np.diff(runs, append=len(first_positions))
        columns = [
            shard["doc_id"].take(segment_ids[runs]),
            np.int32(starts),
            np.int32(ends),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "end"])


def _merge_duplicate_spans(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge candidate substrings that are not first occurrences into duplicate spans.

    First-occurrence ranges lie within candidate ranges, so each boundary toggles duplicate status.
    """
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        merged_spans = []
        for bounds in objects(batch["bounds"]):
            spans = []
            intervals = np.sort(bounds).reshape(-1, 2)
            for start, end in intervals[intervals[:, 0] < intervals[:, 1]].tolist():
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end + length - 1))
            merged_spans.append(spans or None)
        columns = {
            "doc_id": batch["doc_id"],
            "spans": pa.array(merged_spans, span_type),
        }
        yield pa.record_batch(columns).drop_null()


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that lie outside ``spans``."""

    def remove_from_text(
        data: bytes, starts: np.ndarray | None, ends: np.ndarray | None
    ) -> bytes:
        if starts is None:
            return data
        fragments = [
            data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
        ]
        if whole_characters:
            fragments = [
                fragment.decode(errors="ignore").encode() for fragment in fragments
            ]
        return b"".join(fragments)

    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(remove_from_text, objects(texts), objects(starts), objects(ends)),
            pa.binary(),
        )

    return F.arrow_udf(remove_from_batch, "binary")(text, spans["start"], spans["end"])
