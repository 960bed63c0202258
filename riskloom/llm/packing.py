"""Pack documents into training sequences, splitting only those that exceed the sequence capacity."""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from riskloom.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    checkpoint_table,
)
from riskloom.llm.packing_plan import Configuration, plan_sequences
from riskloom.llm.tokenization import encode_batches, broadcast_tokenizer
from riskloom.operators.ordered import running_totals
from riskloom.sources.tables import small_table

_SLOT_SCHEMA = "size long, first long, end long, copies long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks every ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian unsigned
    32-bit integers. Null or empty text yields only ``eos_id``. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_batches(
            batches, tokenizer_broadcast, eos_id
        ):
            chunk_counts = -(-np.diff(offsets) // capacity)
            row_indices = parent_indices(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                np.diff(offsets)[row_indices] - chunk_indices * capacity, capacity
            )
            columns = [
                doc_ids[row_indices],
                np.int32(chunk_indices),
                chunk_indices * capacity,
                lengths,
            ]
            columns.append(to_binary_array(token_ids, lengths_to_offsets(lengths)))
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_encoded_texts(deduplicate_by_id(docs)).mapInArrow(
        chunk_batches, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to chunks keyed by ``doc_id`` and ``piece``.

    The plan depends only on the ``length`` histogram, so it has a few rows per possible length
    regardless of corpus size. The n-th chunk of each length is assigned to the n-th slot for that
    length. Sequence ids are consecutive and start at 0. All other columns are preserved.
    """
    chunks = checkpoint_table(chunks)
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        demand[length] = count
    slots = small_table(
        chunks.sparkSession, _slots(plan_sequences(demand, capacity)), _SLOT_SCHEMA
    )

    keyed_chunks = chunks.selectExpr(
        "length AS size",
        "struct(doc_id, piece) AS key",
        "1 AS pieces",
        "struct(*) AS row",
    )
    rank = F.col("pieces_so_far") - 1 - F.col("first")
    assigned_chunks = (
        running_totals(keyed_chunks, ["size"], "key", ["pieces"])
        .join(F.broadcast(slots), "size")
        .where("pieces_so_far > first AND pieces_so_far <= end")
        .withColumn("rank", rank)
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.expr("first_sequence + rank div copies"))
        .withField("offset", F.expr("first_offset + rank % copies * size"))
    )
    return assigned_chunks.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, doc_ids, offsets, ids)`` training sequences."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row with the chunk rank range for each configuration and length."""
    next_rank, sequence_id = Counter(), 0
    for lengths, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * count, copies, sequence_id, offset
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
