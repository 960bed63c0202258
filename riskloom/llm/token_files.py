"""Binary file format for a tokenised corpus, with random access to any range of token ids.

Each file holds whole documents in ascending ``doc_id`` order, and no two files overlap. All
numbers are little-endian:

=====================  ================================================================
8 bytes                magic bytes ``PFORIDS1``
2 x int64              document count and block count
int64 per document     ``doc_id``
int64 per document, 1  token offset of each document, then the file's total token count
uint32 per block, 1    word offset of each block, then the total word count
uint32 words           blocks encoded by :mod:`riskloom.llm.pfor`
1 byte                 a line feed
=====================  ================================================================

The files are committed by Spark's text writer, one record per file, so they can be written to any
file system Spark supports and a lost executor leaves no partial file. The writer appends the final
line feed and names the files ``part-*.txt``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import pfor
from riskloom.llm.buffers import (
    to_binary_array,
    iter_bounded_ranges,
    lengths_to_offsets,
)
from riskloom.llm.corpus import (
    select_encoded_texts,
    deduplicate_by_id,
    checkpoint_table,
)
from riskloom.llm.tokenization import encode_batches, broadcast_tokenizer
from riskloom.operators.ordered import running_totals

_MAGIC = b"PFORIDS1"

# Token ids encoded or decoded per batch, small enough to fit in the CPU cache.
_BATCH_TOKENS = 2048 * pfor.BLOCK_SIZE


class TokenFile:
    """Reader for a token file given as bytes or a memory map. Usable in training without Spark."""

    def __init__(self, content):
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("this is not a token file")
        self._content, self._read = content, len(_MAGIC)
        num_docs, num_blocks = self._next("<i8", 2)
        self.doc_ids = self._next("<i8", num_docs)
        self.offsets = self._next("<i8", num_docs + 1)
        self._index = self._next("<u4", num_blocks + 1)
        self._words = self._next("<u4", self._index[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, decoding only the blocks needed."""
        block_starts = self._index[
            start // pfor.BLOCK_SIZE : -(-end // pfor.BLOCK_SIZE)
        ]
        return pfor.decode(self._words, block_starts)[start % pfor.BLOCK_SIZE :][
            : end - start
        ]

    def _next(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._content, dtype, count, self._read)
        self._read += values.nbytes
        return values


def serialize_token_file(
    token_batches: Iterator[tuple[np.ndarray, ...]], file_tokens: int, percentile: float
) -> bytes | None:
    """Serialize the next ``(doc_ids, ids, offsets)`` batches until ``file_tokens`` is reached."""
    doc_id_batches, lengths, blocks = [], [], []
    pending_ids, num_tokens = np.empty(0, "<u4"), 0
    for doc_ids, ids, offsets in token_batches:
        doc_id_batches.append(doc_ids.copy())
        lengths.append(np.diff(offsets))
        num_tokens += len(ids)
        ids = np.concatenate([pending_ids, ids])
        *full_chunks, pending_ids = np.split(
            ids, range(_BATCH_TOKENS, len(ids), _BATCH_TOKENS)
        )
        blocks += [pfor.encode(chunk, percentile) for chunk in full_chunks]
        if num_tokens >= file_tokens:
            break
    if not doc_id_batches:
        return None
    payloads, indexes = zip(*blocks, pfor.encode(pending_ids, percentile))
    index = lengths_to_offsets(
        np.concatenate([np.diff(starts) for starts in indexes])
    ).astype("<u4")
    offsets = lengths_to_offsets(np.concatenate(lengths))
    header = np.concatenate(
        [[len(offsets) - 1, len(index) - 1], *doc_id_batches, offsets]
    )
    return b"".join([_MAGIC, header.astype("<i8"), index, *payloads])


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 22,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new directory.

    A file is closed once it has at least ``file_tokens`` tokens. Null or empty text is encoded as
    just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by it.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_batches = encode_batches(batches, tokenizer_broadcast, end_id)
        while content := serialize_token_file(token_batches, file_tokens, percentile):
            yield pa.record_batch({"content": [content]})

    texts_df = select_encoded_texts(deduplicate_by_id(docs))
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files_df = sorted_df.mapInArrow(serialize_partition, "content binary").selectExpr(
        "string(content)"
    )
    files_df.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep="\n"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files as ``(doc_id, ids)``, with ids packed as little-endian uint32 values."""

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_token_files(batches):
            for start, end in iter_bounded_ranges(file.offsets, _BATCH_TOKENS):
                offsets = file.offsets[start : end + 1]
                ids = to_binary_array(
                    file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield pa.record_batch({"doc_id": file.doc_ids[start:end], "ids": ids})

    return _read_binary_files(spark, path).mapInArrow(
        decode_partition, "doc_id long, ids binary"
    )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens)``; ``start`` is the global token offset by ``doc_id``."""

    def read_doc_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _iter_token_files(batches):
            yield pa.record_batch(
                {"doc_id": file.doc_ids, "size": np.diff(file.offsets)}
            )

    sizes_df = checkpoint_table(
        _read_binary_files(spark, path).mapInArrow(
            read_doc_sizes, "doc_id long, size long"
        )
    )
    totals_df = running_totals(
        sizes_df.withColumn("all", F.lit(0)), ["all"], "doc_id", ["size"]
    )
    return totals_df.selectExpr(
        "doc_id", "size_so_far - size AS start", "size AS n_tokens"
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    )


def _iter_token_files(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenFile]:
    for batch in batches:
        for content in batch["content"]:
            yield TokenFile(content.as_py())
