"""Detect test set contamination using BM25 retrieval and question/answer n-gram overlap."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bm25 import Bm25Index
from riskloom.llm.buffers import (
    iter_bounded_batches,
    objects,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from riskloom.llm.corpus import select_encoded_texts, checkpoint_table, to_utf8_bytes
from riskloom.llm.words import TokenizedTexts
from riskloom.operators.ordered import running_totals
from riskloom.sources.tables import small_table

# Maximum bytes of test text per broadcast index. Larger benchmarks take one pass per shard.
MAX_INDEX_BYTES = 8 << 20

_PASSAGE_WORDS = 128
_NGRAM_SIZE = 3
_BATCH_BYTES = 1 << 18
_MATCH_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double"


def split_question_answer(items_df: DataFrame) -> DataFrame:
    """Split the ``text`` of test items into ``question`` and ``answer``.

    The answer follows the last ``Answer:`` or ``A:``, falling back to the last question mark. A
    text with neither is treated as a completion task, whose answer is the second half of its words.
    """
    marker_pattern = r"(?s)^(.*\S)\s+(?:Answer|A):(.*)$"
    question_pattern = r"(?s)^(.*\?)(.*)$"
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    midpoint = F.ceil(F.size(words) / 2).cast("int")
    halves = F.slice(words, 1, midpoint), F.slice(words, midpoint + 1, midpoint)
    question, answer = (
        F.when(
            F.col("text").rlike(marker_pattern),
            F.regexp_extract("text", marker_pattern, group),
        )
        .when(
            F.col("text").contains("?"),
            F.regexp_extract("text", question_pattern, group),
        )
        .otherwise(F.array_join(halves[group - 1], " "))
        for group in (1, 2)
    )
    return items_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    min_score: float = 0.5,
    min_overlap: float = 0.5,
    min_words: int = 5,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, bm25, question_overlap, answer_overlap)`` for each leak.

    ``items_df`` has ``item_id``, ``question`` and ``answer``. Documents are split into passages
    that overlap by the length of the longest item. Each passage retrieves all items whose BM25
    score, normalized by the item's own score, is at least ``min_score``. A candidate is a leak if
    the passage's word trigrams cover at least ``min_overlap`` of both the question and the answer.
    The highest-scoring passage is reported. Matching ignores case and punctuation.

    A null or empty question or answer counts as fully covered. Items shorter than ``min_words``
    are skipped to avoid false positives. Rows with a null id are ignored, and null texts are
    treated as empty. If rows share a ``doc_id``, a leak in any of them is reported for that id.
    """
    if min_score <= 0 or min_words < 1:
        raise ValueError("min_score and min_words must be positive")
    texts_df = select_encoded_texts(docs_df).where("doc_id IS NOT NULL")
    shard_results = [small_table(docs_df.sparkSession, [], _MATCH_SCHEMA)]
    for shard in _partition_items(items_df, index_bytes):
        if index_data := _build_index(shard, min_words):
            broadcast_index = docs_df.sparkSession.sparkContext.broadcast(index_data)
            search = partial(
                _search_partition,
                shared=broadcast_index,
                min_score=min_score,
                min_overlap=min_overlap,
            )
            shard_results.append(texts_df.mapInArrow(search, _MATCH_SCHEMA))
    best_match = F.max(F.struct("bm25", "question_overlap", "answer_overlap")).alias(
        "best"
    )
    matches_df = (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
    )
    return matches_df.select("doc_id", "item_id", "best.*")


def contamination_report(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, question_overlap, answer_overlap)`` for each row.

    Each overlap is the maximum across the document's leaks, or 0 if it has none.
    """
    overlap_columns = ("question_overlap", "answer_overlap")
    leak_summary_df = leaks_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in overlap_columns),
    )
    return (
        docs_df.select("doc_id")
        .join(leak_summary_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_columns),
        )
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop contaminated documents and rows with a null id, preserving the input schema."""
    contaminated_ids_df = checkpoint_table(leaks_df.select("doc_id").distinct()).hint(
        "shuffle_hash"
    )
    return (
        docs_df.where("doc_id IS NOT NULL")
        .join(contaminated_ids_df, "doc_id", "anti")
        .to(docs_df.schema)
    )


def _partition_items(items_df: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate items and split them into shards, from shortest to longest.

    A shard exceeds ``index_bytes`` by at most one item.
    """
    text_columns = [to_utf8_bytes(name).alias(name) for name in ("question", "answer")]
    distinct_df = (
        items_df.select(F.col("item_id").cast("long").alias("item_id"), *text_columns)
        .dropna()
        .distinct()
    )
    sized_df = distinct_df.withColumn(
        "size", F.length("question") + F.length("answer") + 8
    )
    keyed_df = sized_df.withColumn(
        "place", F.struct("size", "item_id", "question", "answer")
    )
    totals_df = running_totals(
        keyed_df.withColumn("all", F.lit(0)), ["all"], "place", ["size"]
    )
    sharded_df = totals_df.select(
        *distinct_df.columns, F.expr(f"size_so_far div {index_bytes} AS part")
    )
    sharded_df = checkpoint_table(sharded_df)
    for (shard_id,) in sorted(sharded_df.select("part").distinct().collect()):
        yield sharded_df.where(F.col("part") == shard_id).toArrow().sort_by("item_id")


def _build_index(items: pa.Table, min_words: int) -> dict | None:
    """Build a shard's BM25 index and verification data as a plain dict that any worker can load."""
    qa_pairs = np.column_stack([objects(items["question"]), objects(items["answer"])])
    tokens = TokenizedTexts(qa_pairs.ravel())
    word_counts = np.diff(tokens.offsets).reshape(-1, 2)
    has_min_words = word_counts.sum(axis=1) >= min_words
    if not has_min_words.any():
        return None
    hashes = tokens.hashes()[np.repeat(has_min_words, word_counts.sum(axis=1))]
    offsets = lengths_to_offsets(word_counts[has_min_words].ravel())
    return {
        "index": vars(Bm25Index.build(hashes, offsets[::2])),
        "item_ids": items["item_id"].to_numpy()[has_min_words],
        "words": hashes,
        "offsets": offsets,
    }


def _search_partition(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    min_score: float,
    min_overlap: float,
) -> Iterator[pa.RecordBatch]:
    index_data = shared.value
    index = Bm25Index(**index_data["index"])
    max_item_length = np.diff(index_data["offsets"][::2]).max()
    for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
        tokens = TokenizedTexts(objects(batch["text"]))
        hashes = tokens.hashes()
        doc_ids = batch["doc_id"].to_numpy()
        text_indices, starts, lengths = _split_passages(tokens.offsets, max_item_length)
        leaks = []
        for query, item, score in index.search(hashes, starts, lengths, min_score):
            passage = hashes[starts[query] :][: lengths[query]].tolist()
            question_start, answer_start, end = index_data["offsets"][
                2 * item : 2 * item + 3
            ]
            question_overlap = _ngram_overlap(
                index_data["words"][question_start:answer_start].tolist(), passage
            )
            if question_overlap >= min_overlap:
                answer_overlap = _ngram_overlap(
                    index_data["words"][answer_start:end].tolist(), passage
                )
                if answer_overlap >= min_overlap:
                    id_pair = doc_ids[text_indices[query]], index_data["item_ids"][item]
                    leaks.append(
                        (*id_pair, round(score, 9), question_overlap, answer_overlap)
                    )
        if leaks:
            column_names = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
            yield pa.record_batch(list(zip(*leaks)), column_names)


def _split_passages(
    offsets: np.ndarray, max_item_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and length of each sliding-window passage.

    Any ``max_item_length`` consecutive words of a text fall within at least one passage.
    """
    window_size = max(_PASSAGE_WORDS, 2 * max_item_length)
    stride = window_size - max_item_length + 1
    passage_counts = 1 + -(-np.maximum(np.diff(offsets) - window_size, 0) // stride)
    text_indices = parent_indices(passage_counts)
    starts = offsets[text_indices] + stride * concat_ranges(0, passage_counts)
    return (
        text_indices,
        starts,
        np.minimum(window_size, offsets[text_indices + 1] - starts),
    )


def _ngram_overlap(tokens: list[int], passage: list[int]) -> float:
    """Return the fraction of tokens covered by trigrams that also occur in the passage.

    A sequence shorter than a trigram must match in full.
    """
    if not tokens:
        return 1.0
    ngram_size = min(_NGRAM_SIZE, len(tokens))
    passage_ngrams = set(zip(*(passage[shift:] for shift in range(ngram_size))))
    ngrams = enumerate(zip(*(tokens[shift:] for shift in range(ngram_size))))
    covered = {
        start + k
        for start, ngram in ngrams
        if ngram in passage_ngrams
        for k in range(ngram_size)
    }
    return len(covered) / len(tokens)
