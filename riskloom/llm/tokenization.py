"""Tokenise whole documents with a ``tokenizers`` file, encoding each distinct word once."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.errors import MissingInputError
from riskloom.llm.buffers import (
    to_binary_array,
    iter_bounded_batches,
    iter_bounded_ranges,
    byte_view,
    objects,
    lengths_to_offsets,
)
from riskloom.llm.word_cache import WordCache

_BATCH_BYTES = 1 << 20
_CALL_BYTES = 1 << 10
_PLAIN_WORD_PATTERN = r"^ \pL+$"

# Word-by-word encoding is only enabled if it matches whole-text encoding on this text.
_PROBE_TEXT = (
    "It's  a test, no?\nYes:\n\nNo. ΟΔΟΣ e\u0301a \u00a0x 12 345 İz \t漢字 a.\nb;c!! \n"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local vocabulary file of a few megabytes to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def encode_batches(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, token ids and token offsets for each batch of documents.

    ``end_id`` is appended to each document. No other special tokens are added.
    """
    # Workers reuse broadcast values, so storing the encoder there keeps its cache across tasks.
    if "encoder" not in shared.value:
        shared.value["encoder"] = WordEncoder(shared.value["definition"])
    for batch in iter_bounded_batches(batches, "text", _BATCH_BYTES):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
            len(offsets)
        )


class WordEncoder:
    """Caching encoder that produces the same ids as whole-text tokenisation, several times faster.

    Texts are split at existing pre-tokenisation boundaries, and the tokenizer is only called for
    words missing from a bounded cache.
    """

    def __init__(self, definition: str, cached_words: int = 1 << 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        # Flag the ids that end a word, or that start one if the vocabulary encodes spaces as Ġ.
        self._marks_ends = bool(suffix)
        self._marks = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marks[token_id] = (
                token.endswith(suffix) if suffix else token.startswith("Ġ")
            )
        self._cache = WordCache(cached_words)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._word_by_word = np.array_equal(
            self._by_words(probe)[0], self._singly(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets of the text boundaries."""
        if self._word_by_word:
            return self._by_words(texts)
        ids, counts = self._singly(texts)
        return ids, lengths_to_offsets(counts)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_view(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(to_binary_array(data, boundaries))
        id_bytes, byte_offsets = byte_view(
            self._cached(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding and caching any misses."""
        is_hit, cached_ids = self._cache.get(words)
        misses = np.flatnonzero(~is_hit)
        is_plain = objects(
            pc.match_substring_regex(
                words.take(misses).view(pa.string()), _PLAIN_WORD_PATTERN
            )
        )
        positions = [np.flatnonzero(is_hit)]
        encodings = [cached_ids]
        for indices, encode in (
            (misses[is_plain], self._in_a_row),
            (misses[~is_plain], self._singly),
        ):
            ids, counts = encode(words.take(indices))
            positions.append(indices)
            encodings.append(to_binary_array(ids, lengths_to_offsets(counts)))
            self._cache.put(words.take(indices), encodings[-1])
        return pa.concat_arrays(encodings).take(
            np.argsort(np.concatenate(positions), kind="stable")
        )

    def _in_a_row(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words (a space, then letters) as concatenated text, halving the cost."""
        data, offsets = byte_view(words)
        batches = []
        for start, end in iter_bounded_ranges(offsets, _CALL_BYTES):
            ids, _ = self._call([data[offsets[start] : offsets[end]].tobytes()])
            markers = np.flatnonzero(self._marks[ids])
            boundaries = (
                np.append(0, markers + 1)
                if self._marks_ends
                else np.append(markers, len(ids))
            )
            is_aligned = (
                len(markers) == end - start
                and boundaries[0] == 0
                and boundaries[-1] == len(ids)
            )
            batches.append(
                (ids, np.diff(boundaries))
                if is_aligned
                else self._singly(words[start:end])
            )
        return _concat_token_batches(batches)

    def _singly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        values = objects(texts)
        ranges = iter_bounded_ranges(byte_view(texts)[1], _CALL_BYTES)
        return _concat_token_batches(
            [self._call(values[start:end]) for start, end in ranges]
        )

    def _call(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(
            map(len, ids), np.int64
        )


def _concat_token_batches(
    batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = zip((np.empty(0, "<u4"), np.empty(0, np.int64)), *batches)
    return np.concatenate(ids), np.concatenate(counts)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where splitting does not affect tokenisation.

    Splits are safe before a space followed by a visible character, between a letter and sentence
    punctuation, and after a single line break.
    """
    is_graphic = (data > ord(" ")) & (data < 0x7F)
    # No whitespace character has a UTF-8 lead byte from C3 to E0, or above E3.
    is_visible = is_graphic | (data >= 0xC3) & (data <= 0xE0) | (data > 0xE3)
    lowercase = data | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_punctuation = np.logical_or.reduce([data == byte for byte in b".,;:!?"])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[2:-1] |= is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
