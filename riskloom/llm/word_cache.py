"""Cache of token ids by word, backed by flat arrays for vectorised lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.buffers import byte_view, objects, concat_ranges

# Average bytes reserved per entry in each of the word and token id buffers.
_ENTRY_BYTES = 20
_HASH_MULTIPLIERS = np.random.default_rng(0).integers(1 << 32, size=64, dtype=np.uint32)


class WordCache:
    """Direct-mapped cache that holds at most ``capacity`` words and is cleared when full.

    Each word hashes to one slot, which points to the latest entry stored there. Keys are compared
    on every lookup, so a hash collision can only cause a miss.
    """

    def __init__(self, capacity: int):
        self._slots = np.zeros(3 * capacity + 1, np.int32)
        self._data = np.empty((2, _ENTRY_BYTES * capacity), np.uint8)
        self._offsets = np.zeros((2, capacity + 1), np.int32)
        self._size = 0

    def get(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache hit mask and the values of the hits. Words must be non-empty."""
        entries = self._slots[self._slot_of(words)]
        stored_words = self._column(0).take(
            pa.array(entries, mask=entries >= self._size)
        )
        is_hit = objects(pc.equal(stored_words, words).fill_null(False))
        return is_hit, self._column(1).take(entries[is_hit])

    def put(self, words: pa.Array, values: pa.Array) -> None:
        """Store the binary value of each word, or clear the cache if they do not fit."""
        new_size = self._size + len(words)
        for column, (data, offsets) in enumerate(map(byte_view, (words, values))):
            used_bytes = int(self._offsets[column, self._size])
            if (
                new_size >= self._offsets.shape[1]
                or used_bytes + len(data) > self._data.shape[1]
            ):
                self._size = 0
                return
            self._data[column, used_bytes : used_bytes + len(data)] = data
            self._offsets[column, self._size : new_size + 1] = used_bytes + offsets
        self._slots[self._slot_of(words)] = np.arange(self._size, new_size)
        self._size = new_size

    def _column(self, column: int) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self._offsets[column]),
            pa.py_buffer(self._data[column]),
        ]
        return pa.Array.from_buffers(pa.binary(), self._size, buffers)

    def _slot_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = byte_view(words)
        terms = (
            _HASH_MULTIPLIERS[
                concat_ranges(0, np.diff(offsets)) & len(_HASH_MULTIPLIERS) - 1
            ]
            * data
        )
        return np.add.reduceat(terms, offsets[:-1], dtype=np.uint32) % len(self._slots)
