"""Vectorised word splitting and 64-bit word hashing for batches of texts."""

from collections.abc import Iterable

import numpy as np

from riskloom.llm.buffers import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """UTF-8 texts split into lowercase words, defined as alphanumeric runs in any script.

    The words of text ``i`` are at indices ``[offsets[i], offsets[i + 1])``.
    """

    def __init__(self, texts: Iterable[bytes]):
        lowercased = [text.decode(errors="replace").lower() for text in texts]
        code_points = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
        )
        boundaries = np.flatnonzero(
            np.diff(np.strings.isalnum(code_points.view("<U1")))
        )
        self._before = boundaries[0::2]
        self._last = boundaries[1::2]
        self.offsets = np.searchsorted(
            self._before, lengths_to_offsets([len(t) + 1 for t in lowercased])
        )
        powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        # Normalises prefix sum differences so a word's polynomial hash is independent of position.
        self._scale = powers[::-1][self._before] * np.uint64(
            pow(_HASH_BASE, -len(powers), 1 << 64)
        )
        powers *= code_points
        self._sums = np.cumsum(powers, out=powers)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a hash of each word, truncated to its first ``prefix`` characters if given."""
        last = (
            self._last
            if prefix is None
            else np.minimum(self._last, self._before + prefix)
        )
        hashes = (self._sums[last] - self._sums[self._before]) * self._scale
        return (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
