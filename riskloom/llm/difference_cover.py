"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from riskloom.llm.buffers import run_start_mask

# Three symbols or ranks are packed into one 64-bit sort key, which limits the text length.
_SYMBOL_BITS = 21
MAX_SYMBOLS = 3 * (1 << _SYMBOL_BITS) // 2 - 3


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be in [1, 2**21 - 1]."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(
            f"at most {MAX_SYMBOLS} symbols can be sorted at once, not {size}"
        )
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    sample = _sort_sample_suffixes(text, size)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_suffixes(text, rank, sample[sample < size], size)


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by leading triple, recursing on ties."""
    # The first half must end in a padded triple so that comparisons never cross into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = (text[:-2] << 2 * _SYMBOL_BITS | text[1:-1] << _SYMBOL_BITS | text[2:])[
        sample
    ]
    order = np.argsort(triples)
    triple_ranks = np.cumsum(run_start_mask(triples[order]))
    if triple_ranks[-1] < len(sample):
        reduced_text = np.empty_like(triple_ranks)
        reduced_text[order] = triple_ranks
        order = build_suffix_array(reduced_text)
    return sample[order]


def _merge_suffixes(
    text: np.ndarray, rank: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample.

    After one or two symbols, both suffixes in a comparison reach sample positions with known ranks.
    """
    mod1_keys = text[:-1] << _SYMBOL_BITS | rank[1:]
    mod2_keys = text[:-2] << 2 * _SYMBOL_BITS | mod1_keys[1:]
    non_sample = 3 * np.argsort(mod1_keys[:size:3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        mod1_keys[sample.compress(is_mod1)], mod1_keys[non_sample]
    )
    positions += np.searchsorted(
        mod2_keys[sample.compress(~is_mod1)], mod2_keys[non_sample]
    )
    merged = np.full(size, -1)
    merged[positions] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged
