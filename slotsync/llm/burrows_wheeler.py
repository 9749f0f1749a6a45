"""Longest common prefix (LCP) array construction using the Burrows-Wheeler transform (BWT).

Follows Beller et al., "Computing the Longest Common Prefix Array Based on the Burrows-Wheeler
Transform" (2013). The text is an array of symbols from 0 to 256 and is treated as cyclic.
"""

import numpy as np

from slotsync.llm.arrays import stable_argsort

SYMBOL_BITS = 9


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols."""
    prefix_length = max((64 - len(text).bit_length()) // SYMBOL_BITS, 1)
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys = keys << SYMBOL_BITS | np.roll(text, -offset)
    suffix_array = stable_argsort(keys)
    while prefix_length < depth:
        sorted_keys = keys[suffix_array]
        ranks = np.zeros(len(text), np.int64)
        ranks[suffix_array[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks * (ranks[suffix_array[-1]] + 1) + np.roll(ranks, -prefix_length)
        suffix_array = stable_argsort(keys)
        prefix_length *= 2
    return suffix_array


class BurrowsWheelerTransform:
    """The symbols that precede the sorted suffixes, stored in a wavelet matrix.

    The levels stably sort the symbols starting from the least significant bit, so traversing all
    levels maps an interval to the rows of the suffixes that are one symbol longer (LF mapping).
    """

    def __init__(self, text: np.ndarray, suffix_array: np.ndarray) -> None:
        codes = (np.cumsum(np.bincount(text) > 0) - 1).astype(np.uint16)
        symbols = codes[text[suffix_array - 1]]
        self.size = len(text)
        self._run = np.cumsum(symbols != np.roll(symbols, 1), dtype=np.int32)
        self._longer = np.empty(self.size, np.int32)
        self._longer[np.argsort(symbols, kind="stable")] = np.arange(
            self.size, dtype=np.int32
        )
        self._zeros_before = []
        for bit in range(int(codes[-1]).bit_length()):
            is_zero = symbols & (1 << bit) == 0
            zero_ranks = np.zeros(self.size + 1, np.int32)
            np.cumsum(is_zero, out=zero_ranks[1:])
            self._zeros_before.append(zero_ranks)
            symbols = np.concatenate(
                [symbols.compress(is_zero), symbols.compress(~is_zero)]
            )

    def extend_backward(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array intervals to the intervals of all their one-symbol left extensions."""
        # Fast path: most intervals fall within a single BWT run and can be LF-mapped directly.
        is_single_run = self._run.take(low) == self._run.take(high - 1)
        mapped_low = self._longer.take(low.compress(is_single_run))
        mapped_high = mapped_low + (high - low).compress(is_single_run)
        low = low.compress(~is_single_run)
        high = high.compress(~is_single_run)
        for zero_ranks in self._zeros_before:
            low_rank = zero_ranks.take(low)
            high_rank = zero_ranks.take(high)
            low = np.concatenate([low_rank, low - low_rank + zero_ranks[-1]])
            high = np.concatenate([high_rank, high - high_rank + zero_ranks[-1]])
            nonempty = np.flatnonzero(low < high)
            low = low.take(nonempty)
            high = high.take(nonempty)
        return np.concatenate([mapped_low, low]), np.concatenate([mapped_high, high])


def build_lcp_array(bwt: BurrowsWheelerTransform, max_length: int) -> np.ndarray:
    """Return each suffix's LCP length with the previous sorted suffix, capped at ``max_length``.

    Substrings are extended breadth-first. The first interval to end at a boundary belongs to a
    substring one symbol longer than the LCP at that boundary, so values are found in increasing
    order and the search can stop at ``max_length``. Only intervals that end at an unvisited
    boundary are extended further.
    """
    lcp = np.full(bwt.size + 1, max_length, np.min_scalar_type(max_length))
    lcp[[0, -1]] = 0
    low = np.array([0], np.int32)
    high = np.array([bwt.size], np.int32)
    for length in range(max_length):
        low, high = bwt.extend_backward(low, high)
        unvisited = np.flatnonzero(lcp.take(high) == max_length)
        low = low.take(unvisited)
        high = high.take(unvisited)
        lcp[high] = length
    return lcp[:-1]
