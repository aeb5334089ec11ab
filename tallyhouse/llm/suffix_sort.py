"""Sort suffixes with comparisons that take logarithmic time.

Polynomial prefix hashes give a constant-time probabilistic test of substring equality. A binary
search uses it to find the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. A vectorized mergesort runs these comparisons for all groups in a batch at once. The
result is verified against the bytes, and the sort is retried with another base if a hash collision
made it incorrect.

Unsigned 32-bit symbols, such as word ids, can be used instead of bytes.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.batches import places

_PAIRS_PER_CHECK = 2048


class SuffixArray(NamedTuple):
    """A suffix array, where ``shared[i]`` is the LCP length of ``order[i]`` and its predecessor.

    The length is -1 for the first suffix of a group.
    """

    order: np.ndarray
    shared: np.ndarray


def hash_bases() -> Iterator[int]:
    """Return an infinite, deterministic sequence of odd hash bases."""
    return (
        int(np.random.default_rng(seed).integers(2**60)) * 8 + 5 for seed in count()
    )


def powers_of(base: int, length: int) -> np.ndarray:
    """Return ``base**1`` through ``base**length``, modulo 2**64 like all hash arithmetic here."""
    powers = np.full(length, base, np.uint64)
    return np.cumprod(powers, out=powers)


def prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return the hash of every prefix of ``data``, starting with the empty prefix."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers[: len(data)], out=sums[1:])
    return np.cumsum(sums, out=sums)


class _HashedSuffixes:
    """Suffixes of ``data``, truncated to ``lengths``. Methods take arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        powers = powers_of(base, len(data) + 1)
        self._prefixes = prefix_hashes(data, powers)
        self._before = self._prefixes[starts]
        self._scale = powers[starts]

    def _look_equal(
        self, a: np.ndarray, b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Compare prefix hashes, cross-multiplying because each is scaled by its start's power."""
        hash_a = self._prefixes[self.starts[a] + length] - self._before[a]
        hash_b = self._prefixes[self.starts[b] + length] - self._before[b]
        return hash_a * self._scale[b] == hash_b * self._scale[a]

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        mismatched = np.flatnonzero(~self._look_equal(a, b, lcp))
        a = a[mismatched]
        b = b[mismatched]
        high = lcp[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            equal = self._look_equal(a, b, middle)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle)
        lcp[mismatched] = low
        return lcp

    def difference(
        self, a: np.ndarray, b: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Return ``a``'s byte minus ``b``'s at ``offset``, using -1 past the end of a suffix."""

        def get_symbol(suffix: np.ndarray) -> np.ndarray:
            value = self.data.take(self.starts[suffix] + offset, mode="clip").astype(
                np.int64
            )
            return np.where(offset < self.lengths[suffix], value, -1)

        return get_symbol(a) - get_symbol(b)

    def are_in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw data that every pair has ``a <= b`` and LCP length ``lcp``."""
        both_exhausted = (self.lengths[a] == lcp) & (self.lengths[b] == lcp)
        if not (both_exhausted | (self.difference(a, b, lcp) < 0)).all():
            return False
        width = int(lcp.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        for start in range(0, len(a), _PAIRS_PER_CHECK):
            chunk = slice(start, start + _PAIRS_PER_CHECK)
            mismatches = (
                windows[self.starts[a[chunk]]] != windows[self.starts[b[chunk]]]
            )
            mismatches[:, -1] = True
            if (mismatches.argmax(axis=1) < lcp[chunk]).any():
                return False
        return True


def _mergesort(suffixes: _HashedSuffixes, index_in_group: np.ndarray) -> np.ndarray:
    """Mergesort bottom-up, inserting each right run's suffixes into the left by binary search."""
    order = np.arange(len(index_in_group))
    for level in range(int(index_in_group.max(initial=0)).bit_length()):
        width = 1 << level
        right = np.flatnonzero(index_in_group & width)
        high = right - (index_in_group[right] & (width - 1))
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            a, b = order[middle], order[right[active]]
            sorts_after = (
                suffixes.difference(a, b, suffixes.common_extension(a, b)) <= 0
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        order = np.insert(
            np.delete(order, right), low - np.searchsorted(right, low), order[right]
        )
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the strings ``data[start:start + length]`` within each contiguous group."""
    _, index_in_group = places(group_sizes)
    non_first = np.flatnonzero(index_in_group)
    for base in bases or hash_bases():
        suffixes = _HashedSuffixes(data, starts, lengths, base)
        order = _mergesort(suffixes, index_in_group)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.are_in_order(
            order[non_first - 1], order[non_first], lcp[non_first]
        ):
            return SuffixArray(order, lcp)
    raise ValueError("Every hash base collided")
