"""Find duplicate windows in a batch of texts using a sparse suffix array over minimizers.

A window is a fixed-length substring. Its anchor (minimizer) is its shorter substring with the
smallest hash, so equal windows have equal anchors at the same offset, and adjacent windows usually
share one. Two windows are equal if and only if the texts match far enough on both sides of it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import Ragged, find_run_starts
from tallyhouse.llm.suffix_sort import powers_of, prefix_hashes, sort_suffixes

# Compute hashes in chunks that fit in the CPU cache.
_WINDOWS_PER_CHUNK = 2**15


class Anchors(NamedTuple):
    """Anchors in text order, each shared by the windows that start in ``[first, last]``."""

    row: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


class WindowRanges(NamedTuple):
    """Start positions of the first and last window recorded for each anchor, or -1 if none."""

    first: np.ndarray
    last: np.ndarray

    def add(self, anchor_indices: np.ndarray, starts: np.ndarray) -> None:
        """Record a window for each given anchor. Windows must be added from last to first."""
        self.first[anchor_indices] = starts[anchor_indices]
        self.last[anchor_indices] = np.maximum(
            self.last[anchor_indices], starts[anchor_indices]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class AnchorSelector:
    """Selects an anchor from ``choices`` candidate substrings per window of ``length`` bytes."""

    length: int
    choices: int
    base: int

    def find(self, texts: Ragged) -> Anchors:
        """Return the anchors of all windows in ``texts``."""
        anchor_len = self.length - self.choices + 1
        span = _WINDOWS_PER_CHUNK + self.length - 1
        powers = powers_of(self.base, span)
        scale_factors = powers[::-1].copy()
        offsets = np.arange(span, dtype=np.uint64)
        offset_mask = np.uint64(2 ** span.bit_length() - 1)
        anchor_chunks = [np.empty((len(Anchors._fields), 0), np.int64)]
        for start in range(0, len(texts.values) - self.length + 1, _WINDOWS_PER_CHUNK):
            prefixes = prefix_hashes(texts.values[start : start + span], powers)
            hashes = prefixes[anchor_len:] - prefixes[:-anchor_len]
            hashes *= scale_factors[: len(hashes)]
            minima = _sliding_minimum(
                hashes & ~offset_mask | offsets[: len(hashes)], self.choices
            )
            first = find_run_starts(minima)
            argmin = (minima[first] & offset_mask).astype(np.int64)
            row = np.searchsorted(texts.bounds, start + argmin, "right") - 1
            last = start + np.append(first[1:], len(minima)) - 1
            last = np.minimum(last, texts.bounds[row + 1] - self.length)
            first = np.maximum(start + first, texts.bounds[row])
            anchors = np.stack(
                [row, start + argmin, hashes[argmin].view(np.int64), first, last]
            )
            anchor_chunks.append(anchors[:, first <= last])
        anchors = np.hstack(anchor_chunks)
        # Merge duplicates: an anchor on a chunk boundary is found in both chunks.
        run_starts = find_run_starts(anchors[1])
        return Anchors(
            *anchors[:-1, run_starts], np.maximum.reduceat(anchors[-1], run_starts)
        )

    def match(
        self, data: np.ndarray, anchors: Anchors, group_sizes: np.ndarray
    ) -> tuple[WindowRanges, WindowRanges]:
        """Return each anchor group's repeated windows and one occurrence of each distinct window.

        Sorts the suffixes that start at the anchors and the reversed prefixes that end there. For
        each anchor offset within a window, runs with a long enough common prefix in the two sort
        orders give equivalence classes for the window's left and right sides.
        """
        left_len = anchors.position - anchors.first
        right_len = anchors.last + self.length - anchors.position
        right = sort_suffixes(data, anchors.position, right_len, group_sizes)
        left = sort_suffixes(
            data[::-1].copy(), len(data) - anchors.position, left_len, group_sizes
        )
        left_len, right_len = left_len[right.order], right_len[right.order]
        left_rank = np.argsort(left.order)[right.order]
        repeated, distinct = (
            WindowRanges(*np.full((2, len(left_len)), -1)) for _ in range(2)
        )
        for offset in range(self.choices):
            eligible = np.flatnonzero(
                (left_len >= offset) & (right_len >= self.length - offset)
            )
            right_class = np.cumsum(right.shared < self.length - offset)[eligible]
            left_class = np.cumsum(left.shared < offset)[left_rank[eligible]]
            window_keys = right_class * (len(left_len) + 1) + left_class
            order = np.argsort(window_keys, kind="stable")
            members = right.order[eligible[order]]
            run_starts = find_run_starts(window_keys[order])
            counts = np.diff(run_starts, append=len(members))
            window_starts = anchors.position - offset
            repeated.add(members[np.repeat(counts > 1, counts)], window_starts)
            distinct.add(members[run_starts], window_starts)
        return repeated, distinct
