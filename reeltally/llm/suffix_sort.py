"""Suffix sorting with mergesort and polynomial prefix hashes.

Each comparison takes logarithmic time: a binary search over the hashes finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Because hashes can collide,
the result is verified against the raw bytes and the sort is retried with another base if needed.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reeltally.llm.arrays import concat_ranges, mix64


class HashPowers:
    """Precomputed powers of an odd base and of its inverse, modulo 2**64."""

    def __init__(self, base: int, length: int) -> None:
        self.rising = np.full(length, base, np.uint64).cumprod()
        self.falling = np.full(length, pow(base, -1, 1 << 64), np.uint64).cumprod()
        self.falling *= np.uint64(base)

    def prefix_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return prefix hashes; `data[i:j]` hashes to `(result[j] - result[i]) * falling[i]`."""
        prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.rising[: len(data)], out=prefixes[1:])
        return prefixes


def iter_hash_bases() -> Iterator[int]:
    """Return an infinite, deterministic sequence of hash bases."""
    return (int(mix64(np.array([seed], np.uint64))[0]) | 1 for seed in count(1))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` bytes. Every suffix must be at least that long.

    `group_offsets` splits `starts` into groups that are sorted independently. Returns the sorted
    starts and a mask of the suffixes whose first `depth` bytes match the previous one in the group.
    """
    same_as_prev = np.ones(len(starts), bool)
    same_as_prev[group_offsets[:-1]] = False
    for base in bases or iter_hash_bases():
        sorted_starts = _SuffixComparator(data, depth, base).mergesort(
            starts, group_offsets
        )
        prefixes = (
            sliding_window_view(data, depth)[sorted_starts].view(f"S{depth}").ravel()
        )
        if not (same_as_prev[1:] & (prefixes[1:] < prefixes[:-1])).any():
            same_as_prev[1:] &= prefixes[1:] == prefixes[:-1]
            return sorted_starts, same_as_prev
    raise ArithmeticError("The hashes collide under every base given")


class _SuffixComparator:
    """Vectorized suffix comparison and a mergesort built on it."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        powers = HashPowers(base, len(data))
        self._data, self._depth = data, depth
        self._prefixes = powers.prefix_hashes(data)
        self._scales = powers.falling

    def mergesort(self, starts: np.ndarray, group_offsets: np.ndarray) -> np.ndarray:
        """Run a bottom-up mergesort on all groups at once."""
        group_starts = group_offsets[:-1]
        group_ends = group_offsets[1:]
        width = 1
        while (unsorted := group_ends - group_starts > width).any():
            group_starts = group_starts[unsorted]
            group_ends = group_ends[unsorted]
            merge_counts = (group_ends - group_starts + width - 1) // (2 * width)
            left_starts = np.repeat(
                group_starts, merge_counts
            ) + 2 * width * concat_ranges(0, merge_counts)
            right_ends = np.minimum(
                left_starts + 2 * width, np.repeat(group_ends, merge_counts)
            )
            starts = self._merge(starts, left_starts, right_ends, width)
            width *= 2
        return starts

    def _merge(
        self,
        starts: np.ndarray,
        left_starts: np.ndarray,
        right_ends: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Merge each left run of `width` suffixes with the run that follows it.

        Insertion points are found for the last suffix of the left run, then the middle one, and so
        on. Bounding each search by the neighboring insertion points keeps the comparisons linear.
        """
        source_idx = left_starts[:, None] + np.arange(width)
        insert_idx = np.empty((len(left_starts), width + 1), np.int64)
        insert_idx[:, 0] = left_starts + width
        insert_idx[:, width] = self._search(
            starts, source_idx[:, -1], left_starts + width, right_ends
        )
        step = width
        while step := step // 2:
            low = insert_idx[:, : -1 : 2 * step]
            high = insert_idx[:, 2 * step :: 2 * step]
            positions = self._search(
                starts, source_idx[:, step - 1 :: 2 * step], low, high
            )
            insert_idx[:, step :: 2 * step] = positions.reshape(low.shape)

        target_idx = insert_idx[:, 1:] + np.arange(-width, 0)
        is_remaining, is_free = np.ones((2, len(starts)), bool)
        is_remaining[source_idx], is_free[target_idx] = False, False
        merged = np.empty_like(starts)
        merged[target_idx], merged[is_free] = starts[source_idx], starts[is_remaining]
        return merged

    def _search(
        self,
        starts: np.ndarray,
        source_idx: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Binary search each sorted range for the leftmost insertion point of its source suffix."""
        search_keys = starts[source_idx.ravel()]
        low = low.flatten()
        high = high.flatten()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_less = self._less(starts[mid], search_keys[pending])
            low[pending[is_less]], high[pending[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            pending = pending[low[pending] < high[pending]]
        return low

    def _less(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self._common_extension(a, b, self._depth - 1)
        return self._data[a + lcp] < self._data[b + lcp]

    def _common_extension(
        self, a: np.ndarray, b: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the hash-based LCP length of each suffix pair, capped at `max_length`."""
        prefixes = self._prefixes
        prefix_a, prefix_b = prefixes[a], prefixes[b]
        scale_a = self._scales[a]
        scale_b = self._scales[b]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(max_length.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_length)
            hash_a = (prefixes[a + candidate] - prefix_a) * scale_a
            hash_b = (prefixes[b + candidate] - prefix_b) * scale_b
            lcp = np.where(hash_a == hash_b, candidate, lcp)
        return lcp
