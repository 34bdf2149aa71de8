"""Fixed-length sliding windows over a block of documents stored as one byte array.

A window's anchor is its minimizer: the minimum hash among its substrings of about half its length.
Identical windows have the same anchor regardless of position, and adjacent windows usually share
one, so a text has far fewer anchors than windows.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reeltally.llm.arrays import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mix64,
)
from reeltally.llm.suffix_sort import HashPowers, iter_hash_bases

# Hash windows in batches that fit in the CPU cache.
_BATCH_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of `count` windows that start at consecutive bytes and share an `anchor`."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        return self._make(column[rows] for column in self)

    def followed_by(self, other: Self) -> Self:
        return self._make(map(np.concatenate, zip(self, other, strict=True)))

    def split(self, max_windows: int) -> Self:
        """Split into runs of at most `max_windows` windows."""
        chunk_counts = -(-self.count // max_windows)
        repeated = self.take(np.repeat(np.arange(len(chunk_counts)), chunk_counts))
        offsets = max_windows * concat_ranges(0, chunk_counts)
        return repeated._replace(
            start=repeated.start + offsets,
            count=np.minimum(repeated.count - offsets, max_windows),
        )


class TextBlock:
    """Concatenated documents, sorted so byte positions are stable across tasks and retries."""

    def __init__(self, rows: pa.Table, window_size: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window_size
        self.doc_ids = rows["doc_id"].to_numpy()
        self.data, self.offsets = flatten_strings(rows["text"])
        self._powers = HashPowers(next(iter_hash_bases()), _BATCH_SIZE + window_size)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self.doc_ids[self._rows_at(positions)]

    def runs(self) -> AnchorRuns:
        """Return anchor runs for all windows that do not cross a document boundary."""
        num_substrings = self.window // 2 + 1
        num_windows = max(len(self.data) - self.window + 1, 0)
        start_limits = np.maximum(self.offsets[1:] - self.window + 1, self.offsets[:-1])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[start_limits] = is_boundary[
            ::_BATCH_SIZE
        ] = True

        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _BATCH_SIZE):
            min_hashes = self._least_hashes(
                self.data[offset : offset + _BATCH_SIZE + self.window - 1],
                num_substrings,
            )
            is_run_start = is_boundary[offset : offset + len(min_hashes)]
            is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[is_run_start])

        starts = np.flatnonzero(is_boundary[:num_windows])
        runs = AnchorRuns(
            starts, np.diff(starts, append=num_windows), mix64(np.concatenate(anchors))
        )
        return runs.take(starts < start_limits[self._rows_at(starts)]).split(
            num_substrings
        )

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for shift, power in enumerate(self._powers.rising[: self.window]):
            hashes += self.data[starts + shift] * power
        return mix64(hashes)

    def fragments(self, runs: AnchorRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes covered by the runs, and each run's offset into them."""
        lengths = runs.count + self.window - 1
        width = int(lengths.max(initial=1))
        padded = np.concatenate([self.data, np.zeros(width, np.uint8)])
        rows = sliding_window_view(padded, width)[runs.start]
        return rows[np.arange(width) < lengths[:, None]], counts_to_offsets(lengths)

    def without_windows(self, drop_mask: np.ndarray) -> pa.Table:
        """Remove windows that start where `drop_mask` is true, returning one row per document."""
        covered, width = drop_mask.copy(), 1
        while step := min(width, self.window - width):
            covered[step:] |= covered[:-step].copy()
            width += step

        continues_span = np.zeros(len(covered) + 1, bool)
        continues_span[1:-1] = covered[1:] & covered[:-1]
        continues_span[self.offsets] = False
        starts = np.flatnonzero(covered & ~continues_span[:-1])
        ends = np.flatnonzero(covered & ~continues_span[1:]) + 1

        doc_starts = self.offsets[self._rows_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, self.offsets)
        kept_offsets = self.offsets - counts_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "removed": to_list_array(spans, span_offsets),
                "kept": to_binary_array(self.data[~covered], kept_offsets),
            }
        )

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def _least_hashes(self, data: np.ndarray, num_substrings: int) -> np.ndarray:
        """Return each window's minimum hash over its `num_substrings` equal-length substrings."""
        substring_length = self.window - num_substrings + 1
        prefixes = self._powers.prefix_hashes(data)
        min_hashes = prefixes[substring_length:] - prefixes[:-substring_length]
        min_hashes *= self._powers.falling[: len(min_hashes)]
        width = 1
        while step := min(width, num_substrings - width):
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            width += step
        return min_hashes
