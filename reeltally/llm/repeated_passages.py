"""Remove passages that also occur in an earlier document, using a distributed suffix array.

Shuffling all suffixes would move many times the corpus size. Instead, documents are partitioned
into blocks, and suffixes into buckets by the anchor of their first window (see `text_block`):

1. Blocks emit only their anchors, and buckets identify those shared by multiple documents.
2. Blocks emit the deduplicated text fragments for the shared anchors.
3. Each bucket sorts the suffixes of its fragments (see `suffix_sort`), making identical windows
   adjacent. Occurrences outside the earliest document are marked as duplicates.
4. Blocks remove the marked windows.

To limit skew, the windows of a hot anchor are redistributed across buckets by window hash. Data
exchanged between a block and a bucket is packed into one row of arrays. All steps run in a single
query plan that shuffles the texts once and persists nothing.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.arrays import (
    iter_batch_ranges,
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
)
from reeltally.llm.corpus import select_texts
from reeltally.llm.suffix_sort import sort_suffixes
from reeltally.llm.text_block import AnchorRuns, TextBlock
from reeltally.session import shuffle_partitions

HOT_KEY_THRESHOLD = 16_384

_MIN_BLOCK_BYTES = 4 << 20

# Approximate bytes of text per anchor at the default window size.
_BYTES_PER_ANCHOR = 13

_SUFFIX_BATCH_SIZE = 1 << 17
_MAX_WINDOW_BYTES = 10_000

# Fragments dominate the shuffle size, and Spark's default codec compresses text poorly.
_CODEC = "zstd"

# An anchor is identified by its bucket and a 32-bit tag. Tag collisions only affect performance.
_TAG_BITS = 32

_INT_LIST_TYPE = pa.list_(pa.int32())
_BLOCK = ("block", pa.int32())
_BUCKET = ("bucket", pa.int32())
_TAGS = ("tags", _INT_LIST_TYPE)
_ANCHORS_SCHEMA = pa.schema(
    [
        _BLOCK,
        _BUCKET,
        _TAGS,
        ("holders", _INT_LIST_TYPE),
        ("occurrences", _INT_LIST_TYPE),
    ]
)
_SHARED_ANCHORS_SCHEMA = pa.schema(
    [_BLOCK, _BUCKET, _TAGS, ("hot", pa.list_(pa.bool_()))]
)

# Sentinel source for confirmed duplicates. Other marks inherit the status of their source windows.
_REPEATED = -1
_MARKS_SCHEMA = pa.schema(
    [
        _BLOCK,
        ("marked", _INT_LIST_TYPE),
        ("marked_counts", _INT_LIST_TYPE),
        ("sources", _INT_LIST_TYPE),
    ]
)
_FRAGMENTS_SCHEMA = pa.schema(
    [
        *_MARKS_SCHEMA,
        _BUCKET,
        _TAGS,
        ("owners", pa.list_(pa.int64())),
        ("starts", _INT_LIST_TYPE),
        ("counts", pa.list_(pa.int16())),
        ("bytes", pa.binary()),
    ]
)


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int | None = None,
    hot_occurrences: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans (start, end) and the `kept` bytes per row.

    A UTF-8 byte is removed if it lies in a substring of `min_bytes` bytes that also occurs in a
    document with a smaller ID. Substrings are matched against the original input and never cross
    document boundaries. A span may split a multi-byte character, so `kept` is binary.

    Nothing is removed from null, empty or too-short texts, or for repeats confined to one row or to
    rows with the same ID. `block_bytes` and `hot_occurrences` affect performance only.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {_MAX_WINDOW_BYTES}")
    corpus = select_texts(documents)
    corpus_bytes = (
        corpus.agg(F.sum(F.octet_length("text") + F.lit(8).cast("long"))).first()[0]
        or 0
    )
    block_bytes = block_bytes or balanced_block_bytes(corpus_bytes)
    num_partitions = shuffle_partitions(documents.sparkSession)
    num_groups = max(-(-corpus_bytes // block_bytes), num_partitions)
    tasks = _DedupTasks(min_bytes, num_groups, hot_occurrences)

    def repartition_and_group(df: DataFrame, key_col: str) -> GroupedData:
        """Assign groups to partitions round-robin by ID, as hash partitioning would cause skew."""
        return df.repartitionById(num_partitions, key_col).groupBy(key_col)

    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_groups)).cast("int")
    blocks = repartition_and_group(corpus.withColumn("block", block_id), "block")
    # Wrap the methods in lambdas because Spark counts `self` when inspecting a function's arity.
    anchors = blocks.applyInArrow(
        lambda rows: tasks.count_anchors(rows), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    shared_anchors = repartition_and_group(anchors, "bucket").applyInArrow(
        lambda rows: tasks.find_shared(rows), from_arrow_schema(_SHARED_ANCHORS_SCHEMA)
    )
    fragments = blocks.cogroup(
        repartition_and_group(shared_anchors, "block")
    ).applyInArrow(
        lambda rows, anchor_rows: tasks.send_fragments(rows, anchor_rows),
        from_arrow_schema(_FRAGMENTS_SCHEMA),
    )
    marks = repartition_and_group(fragments, "bucket").applyInArrow(
        lambda rows: tasks.mark_repeats(rows), from_arrow_schema(_MARKS_SCHEMA)
    )
    return blocks.cogroup(repartition_and_group(marks, "block")).applyInArrow(
        lambda rows, mark_rows: tasks.cut_repeats(rows, mark_rows),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def balanced_block_bytes(corpus_bytes: int) -> int:
    """Return a block size at which a passage found in every block at most doubles a bucket's load.

    That bucket receives one entry per block on top of its normal load, which equals the number of
    anchors in a block. Above about 1 TB, block size therefore grows with the square root of the
    corpus size, reaching 36 MB at 100 TB.
    """
    return max(math.isqrt(corpus_bytes * _BYTES_PER_ANCHOR), _MIN_BLOCK_BYTES)


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps, each applied to one block or one bucket."""

    window: int
    buckets: int
    hot_occurrences: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Count the documents and total occurrences for each anchor in a block."""
        block = TextBlock(rows, self.window)
        runs = self._routed(block.runs())
        doc_ids = block.owners(runs.start)
        offsets = run_offsets(runs.anchor)
        is_new_doc = np.ones(len(doc_ids), bool)
        is_new_doc[1:] = doc_ids[1:] != doc_ids[:-1]
        is_new_doc[offsets[:-1]] = True
        doc_counts = np.add.reduceat(is_new_doc, offsets[:-1], dtype=np.int32)
        anchors = runs.anchor[offsets[:-1]]
        columns = _group_by_bucket(
            anchors, holders=doc_counts, occurrences=np.diff(offsets)
        )
        return _build_block_table(rows, columns, _ANCHORS_SCHEMA)

    def find_shared(self, rows: pa.Table) -> pa.Table:
        """Return the anchors in a bucket that occur in multiple documents, flagging hot ones."""
        tags = flatten_lists(rows["tags"])
        _, tag_indices = np.unique(tags, return_inverse=True)
        is_shared = (
            np.bincount(tag_indices, flatten_lists(rows["holders"]))[tag_indices] > 1
        )
        occurrences = np.bincount(tag_indices, flatten_lists(rows["occurrences"]))[
            tag_indices
        ]
        offsets = counts_to_offsets(is_shared)[
            counts_to_offsets(_list_lengths(rows["tags"]))
        ]
        is_hot = occurrences[is_shared] > self.hot_occurrences
        list_columns = [
            to_list_array(tags[is_shared], offsets),
            to_list_array(is_hot, offsets),
        ]
        shared_anchors = pa.table(
            [rows["block"], rows["bucket"], *list_columns],
            schema=_SHARED_ANCHORS_SCHEMA,
        )
        return shared_anchors.filter(np.diff(offsets) > 0)

    def send_fragments(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit a block's distinct fragments with shared anchors, plus marks for their copies."""
        if not len(shared_anchors):
            return _FRAGMENTS_SCHEMA.empty_table()
        block = TextBlock(rows, self.window)
        buckets = np.repeat(
            shared_anchors["bucket"].to_numpy().astype(np.int64),
            _list_lengths(shared_anchors["tags"]),
        )
        anchors = buckets << _TAG_BITS | flatten_lists(shared_anchors["tags"]).view(
            np.uint32
        )
        runs = self._routed(block.runs())
        runs, fragment_marks = _dedupe_fragments(
            block, runs.take(_is_in(runs.anchor, anchors))
        )

        is_hot = _is_in(runs.anchor, anchors[flatten_lists(shared_anchors["hot"])])
        windows, window_marks = _dedupe_fragments(block, runs.take(is_hot).split(1))
        windows = self._routed(
            windows._replace(anchor=block.window_hashes(windows.start))
        )
        runs = runs.take(~is_hot).followed_by(windows)
        runs = runs.take(np.argsort(runs.anchor))

        columns = _group_by_bucket(
            runs.anchor,
            owners=block.owners(runs.start),
            starts=runs.start,
            counts=runs.count,
        )
        data, offsets = block.fragments(runs)
        byte_ranges = pairwise(offsets[columns["tags"].offsets.to_numpy()])
        codec = pa.Codec(_CODEC)
        columns["bytes"] = [
            codec.compress(data[start:end], asbytes=True) for start, end in byte_ranges
        ]
        # Route block-local marks to the final step through the bucket with the same ID.
        marks = {
            name: [fragment_marks[name], window_marks[name]] for name in fragment_marks
        }
        marks["bucket"] = [rows["block"][0].as_py()] * 2
        return pa.concat_tables(
            [
                _build_block_table(rows, part, _FRAGMENTS_SCHEMA)
                for part in (columns, marks)
            ]
        )

    def mark_repeats(self, rows: pa.Table) -> pa.Table:
        """Mark the windows in a bucket that also occur in an earlier document."""
        passthrough_marks = (
            rows.select(_MARKS_SCHEMA.names)
            .filter(rows["marked"].is_valid())
            .cast(_MARKS_SCHEMA)
        )
        rows = rows.filter(rows["bytes"].is_valid())
        if not len(rows):
            return passthrough_marks
        counts = flatten_lists(rows["counts"]).astype(np.int64)
        is_repeated = _flag_repeated_windows(rows, counts, self.window)

        offsets = counts_to_offsets(counts)
        continues_span = np.zeros(len(is_repeated) + 1, bool)
        continues_span[1:-1] = is_repeated[1:] & is_repeated[:-1]
        continues_span[offsets] = False
        span_starts = np.flatnonzero(is_repeated & ~continues_span[:-1])
        span_ends = np.flatnonzero(is_repeated & ~continues_span[1:]) + 1

        fragment_indices = np.searchsorted(offsets, span_starts, side="right") - 1
        starts = (
            flatten_lists(rows["starts"])[fragment_indices]
            + span_starts
            - offsets[fragment_indices]
        )
        block_offsets = np.searchsorted(
            fragment_indices, counts_to_offsets(_list_lengths(rows["tags"]))
        )
        columns = (starts, span_ends - span_starts, np.full(len(starts), _REPEATED))
        list_columns = [
            to_list_array(column.astype(np.int32), block_offsets) for column in columns
        ]
        new_marks = pa.table([rows["block"], *list_columns], schema=_MARKS_SCHEMA)
        return pa.concat_tables(
            [passthrough_marks, new_marks.filter(np.diff(block_offsets) > 0)]
        )

    def cut_repeats(self, rows: pa.Table, marks: pa.Table) -> pa.Table:
        """Remove the marked windows from a block's documents."""
        block = TextBlock(rows, self.window)
        starts, counts, sources = (
            flatten_lists(marks[name]) for name in _MARKS_SCHEMA.names[1:]
        )
        is_confirmed = sources == _REPEATED
        is_repeated = np.zeros(len(block.data), bool)
        is_repeated[concat_ranges(starts[is_confirmed], counts[is_confirmed])] = True
        copies, originals = (
            concat_ranges(offsets[~is_confirmed], counts[~is_confirmed])
            for offsets in (starts, sources)
        )
        # Propagate twice: a fragment's source may contain hot windows with sources of their own.
        for _ in range(2):
            is_repeated[copies] |= is_repeated[originals]
        return block.without_windows(is_repeated)

    def _routed(self, runs: AnchorRuns) -> AnchorRuns:
        """Encode each anchor as bucket (high bits) and tag (low bits), and sort the runs by it."""
        buckets = (runs.anchor >> np.uint64(_TAG_BITS)).astype(np.int64) % self.buckets
        runs = runs._replace(
            anchor=buckets << _TAG_BITS | runs.anchor.astype(np.uint32)
        )
        return runs.take(np.argsort(runs.anchor, kind="stable"))


def _dedupe_fragments(
    block: TextBlock, runs: AnchorRuns
) -> tuple[AnchorRuns, dict[str, np.ndarray]]:
    """Return the first run of each distinct fragment, and marks resolving its copies against it."""
    runs = runs.take(np.argsort(runs.start))
    fragment_ids = pc.dictionary_encode(
        to_binary_array(*block.fragments(runs))
    ).indices.to_numpy()
    first_indices = np.unique(fragment_ids, return_index=True)[1]
    sources = runs.start[first_indices][fragment_ids]
    is_copy = sources != runs.start
    copies, sources = runs.take(is_copy), sources[is_copy]
    sources[block.owners(sources) < block.owners(copies.start)] = _REPEATED
    columns = (
        column.astype(np.int32) for column in (copies.start, copies.count, sources)
    )
    return runs.take(first_indices), dict(
        zip(_MARKS_SCHEMA.names[1:], columns, strict=True)
    )


def _flag_repeated_windows(
    rows: pa.Table, counts: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur in a fragment with a smaller document ID."""
    tags = flatten_lists(rows["tags"])
    doc_ids = flatten_lists(rows["owners"])
    lengths = counts + window - 1
    byte_offsets = counts_to_offsets(lengths)
    window_offsets = counts_to_offsets(counts)
    compressed, _ = flatten_strings(rows["bytes"])
    data = np.frombuffer(pa.decompress(compressed, byte_offsets[-1], _CODEC), np.uint8)
    tag_order = np.argsort(tags)
    group_offsets = run_offsets(tags[tag_order])

    is_repeated = np.zeros(window_offsets[-1], bool)
    for start, end in iter_batch_ranges(
        counts_to_offsets(counts[tag_order])[group_offsets], _SUFFIX_BATCH_SIZE
    ):
        batch = tag_order[group_offsets[start] : group_offsets[end]]
        text = data[concat_ranges(byte_offsets[batch], lengths[batch])]
        starts = concat_ranges(counts_to_offsets(lengths[batch])[:-1], counts[batch])
        suffix_groups = _radix_partition(
            text, starts, np.repeat(tags[batch], counts[batch]), window
        )
        suffixes, matches_previous = sort_suffixes(text, *suffix_groups, window)

        suffix_doc_ids = np.repeat(doc_ids[batch], lengths[batch])[suffixes]
        min_doc_ids = np.minimum.reduceat(
            suffix_doc_ids, np.flatnonzero(~matches_previous)
        )[np.cumsum(~matches_previous) - 1]
        has_earlier_match = np.zeros(len(text), bool)
        has_earlier_match[suffixes] = suffix_doc_ids > min_doc_ids
        is_repeated[concat_ranges(window_offsets[batch], counts[batch])] = (
            has_earlier_match[starts]
        )
    return is_repeated


def _radix_partition(
    text: np.ndarray, starts: np.ndarray, tags: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by anchor and prefix, drop singletons, and return (suffixes, offsets)."""
    prefix_bytes = 8 if window >= 8 else 1
    prefixes = sliding_window_view(text, prefix_bytes).view(f"u{prefix_bytes}")[
        starts, 0
    ]
    keys = prefixes ^ mix64(tags.astype(np.uint64))
    order = np.argsort(keys)
    sizes = np.diff(run_offsets(keys[order]))
    return starts[order[np.repeat(sizes > 1, sizes)]], counts_to_offsets(
        sizes[sizes > 1]
    )


def _group_by_bucket(anchors: np.ndarray, **values: np.ndarray) -> dict[str, pa.Array]:
    """Group sorted anchors and their values into list columns with one row per bucket."""
    buckets = anchors >> _TAG_BITS
    offsets = run_offsets(buckets)
    flat_columns = {"tags": anchors.astype(np.int32), **values}
    columns = {
        name: to_list_array(column, offsets) for name, column in flat_columns.items()
    }
    return {"bucket": pa.array(buckets[offsets[:-1]]), **columns}


def _build_block_table(rows: pa.Table, columns: dict, schema: pa.Schema) -> pa.Table:
    """Build a table from `columns` and the block ID of `rows`, filling other fields with nulls."""
    num_rows = len(columns["bucket"])
    null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
    return pa.table(
        {**null_columns, **columns, "block": pa.repeat(rows["block"][0], num_rows)}
    ).cast(schema)


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
