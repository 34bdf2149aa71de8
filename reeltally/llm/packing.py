"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task packs its own partition in bounded pools, so tokens are never shuffled. Long documents are
split into full-length sequences, and the remainder is added to the pool like a short document. If a
packed pool has too much padding, a few pieces are split to fit the largest gaps and the pool is
repacked. Documents that have already been split are preferred for further splitting.
"""

import os
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.arrays import iter_batch_ranges, flatten_strings
from reeltally.llm.corpus import repartition_if_small, select_texts
from reeltally.llm.differencing import partition_within_capacity
from reeltally.llm.tokens import CachingEncoder

_ID_TYPE = np.dtype("<u4")
_BATCH_BYTES = 2 << 20
_PADDING_FILL_RATIO = 0.75

# A sequence ID stores a per-task counter in this many low bits and the partition ID above them.
_SEQUENCE_BITS = 36

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.01,
    pool_sequences: int = 256,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    A piece covers `length` tokens from `start` in document `doc_id`, which has `doc_tokens` tokens
    in total. It is placed at `offset` in sequence `sequence_id`, and `ids` stores its token IDs as
    little-endian uint32. Each pool holds about `pool_sequences` sequences' worth of tokens. Its
    padding is at most the fraction `max_padding`, or less than one sequence. Sequence IDs are not
    consecutive.

    `end_id` is appended to every document, so null or empty text yields just that token. Duplicate
    rows are packed too. `tokenizer_file` is read on the driver and defaults to
    `$TOKENIZER_DIR/byte_bpe_50k.json`.
    """
    if capacity < 1 or pool_sequences < 1:
        raise ValueError("capacity and pool_sequences must be positive")
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give a tokenizer file, or set TOKENIZER_DIR to the folder of the default"
        )
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _SEQUENCE_BITS)
        pool, pooled_tokens = [], 0
        for tokenized_docs in _tokenize_batches(batches, tokenizer_json, end_id):
            sequences = []
            for remainder in tokenized_docs:
                while len(remainder.ids) > capacity:
                    full_piece, remainder = remainder.cut(capacity)
                    sequences.append([full_piece])
                pool.append(remainder._replace(ids=remainder.ids.copy()))
                pooled_tokens += len(remainder.ids)
                if pooled_tokens >= pool_sequences * capacity:
                    sequences += pack_pool(pool, capacity, max_padding)
                    pool, pooled_tokens = [], 0
            yield _rows(sequences, sequence_ids)
        yield _rows(pack_pool(pool, capacity, max_padding), sequence_ids)

    # Sort within partitions so that task retries produce the same sequences.
    sorted_df = repartition_if_small(select_texts(documents)).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def build_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, piece `offsets` and token `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    padded_ids = F.rpad(
        token_ids, (padded_length * _ID_TYPE.itemsize).cast("int"), pad_bytes
    )
    offsets = F.col("pieces.offset").alias("offsets")
    return grouped_df.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("ids")
    )


def pack_pool(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack pieces into sequences, ordered by descending token count."""
    while True:
        bins = sorted(
            partition_within_capacity([len(piece.ids) for piece in pieces], capacity)
        )
        gaps = [capacity - total for total, _ in bins]
        if sum(gaps) < capacity or sum(gaps) <= max_padding * capacity * len(bins):
            return [
                [pieces[index] for index in indices] for _, indices in reversed(bins)
            ]
        pieces = _split_to_fill_gaps(pieces, gaps)


def _split_to_fill_gaps(pieces: list[Piece], gaps: list[int]) -> list[Piece]:
    """Split pieces to fit the gaps that cause most of the padding. `gaps` must be largest first."""
    largest_gaps = gaps[
        : np.searchsorted(np.cumsum(gaps), _PADDING_FILL_RATIO * sum(gaps)) + 1
    ]
    candidates = sorted(pieces, key=_split_cost)
    split_pieces = []
    for piece, gap in zip(candidates, largest_gaps, strict=False):
        fill_length = min(gap, len(piece.ids) // 2)
        split_pieces += (
            piece.cut(len(piece.ids) - fill_length) if fill_length else [piece]
        )
    return split_pieces + candidates[len(largest_gaps) :]


def _split_cost(piece: Piece) -> int:
    """Return a longest-first sort key that weights pieces of already split documents about 4x."""
    return (
        -len(piece.ids)
        if len(piece.ids) == piece.doc_tokens
        else 4 - 4 * len(piece.ids)
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[list[Piece]]:
    """Tokenize a few megabytes of text at a time, producing one piece per document."""
    # Each task has one core, so extra tokenizer threads would only add memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(tokenizer_json)
        for row_start, row_end in iter_batch_ranges(
            flatten_strings(batch["text"])[1], _BATCH_BYTES
        ):
            ids, offsets = encoder.encode(batch["text"][row_start:row_end])
            pa.default_memory_pool().release_unused()
            ids = np.insert(ids.astype(_ID_TYPE, copy=False), offsets[1:], end_id)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            doc_ids = batch["doc_id"][row_start:row_end].to_pylist()
            yield [
                Piece(doc_id, stop - start, 0, ids[start:stop])
                for doc_id, (start, stop) in zip(doc_ids, bounds, strict=True)
            ]


def _rows(sequences: list[list[Piece]], sequence_ids: Iterator[int]) -> pa.RecordBatch:
    rows = []
    for sequence in sequences:
        sequence_id, offset = next(sequence_ids), 0
        for doc_id, doc_tokens, start, ids in sequence:
            values = (
                doc_id,
                start,
                len(ids),
                doc_tokens,
                sequence_id,
                offset,
                ids.tobytes(),
            )
            rows.append(dict(zip(_PIECES_SCHEMA.names, values, strict=True)))
            offset += len(ids)
    return pa.RecordBatch.from_pylist(rows, _PIECES_SCHEMA)
