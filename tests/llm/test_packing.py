"""Tests that sequence packing neither drops nor duplicates tokens and keeps padding low."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import queries
from reeltally.llm.differencing import partition_into_bins, partition_within_capacity
from reeltally.llm.packing import (
    Piece,
    pack_documents,
    pack_pool,
    build_padded_sequences,
)
from reeltally.llm.tokens import CachingEncoder
from tests.llm.brute_force import clean_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_generated_rows

TEXT_FRAGMENTS = ["  ", "Be", "'s", *" \n\t\ra'.7é日\N{NO-BREAK SPACE}\N{EM SPACE}"]


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def validate_and_get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are non-empty and contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_every_token_appears_in_exactly_one_piece(spark, tiny_dir, ids_of):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_generated_rows(tiny_dir, "documents", "doc_id", "text")
    }
    pieces = sorted(queries.packed_pieces(spark, tiny_dir).collect())
    token_counts = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        token_ids = np.array(expected[doc_id], "<u4")
        assert (start, doc_tokens) == (token_counts[doc_id], len(token_ids))
        assert checksum == zlib.crc32(token_ids[start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    lengths = validate_and_get_sequence_lengths(pieces)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024


def test_edge_case_rows_round_trip(spark_at_scale, ids_of):
    packed_df = pack_documents(
        create_documents_df(spark_at_scale, EDGE_CASE_ROWS),
        capacity=48,
        pool_sequences=2,
    )
    pieces = packed_df.collect()
    assert max(validate_and_get_sequence_lengths(pieces)) == 48
    assert sorted(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    ) == sorted(
        (doc_id, *token)
        for doc_id, text in clean_rows(EDGE_CASE_ROWS)
        for token in enumerate(ids_of(text))
    )


def test_empty_corpus(spark):
    assert build_padded_sequences(
        pack_documents(create_documents_df(spark, []))
    ).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(1, 1, 2, b"BBBBCCCC"), (1, 0, 1, b"AAAA"), (2, 0, 2, b"DDDDEEEE")]
    pieces = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    assert sorted(build_padded_sequences(pieces, capacity=5, pad_id=9).collect()) == [
        (1, 3, [0, 1], b"AAAABBBBCCCC" + b"\x09\0\0\0" * 2),
        (2, 2, [0], b"DDDDEEEE"),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_does_not_change_token_ids(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.characters(
        codec="utf-8"
    )

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_differencing_balances_bins_better_than_greedy_partitioning():
    # Greedy partitioning gives bin totals of 17 and 13.
    assert sorted(total for total, _ in partition_into_bins([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]


def test_bin_count_increases_until_all_items_fit():
    assert (
        sorted(total for total, _ in partition_within_capacity([4] * 10, 10)) == [8] * 5
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_pack_pool_minimizes_sequence_count_with_zero_max_padding(sizes):
    pool = [Piece(doc_id, size, 0, np.zeros(size)) for doc_id, size in enumerate(sizes)]
    lengths = [
        sum(len(piece.ids) for piece in sequence)
        for sequence in pack_pool(pool, 32, max_padding=0)
    ]
    assert sum(lengths) == sum(sizes) and len(lengths) == -(-sum(sizes) // 32)
    assert max(lengths, default=0) <= 32
