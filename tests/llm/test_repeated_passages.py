"""Tests for repeated-passage removal and suffix sorting against brute-force references."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reeltally.llm import queries
from reeltally.llm.repeated_passages import (
    balanced_block_bytes,
    remove_repeated_passages,
)
from reeltally.llm.suffix_sort import sort_suffixes
from reeltally.llm.text_block import TextBlock
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_generated_rows,
)
from tests.support import assert_same_rows, get_physical_plan


def test_query_matches_brute_force(spark, tiny_dir):
    reference_rows = brute_force.without_repeated_passages(
        read_generated_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.repeated_passages(spark, tiny_dir),
        [
            (
                doc_id,
                size,
                size - len(cleaned_bytes),
                len(spans),
                hashlib.sha256(cleaned_bytes).hexdigest(),
            )
            for doc_id, size, spans, cleaned_bytes in reference_rows
        ],
    )


@pytest.mark.parametrize(
    "window, hot_occurrences", [(50, 10_000), (50, 3), (9, 4), (1, 2)]
)
def test_edge_case_rows_match_brute_force(spark_at_scale, window, hot_occurrences):
    rng = random.Random(window)
    passage = generate_text("passage", 30)
    texts = [passage[:49], passage[:50], passage[:30], passage[30:60], passage[5:60]]
    texts += [
        f"{generate_text(n, 3)}{passage[rng.randrange(40) :]}{generate_text(-n, 5)}" * 2
        for n in range(40)
    ]
    texts += ["".join(rng.choices("ab\0", k=rng.randrange(90))) for _ in range(60)]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    corpus_df = create_documents_df(spark_at_scale, rows)
    cleaned_df = remove_repeated_passages(corpus_df, window, 40_000, hot_occurrences)
    assert_same_rows(cleaned_df, brute_force.without_repeated_passages(rows, window))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert_same_rows(cleaned_df, brute_force.without_repeated_passages(rows))


def test_texts_are_shuffled_once(spark_at_scale, tiny_dir):
    cleaned_df = queries.repeated_passages(spark_at_scale, tiny_dir)
    cleaned_df.collect()
    final_plan, _ = get_physical_plan(cleaned_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1 and final_plan.count("- Exchange") == 5


def test_blocks_are_balanced_across_partitions(spark_at_scale):
    corpus_df = create_documents_df(
        spark_at_scale, [(n, generate_text(n, 10)) for n in range(900)]
    )
    partition_sizes = remove_repeated_passages(corpus_df).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_sizes.groupBy("task").count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_block_count_is_roughly_bounded_by_anchors_per_block(corpus_bytes):
    block = TextBlock(pa.table({"doc_id": [1], "text": [generate_text(1, 20_000)]}), 50)
    anchors_per_byte = len(block.runs().anchor) / len(block.data)
    block_bytes = balanced_block_bytes(corpus_bytes)
    assert corpus_bytes / block_bytes <= 1.1 * block_bytes * anchors_per_byte
    assert block_bytes < 40 << 20


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=12, max_size=150),
    st.integers(1, 12),
    st.data(),
)
def test_suffixes_are_sorted_within_each_group(values, depth, draws):
    text = bytes(values)
    num_suffixes = len(values) - depth + 1
    starts = draws.draw(st.permutations(range(num_suffixes)))
    group_offsets = sorted(
        {
            0,
            num_suffixes,
            *draws.draw(st.lists(st.integers(0, num_suffixes), max_size=4)),
        }
    )
    data = np.frombuffer(text, np.uint8)
    order, matches_previous = sort_suffixes(
        data, np.array(starts), np.array(group_offsets), depth
    )
    for begin, end in pairwise(group_offsets):
        prefixes = [text[start : start + depth] for start in order[begin:end]]
        assert prefixes == sorted(prefixes) and sorted(order[begin:end]) == sorted(
            starts[begin:end]
        )
        assert list(matches_previous[begin:end]) == [
            False,
            *[a == b for a, b in pairwise(prefixes)],
        ]


def test_detects_hash_collision_and_retries_with_next_base():
    # With base 1, a hash is a sum of bytes, so "ba" and "ab" collide.
    args = np.frombuffer(b"baaabb", np.uint8), np.array([0, 3]), np.array([0, 2]), 3
    with pytest.raises(ArithmeticError):
        sort_suffixes(*args, bases=[1])
    assert list(sort_suffixes(*args, bases=[1, 257])[0]) == [3, 0]
