"""Tests for near-duplicate detection against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import queries
from reeltally.llm.bridges import find_cross_component_edges
from reeltally.llm.components import find_component_roots
from reeltally.llm.minhash import hash_shingles, compute_signature
from reeltally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reeltally.llm.sql import build_query_sql
from reeltally.sources.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows, create_df


def apply_random_edits(tokens, rng, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def generate_near_duplicate_rows():
    """Generate near-threshold duplicates, a chain of overlapping texts, and distinct texts sharing boilerplate."""
    rng, chain = random.Random(1), words("chain", 400)
    texts = [
        apply_random_edits(words("original", 100), rng, rng.randint(0, 4))
        for _ in range(120)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(words("banner", 70) + words(n // 2, 25 + n % 2)) for n in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_edge_cases_and_overlapping_texts_match_brute_force(spark_at_scale):
    at_threshold = words("border", 12)
    below_threshold = words("under", 103)
    boundary_docs = [
        (20, at_threshold[:-1]),
        (21, [*at_threshold, "end"]),
        (22, below_threshold),
        (23, below_threshold[:82]),
    ]
    rows = (
        EDGE_CASE_ROWS
        + generate_near_duplicate_rows()
        + [(doc_id, " ".join(tokens)) for doc_id, tokens in boundary_docs]
    )
    expected = brute_force.near_duplicate_groups(rows, 4)
    assert {(21, 10, 20, False), (23, 79, 23, True)} <= set(expected)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark_at_scale, rows), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(groups_df, expected)


def test_query_matches_sql(spark, tiny_dir):
    result_df = queries.near_duplicates(spark, tiny_dir)
    assert_matches_sql(result_df, build_query_sql("near_duplicates"), tiny_dir)


def test_texts_sharing_a_doc_id_are_grouped_independently(spark):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, [(1, "same"), (2, "same"), (2, "other")])
    )
    assert_same_rows(groups_df, [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 2, True)])


def test_empty_corpus(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_keeps_one_document_from_large_near_duplicate_group(spark):
    text_col = F.concat(F.lit(generate_text(1, 60) + " "), F.col("id") % 10_000)
    duplicates_df = spark.range(20_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    rows = [(-2, generate_text(1, 60)), (-1, generate_text(2))]
    corpus_df = create_documents_df(spark, rows).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    assert_same_rows(drop_near_duplicates(corpus_df), with_extra_columns(rows))


def test_cross_component_edges_alone_recover_all_groups_with_small_blocks(spark):
    rows = generate_near_duplicate_rows()
    shingle_sets = [
        (doc_id, doc_id, hash_shingles(text, 4).view(np.int64).tolist())
        for doc_id, text in rows
    ]
    shingle_sets = spark.createDataFrame(
        shingle_sets, "doc_id long, component long, shingles array<long>"
    )
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            workspace,
            find_cross_component_edges(
                workspace, shingle_sets, 80, block_shingles=5_000
            ),
        ).collect()
    groups = brute_force.near_duplicate_groups(rows, 4)
    assert_same_rows(
        roots, [(doc_id, root) for doc_id, _, root, is_kept in groups if not is_kept]
    )


def test_finds_connected_components_when_edges_exceed_task_limit(spark):
    chains = [random.Random(2).sample(range(-30, 30), 60), [100, 101]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges = create_df(spark, "a BIGINT, b BIGINT", edges)
    with Workspace(spark) as workspace:
        roots = find_component_roots(workspace, edges, at_once=5).collect()
    assert_same_rows(
        roots,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )


def test_minhash_estimates_jaccard_as_accurately_as_independent_permutations():
    shingle_sets = (
        np.random.default_rng(0).integers(2**63, size=(500, 100)).astype(np.uint64)
    )
    estimates = [
        np.mean(
            compute_signature(shingles[:90], 160)
            == compute_signature(shingles[10:], 160)
        )
        for shingles in shingle_sets
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.std(estimates) < 1.1 * (0.8 * 0.2 / 160) ** 0.5
