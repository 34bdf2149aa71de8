"""Tests for the permutation index against brute-force nearest-neighbor search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import queries
from reeltally.llm.neighbors import build_index, measure_recall, find_nearest_neighbors
from tests.llm.corpora import read_generated_rows
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids):
    """Return recall@20, asserting that each query has 20 correctly scored and ranked neighbors other than itself."""
    hits = 0
    for query_id in query_ids:
        neighbors = sorted(row for row in results if row.query_id == query_id)
        scores = {
            vec_id: float(vector @ vectors[query_id])
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        assert [row.rank for row in neighbors] == list(range(1, 21))
        assert all(
            math.isclose(row.score, scores[row.vec_id], rel_tol=1e-12)
            for row in neighbors
        )
        assert neighbors == sorted(neighbors, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in neighbors}
            & set(sorted(scores, key=scores.get)[-20:])
        )
    assert len(results) == 20 * len(query_ids)
    return hits / len(results)


def test_query_meets_recall_target(spark, small_dir):
    vectors = {
        vec_id: np.array(embedding)
        for vec_id, embedding in read_generated_rows(
            small_dir, "embeddings", "vec_id", "embedding"
        )
    }
    results = queries.nearest_embeddings(spark, small_dir).collect()
    assert (
        validate_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.9
    )


def test_recall_with_varying_norms_across_shards_and_blocks(spark_at_scale):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.normal(size=(1_500, 24)) * rng.lognormal(0, 0.5, (1_500, 1)))
    )
    rows = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    embeddings_df = spark_at_scale.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    index = build_index(embeddings_df, pivots=128, shard_rows=400)
    queries_df = embeddings_df.filter("vec_id < 400")
    neighbors_df = find_nearest_neighbors(index, queries_df, block_rows=150)
    recall = validate_and_compute_recall(neighbors_df.collect(), vectors, range(400))
    assert recall >= 0.9 and measure_recall(
        index, queries_df, neighbors_df
    ) == pytest.approx(recall)


def test_handles_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, 0.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    embeddings_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    embeddings_df = embeddings_df.withColumns(
        {name: F.lit("x") for name in ("order", "score", "shard", "rank")}
    )
    neighbors_df = find_nearest_neighbors(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert_same_rows(neighbors_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    embeddings_df = (
        spark.range(3_000).select("id", F.lit([0.1, 0.7])).toDF("vec_id", "embedding")
    )
    neighbors_df = find_nearest_neighbors(
        build_index(embeddings_df, shard_rows=500),
        embeddings_df.filter("vec_id = 1"),
        k=3,
    )
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == [0, 2, 3]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbors_with_fewer_than_two_vectors(spark, rows):
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    assert find_nearest_neighbors(build_index(embeddings_df), embeddings_df).isEmpty()
