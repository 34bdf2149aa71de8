"""Approximate nearest neighbor search by inner product, using a permutation index.

Each vector is encoded as an ordered list of its nearest pivots (Amato and Savino, 2008). The index
is split into shards of bounded size. Each shard has a posting list per pivot, recording the vectors
that include it and at which position. A query reads the posting lists of its own nearest pivots,
ranks the vectors by Spearman's footrule, and reranks the top candidates by exact inner product.

The number of candidates to rerank depends on the data. It is calibrated on a sample of the queries,
using the footrule ranks of their true neighbors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    flatten_lists,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
)
from reeltally.operators.ordering import top_n_per_group
from reeltally.sources.scratch import materialize

PIVOTS = 512
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
CALIBRATION_QUERIES = 256

# Ratio of the total pivot count to the number of pivots in a vector's encoding.
_PIVOTS_PER_POSITION = 8


@dataclass(frozen=True)
class PermutationIndex:
    """Index whose `entries` hold each valid `vec_id`, its `embedding` and nearest-pivot `order`."""

    pivots: np.ndarray
    entries: DataFrame
    shards: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding`, dropping null ids and null, zero or non-finite vectors."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def build_index(
    embeddings: DataFrame, pivots: int = PIVOTS, shard_rows: int = SHARD_ROWS
) -> PermutationIndex:
    """Index all valid vectors, sampling `pivots` of them by id hash to use as pivots.

    Shorter vectors are zero-padded. For duplicate ids, the lexicographically largest one is kept.
    """
    vectors = filter_valid_vectors(embeddings)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "embedding").limit(pivots).toArrow()
    pivot_vectors = np.unique(
        _normalize_vectors(_to_matrix(sample["embedding"])), axis=0
    )
    entries = _encode_vectors(vectors, pivot_vectors)
    return PermutationIndex(
        pivot_vectors, entries, max(-(-entries.count() // shard_rows), 1)
    )


def find_nearest_neighbors(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top `k` per valid query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, and ties go to the smaller id. A query
    never matches its own id, and returns all other vectors if there are no more than `k`.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("k must be positive, and target_recall in (0, 1]")
    encoded_queries = _encode_vectors(filter_valid_vectors(queries), index.pivots)
    rerank_fraction = _calibrate_rerank_fraction(
        index, encoded_queries, k, target_recall
    )

    def search(shard: _Shard, query: _Query) -> dict[str, np.ndarray]:
        return shard.best(query, shard.shortlist(query, rerank_fraction, k + 1), k)

    num_blocks = max(-(-encoded_queries.count() // block_rows), 1)
    return _search_shards(index, encoded_queries, num_blocks, k, search).drop("depth")


def measure_recall(
    index: PermutationIndex, queries: DataFrame, results: DataFrame, k: int = 20
) -> float:
    """Return the recall at `k` of `results` against a brute-force search."""
    encoded_queries = _encode_vectors(filter_valid_vectors(queries), index.pivots)
    num_blocks = max(-(-encoded_queries.count() // QUERY_BLOCK_ROWS), 1)
    ground_truth = _search_shards(
        index,
        encoded_queries,
        num_blocks,
        k,
        lambda shard, query: shard.exact(query, k),
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


@dataclass(frozen=True)
class _Query:
    vec_id: int
    vector: np.ndarray
    order: np.ndarray


class _Shard:
    """One index shard: its vectors sorted by id, and their posting lists."""

    def __init__(self, entries: pa.Table, pivots: int) -> None:
        entries = entries.sort_by("vec_id")
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _to_matrix(entries["embedding"])
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self.width = self._vectors.shape[1]

        pivot_ids = flatten_lists(entries["order"])
        self._length = len(pivot_ids) // len(entries)
        self._rows, self._positions = np.divmod(
            np.argsort(pivot_ids, kind="stable"), self._length
        )
        self._file_sizes = np.bincount(pivot_ids, minlength=pivots)
        self._file_starts = counts_to_offsets(self._file_sizes)

    def shortlist(
        self, query: _Query, rerank_fraction: float, min_candidates: int
    ) -> np.ndarray:
        """Return indices of the top `rerank_fraction` of rows by footrule score, including ties."""
        scores = self._closeness(query)
        size = min(
            max(math.ceil(rerank_fraction * len(scores)), min_candidates), len(scores)
        )
        return np.flatnonzero(~(scores < np.partition(scores, -size)[-size]))

    def best(self, query: _Query, rows: np.ndarray, k: int) -> dict[str, np.ndarray]:
        """Return the top `k` of the given rows by inner product."""
        rows = rows[self._ids[rows] != query.vec_id]
        scores = (self._vectors[rows] * query.vector).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return {
            "vec_id": self._ids[rows[top_k]],
            "score": scores[top_k],
            "depth": np.zeros(len(top_k)),
        }

    def exact(self, query: _Query, k: int) -> dict[str, np.ndarray]:
        """Return the exact top `k`, with the rerank fraction needed to retrieve each as `depth`."""
        neighbors = self.best(query, np.arange(len(self._ids)), k)
        scores = self._closeness(query)
        neighbor_scores = scores[np.searchsorted(self._ids, neighbors["vec_id"])]
        return {
            **neighbors,
            "depth": ((scores > neighbor_scores[:, None]).sum(axis=1) + 1)
            / len(scores),
        }

    def _closeness(self, query: _Query) -> np.ndarray:
        """Score each row by how far its footrule distance is below the mean, scaled by its norm.

        A pivot missing from a list is ranked just past its end. The distance is then a constant
        minus twice the sum, over shared pivots, of (list length - larger position). Scaling lets
        large-norm vectors rank as high as they would by inner product.
        """
        sizes = self._file_sizes[query.order]
        postings = concat_ranges(self._file_starts[query.order], sizes)
        max_positions = np.maximum(
            self._positions[postings], np.repeat(np.arange(self._length), sizes)
        )
        similarity = np.bincount(
            self._rows[postings], self._length - max_positions, len(self._ids)
        )
        return (similarity - similarity.mean()) * self._norms


def _calibrate_rerank_fraction(
    index: PermutationIndex, encoded_queries: DataFrame, k: int, target_recall: float
) -> float:
    """Estimate from sampled queries the fraction of a shard to rerank to reach `target_recall`."""
    sample = encoded_queries.orderBy(F.hash("vec_id"), "vec_id").limit(
        CALIBRATION_QUERIES
    )
    ground_truth = _search_shards(
        index, sample, 1, k, lambda shard, query: shard.exact(query, k)
    )
    return ground_truth.agg(F.percentile("depth", target_recall)).first()[0] or 1.0


def _search_shards(
    index: PermutationIndex,
    encoded_queries: DataFrame,
    num_blocks: int,
    k: int,
    search: Callable[[_Shard, _Query], dict[str, np.ndarray]],
) -> DataFrame:
    """Run every query block against every shard and merge the per-shard results."""
    num_pivots = len(index.pivots)

    def search_tile(entries: pa.Table, queries: pa.Table) -> pa.Table:
        empty_result = {
            "vec_id": np.empty(0, np.int64),
            "score": np.empty(0),
            "depth": np.empty(0),
        }
        results, ids = [empty_result], [0]
        if len(entries) and len(queries):
            shard = _Shard(entries, num_pivots)
            ids += queries["vec_id"].to_pylist()
            vectors = _to_matrix(queries["embedding"], shard.width)
            orders = flatten_lists(queries["order"]).reshape(len(queries), -1)
            results += [
                search(shard, query) for query in map(_Query, ids[1:], vectors, orders)
            ]
        query_ids = np.repeat(ids, [len(result["vec_id"]) for result in results])
        columns = {
            name: np.concatenate([result[name] for result in results])
            for name in empty_result
        }
        return pa.table({"query_id": query_ids, **columns})

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partition_id = (
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
            .cast("int")
            .alias(partition_col)
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_col
        )
        return df.select("*", partition_id, replica_id).groupBy("shard", "block")

    shards = partition_and_replicate(
        index.entries, "shard", index.shards, "block", num_blocks
    )
    tiles = shards.cogroup(
        partition_and_replicate(
            encoded_queries, "block", num_blocks, "shard", index.shards
        )
    )
    schema = "query_id long, vec_id long, score double, depth double"
    shard_results = tiles.applyInArrow(search_tile, schema)
    ranked = top_n_per_group(shard_results, "query_id", [F.desc("score"), "vec_id"], k)
    return ranked.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "depth"
    )


def _encode_vectors(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Deduplicate by id, add each vector's nearest-pivot `order` and materialize the result."""
    prefix_length = -(-len(pivots) // _PIVOTS_PER_POSITION)

    @F.arrow_udf("array<int>")
    def pivot_order(embeddings: pa.Array) -> pa.Array:
        similarities = (
            _to_matrix(pa.chunked_array([embeddings]), pivots.shape[1]) @ pivots.T
        )
        order = np.argsort(-similarities, axis=1)[:, :prefix_length].astype(np.int32)
        return to_list_array(order.ravel(), prefix_length * np.arange(len(order) + 1))

    deduplicated = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return materialize(deduplicated.withColumn("order", pivot_order("embedding")))


def _to_matrix(embeddings: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert the vectors to rows of a float64 matrix, zero-padded or truncated to `width`."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    max_length = max(lengths.max(initial=0), width or 0)
    matrix = np.zeros((len(lengths), max_length))
    matrix[np.arange(max_length) < lengths[:, None]] = flatten_lists(embeddings)
    return matrix[:, :width]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
