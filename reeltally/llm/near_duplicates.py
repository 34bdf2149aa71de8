"""Group near-duplicate documents using circulant MinHash, LSH banding and exact verification.

1. Compute a signature for each text. Texts with identical shingle sets share one representative.
2. Representatives that match in a band share a bucket. Each is compared with its most frequent
   bucket leader using full shingle sets, which connects n near-duplicates in n comparisons.
3. A bucket that still spans several components may contain more edges.
   `find_cross_component_edges` finds all of them.

Buckets are never capped, collected into a single task or expanded into all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reeltally.llm.bloom import bloom_semi_join
from reeltally.llm.bridges import find_cross_component_edges
from reeltally.llm.components import find_component_roots
from reeltally.llm.corpus import repartition_if_small, select_texts, exclude_documents
from reeltally.llm.minhash import compute_band_keys, hash_shingles, compute_signature
from reeltally.operators.components import relabel
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** band_rows) ** bands. With the
    defaults that is 3 in a million at 0.8, and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be positive")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")


def find_near_duplicate_groups(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `min_percent` percent. `component_id` is the
    smallest id in the connected component, and that document is kept.

    A text that is null or has no words has no shingles and no edges. A text shorter than the
    shingle size forms a single shingle. Rows that share an id each produce an output row. A row
    whose shingle set also occurs under a smaller id joins that id's group; the rest share edges.
    """
    corpus = select_texts(documents)
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.save(
            _compute_signatures(repartition_if_small(corpus), likeness)
        )
        rows = workspace.save(_with_representative(workspace, signatures))
        representatives = rows.filter(F.col("doc_id") == F.col("component_id"))
        members = workspace.save(_find_bucket_members(workspace, representatives))
        shingle_sets = workspace.save(
            _build_shingle_sets(workspace, corpus, members, likeness)
        )

        roots = find_component_roots(
            workspace, _link_to_leaders(members, shingle_sets, likeness)
        )
        candidates = workspace.save(
            _find_cross_component_candidates(workspace, members, roots)
        )
        edges = find_cross_component_edges(
            workspace, shingle_sets.join(candidates, "doc_id"), likeness.min_percent
        )
        merged_roots = find_component_roots(workspace, edges)

        rows = rows.select("doc_id", "n_shingles", "component_id")
        groups = relabel(
            relabel(rows, "component_id", roots), "component_id", merged_roots
        )
        return materialize(
            groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only documents whose id is the smallest in the group for every one of their rows."""
    return exclude_documents(
        documents,
        find_near_duplicate_groups(documents, likeness).filter(~F.col("kept")),
    )


def _compute_signatures(corpus: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for text in batch["text"]:
                shingles = hash_shingles(text.as_py(), likeness.shingle_words)
                signature = compute_signature(
                    shingles, likeness.bands * likeness.band_rows
                )
                sizes.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                buckets.append(
                    compute_band_keys(signature, likeness.bands).view(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return corpus.mapInArrow(minhash_batches, schema)


def _with_representative(workspace: Workspace, signatures: DataFrame) -> DataFrame:
    """Add an initial `component_id`: the smallest id with the same non-empty shingle set."""
    duplicate_digests = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("component_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    joined = balanced_join(
        signatures, workspace.save(duplicate_digests.drop("copies")), "digest", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id")).drop(
        "digest"
    )


def _find_bucket_members(workspace: Workspace, signatures: DataFrame) -> DataFrame:
    """Return each `doc_id` in a multi-document `bucket`, with the smallest id as `leader`."""
    non_empty = signatures.filter(F.col("n_shingles") > 0)
    entries = non_empty.select("doc_id", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter(F.col("leader") < F.col("last"))
    )
    return balanced_join(entries, workspace.save(shared_buckets.drop("last")), "bucket")


def _build_shingle_sets(
    workspace: Workspace,
    corpus: DataFrame,
    members: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compute full `shingles` for documents that share a bucket. No other sets are stored."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                hash_shingles(text.as_py(), likeness.shingle_words)
                for text in batch["text"]
            ]
            shingle_array = pa.array(
                [shingles.view(np.int64) for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_array}
            )

    candidate_ids = workspace.save(members.select("doc_id").distinct())
    candidates = bloom_semi_join(corpus, candidate_ids, "doc_id").distinct()
    return candidates.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _link_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) to each document's most frequent leader, verified by exact Jaccard."""
    leader_counts = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("doc_id", "leader")
        .count()
    )
    top_leader = F.min_by("leader", F.struct(-F.col("count"), "leader"))
    pairs = leader_counts.groupBy("doc_id").agg(top_leader).toDF("a", "b")
    with_leader = balanced_join(pairs, shingle_sets.toDF("b", "b_shingles"), "b")
    shingle_pairs = with_leader.join(shingle_sets.toDF("a", "a_shingles"), "a")

    intersection_size = F.size(F.array_intersect("a_shingles", "b_shingles")).cast(
        "long"
    )
    total_size = F.size("a_shingles").cast("long") + F.size("b_shingles")
    percent = likeness.min_percent
    return shingle_pairs.filter(
        (100 + percent) * intersection_size >= percent * total_size
    )


def _find_cross_component_candidates(
    workspace: Workspace, members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return `doc_id` and `component` for documents that share a bucket with another component."""
    entries = members.select("bucket", "doc_id", F.col("doc_id").alias("component"))
    entries = workspace.save(relabel(entries, "component", roots))
    spans_components = (F.min("component") < F.max("component")).alias("divided")
    mixed_buckets = workspace.save(
        entries.groupBy("bucket")
        .agg(spans_components)
        .filter("divided")
        .select("bucket")
    )
    return (
        balanced_join(entries, mixed_buckets, "bucket")
        .select("doc_id", "component")
        .distinct()
    )
