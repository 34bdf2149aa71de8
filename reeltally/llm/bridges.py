"""Exact similarity search for edges between documents not yet known to be connected.

Boilerplate puts many dissimilar documents in one bucket, so listing all pairs is too expensive:

1. Apply prefix filtering (Bayardo, Ma and Srikant): similar sets share one of their rarest
   shingles. Documents that share only boilerplate have no such shingle and are pruned.
2. Group the remaining documents into families connected by shared rare shingles.
3. Split each family into bounded-size blocks and compare them pairwise. Blocks of the largest
   component are never compared with each other, so a huge component with a few outliers takes
   linear time. Tasks emit only edges that merge components, rather than every matching pair.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import flatten_lists, counts_to_offsets
from reeltally.llm.components import find_component_roots
from reeltally.operators.components import relabel
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace

BLOCK_SHINGLES = 1 << 18

# Each document counts as at least this many shingles, which also bounds the documents per block.
_MIN_WEIGHT = 256


def find_cross_component_edges(
    workspace: Workspace,
    shingles_df: DataFrame,
    min_percent: int,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges (`a`, `b`) sufficient to merge all components with similar documents.

    `shingles_df` has each `doc_id`, its distinct `shingles` and its current `component`.
    """
    shingles_df = workspace.save(
        shingles_df.withColumn("size", F.size("shingles").cast("long"))
    )
    prefixes_df = workspace.save(_build_prefixes(workspace, shingles_df, min_percent))
    block_pairs_df = workspace.save(
        _assign_block_pairs(
            workspace, _group_by_shared_prefix(workspace, prefixes_df), block_shingles
        )
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        edges = _compare_block_pair(block_pair, min_percent)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        return edges

    grouped = shingles_df.join(block_pairs_df, "doc_id").groupBy(
        "family", "left_block", "right_block"
    )
    return grouped.applyInArrow(compare_blocks, "a long, b long")


def _build_prefixes(
    workspace: Workspace, shingles_df: DataFrame, min_percent: int
) -> DataFrame:
    """Build the shingle `prefix` of each document that could match another component.

    Shingles unique to one component rank as the rarest. They count toward the prefix length
    but cannot produce a match, so they are not stored.
    """
    doc_columns = ["doc_id", "component", "size", "variant"]
    exploded_df = shingles_df.withColumn("variant", F.xxhash64("shingles")).select(
        *doc_columns, F.explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") < F.max("component")
    counts_df = exploded_df.groupBy("shingle").agg(
        F.count("*").alias("holders"), spans_components.alias("shared")
    )
    shared_df = balanced_join(
        exploded_df,
        workspace.save(counts_df.filter("shared").drop("shared")),
        "shingle",
    )

    ranked_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    min_overlap = F.ceil(F.col("size") * min_percent / 100)
    prefix_length = F.size("ranked") - min_overlap + 1
    return (
        shared_df.groupBy(*doc_columns)
        .agg(ranked_shingles.alias("ranked"))
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "component",
            "size",
            F.slice("ranked", 1, prefix_length).alias("prefix"),
        )
    )


def _group_by_shared_prefix(workspace: Workspace, prefixes_df: DataFrame) -> DataFrame:
    """Assign the same `family` to documents whose prefixes overlap, directly or transitively."""
    first_shingle = F.col("prefix")[0]
    edges_df = prefixes_df.select(
        first_shingle.alias("a"), F.explode("prefix").alias("b")
    ).distinct()
    members_df = prefixes_df.withColumn("family", first_shingle).drop("prefix")
    return workspace.save(
        relabel(members_df, "family", find_component_roots(workspace, edges_df))
    )


def _assign_block_pairs(
    workspace: Workspace, members_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each `doc_id` to a `block` and emit one row per block pair it is compared in.

    Within a family, blocks of the smaller components are numbered first. Each of those is paired
    with itself and every later block.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_shingles)

    weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))).alias("weight")
    layouts_df = (
        members_df.groupBy("family", "component")
        .agg(weight)
        .groupBy("family")
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("outer"),
            count_blocks(F.max("weight")).alias("inner"),
        )
        .filter(F.col("outer") > 0)
    )
    num_outer = F.col("outer")
    num_inner = F.col("inner")
    doc_hash = F.xxhash64("doc_id")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        balanced_join(members_df, workspace.save(layouts_df), "family")
        .select(
            "doc_id",
            "family",
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumn("left_block", F.least("block", "partner"))
        .withColumn("right_block", F.greatest("block", "partner"))
        .drop("partner")
    )


def _compare_block_pair(block_pair: pa.Table, min_percent: int) -> pa.Table:
    """Find component edges by Jaccard similarity between two blocks, which may be the same."""
    blocks = block_pair["block"].to_numpy()
    sizes = block_pair["size"].to_numpy()
    left_rows = np.flatnonzero(blocks == block_pair["left_block"][0].as_py())
    right_mask = blocks == block_pair["right_block"][0].as_py()
    right_rows = np.flatnonzero(right_mask)

    encoded = pc.dictionary_encode(flatten_lists(block_pair["shingles"]))
    shingles = encoded.indices.to_numpy().astype(np.intp)
    offsets = counts_to_offsets(sizes)
    right_shingles = shingles[np.repeat(right_mask, sizes)]
    right_starts = counts_to_offsets(sizes[right_rows])[:-1]

    components = block_pair["component"].to_numpy().copy()
    edges = []
    for row in left_rows:
        has_shingle = np.zeros(len(encoded.dictionary), bool)
        has_shingle[shingles[offsets[row] : offsets[row + 1]]] = True
        overlap = np.add.reduceat(
            has_shingle[right_shingles], right_starts, dtype=np.int64
        )
        is_similar = 100 * overlap >= min_percent * (
            sizes[row] + sizes[right_rows] - overlap
        )
        matched_components = np.setdiff1d(
            components[right_rows[is_similar]], components[row]
        )
        edges += [(components[row], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
