"""Connected components, with graph contraction within each partition before any shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reeltally.operators.components import connected_components
from reeltally.sources.scratch import Workspace

# Approximate number of edges a task contracts at a time (16 MB).
EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(
    workspace: Workspace, edges_df: DataFrame, at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each non-root `node` in the edges (`a`, `b`) to `root`, its component's smallest node.

    Tasks contract each batch of `at_once` edges into star graphs. If all edges fit in one batch,
    that is the final result. Otherwise, the partial results are merged by distributed hooking.
    """
    edges_df = workspace.save(edges_df.select("a", "b"))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > at_once:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    if edges_df.count() <= at_once:
        return workspace.save(
            edges_df.coalesce(1)
            .mapInArrow(contract_partition, edges_df.schema)
            .toDF("node", "root")
        )
    return connected_components(
        edges_df.mapInArrow(contract_partition, edges_df.schema)
    )


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        a, b = root[a], root[b]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})
