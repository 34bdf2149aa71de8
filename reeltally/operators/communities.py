"""Greedy modularity community detection, the first phase of Blondel et al.'s Louvain method.

In each sweep, a node joins the neighboring community with the highest modularity gain. Updates are
synchronous, so each sweep skips a different quarter of the nodes to keep neighbors from
oscillating. Weights are scaled to integers and skipped nodes are chosen by hash, so the result is
deterministic. Sweeps continue until modularity stops improving.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.blocks import Arrays
from reeltally.operators.graph import BipartiteGraph
from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import materialize

_WEIGHT_SCALE = 1_000_000
_SKIP_UPDATE_ONE_IN = 4
_NODE_COMMUNITY_KEY = ["node", "strength", "community", "volume"]


def find_communities(edges: DataFrame, patience: int = 2) -> DataFrame:
    """Assign a `community` label to each `node`.

    `edges` has `node`, `neighbor` and a positive `weight`, in both directions. Labels only
    propagate along edges, so a community never spans multiple connected components. The best labels
    are returned after `patience` sweeps without improvement.
    """
    weight = F.ceil(F.col("weight") * _WEIGHT_SCALE).alias("weight")
    edges = edges.select("node", "neighbor", weight)
    nodes = materialize(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    total_strength = nodes.agg(F.sum("strength")).first()[0]
    # Zero-weight self-loops make each node's current community one of its candidates.
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbor"), F.lit(0).alias("weight")
    )

    labels = nodes.withColumn("community", F.col("node"))
    with BipartiteGraph(
        balanced_join(edges.unionByName(self_loops), nodes, "node")
    ) as graph:
        best_labels, best_score, best_sweep = labels, None, 0
        for sweep in count():
            new_labels = graph.save(_move(graph, labels, total_strength, sweep))
            score = new_labels.agg(F.sum("former_merit")).first()[0] or 0
            if best_score is None or score > best_score:
                best_labels, best_score, best_sweep = labels, score, sweep
            elif sweep - best_sweep >= patience:
                break
            labels = new_labels
        return materialize(best_labels.select("node", "community"))


def _move(
    graph: BipartiteGraph, labels: DataFrame, total_strength: int | None, sweep: int
) -> DataFrame:
    """Run one sweep and return the updated labels.

    `former_merit` sums to the exact, unnormalized modularity before the sweep.
    """
    volumes = labels.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbor_labels = balanced_join(labels, volumes, "community")
    neighbor_labels = neighbor_labels.select(
        F.col("node").alias("neighbor"), "community", "volume"
    )
    candidates = (
        _candidate_communities(graph, neighbor_labels, total_strength)
        .groupBy(*_NODE_COMMUNITY_KEY)
        .agg(F.sum("tie").alias("tie"), F.max("own").alias("own"))
    )
    strength = F.col("strength")
    is_current = F.col("own")
    volume_without_node = F.col("volume") - F.when(is_current, strength).otherwise(0)
    gain = F.col("tie") - strength * (volume_without_node / F.lit(total_strength))
    skip_update = F.pmod(F.xxhash64("node", F.lit(sweep)), _SKIP_UPDATE_ONE_IN) == 0
    best_community = F.min(F.struct(-gain, "community"))["community"]
    weight, volume = (F.col(name).cast("decimal(19)") for name in ("tie", "volume"))
    modularity_term = F.max(
        F.when(is_current, weight * F.lit(total_strength) - volume * strength)
    )
    by_node = candidates.filter(is_current | ~skip_update).groupBy("node", "strength")
    return by_node.agg(
        best_community.alias("community"), modularity_term.alias("former_merit")
    )


def _candidate_communities(
    graph: BipartiteGraph, neighbor_labels: DataFrame, total_strength: int | None
) -> DataFrame:
    """Return each node's total edge weight (`tie`) to its current (`own`) and best communities.

    Other communities are pruned before the shuffle. A node that is split across blocks keeps all
    of its partial weights instead.
    """
    hot_nodes = graph.blocks().split

    def select_candidates(block: Arrays) -> pa.Table:
        links = pa.table(block | {"own": block["node"] == block["neighbor"]})
        groups = links.group_by(_NODE_COMMUNITY_KEY, use_threads=False)
        totals = groups.aggregate([("weight", "sum"), ("own", "any")])
        node, strength, community, volume, weight, is_current = (
            column.to_numpy() for column in totals.columns
        )
        gain = weight - strength * ((volume - is_current * strength) / total_strength)
        order = np.lexsort((community, -gain, node))
        keep_mask = is_current | np.isin(node, hot_nodes)
        keep_mask[order[np.unique(node[order], return_index=True)[1]]] = True
        return totals.filter(keep_mask).rename_columns(
            [*_NODE_COMMUNITY_KEY, "tie", "own"]
        )

    id_type = dict(neighbor_labels.dtypes)["neighbor"]
    schema = f"node {id_type}, strength bigint, community {id_type}, volume bigint, tie bigint, own boolean"
    candidates = graph.blocks().apply(neighbor_labels, select_candidates, schema)
    # An unsplit node has at most two rows, so one shuffle can serve both downstream aggregations.
    return candidates if hot_nodes else candidates.repartition("node")
