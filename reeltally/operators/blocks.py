"""Message passing over a fixed set of links without shuffling links or ids, as in blocked ALS.

Links are partitioned into blocks by their *near* node, so near nodes are aggregated within a task.
The *far* nodes are partitioned into the same number of shards, each with a routing table of the
blocks that hold their links. Both are cached, and recomputed from the materialized links if lost.
Both sides know which nodes they share, so a shard and a block exchange a single message that
contains only values, ordered by node id.

Block size is bounded. A near node with more than half a block's links is salted across several
blocks. There are fewer such hot nodes than twice the block count, and their sums are collected to
the driver in a preliminary pass.
"""

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import SALT, find_hot_keys, add_salt
from reeltally.session import shuffle_partitions

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# To use every core, blocks may be up to `_MOST_CUTS` times smaller than `BLOCK_LINKS`.
BLOCK_LINKS, _MOST_CUTS = 1 << 21, 8

# Partition ids: the row's own block or shard, and its counterpart on the other side.
_PART, _PEER = "_part", "_peer"

Arrays = dict[str, np.ndarray]


class NodeAggregation(NamedTuple):
    """Aggregation that sums per-link `amounts` by near node and finalizes them with `of_sums`.

    `of_sums` receives one row of sums per amount.
    """

    name: str
    amounts: Callable[[Arrays], Iterable[np.ndarray]]
    of_sums: Callable[[np.ndarray], np.ndarray]


class LinkBlocks:
    """Blocks of materialized links, whose first two columns are the near node and the far node.

    The `values` passed to the methods have one row per far node and should also be materialized.
    Callbacks receive a block's links, joined with `values`, as NumPy arrays keyed by column name.
    """

    def __init__(self, rows: DataFrame, sum_cols: Sequence[str] = ()) -> None:
        spark = rows.sparkSession
        self.near, self.far = rows.columns[:2]
        cores = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
        min_blocks = rows.count() / BLOCK_LINKS
        self.count = math.ceil(max(min_blocks, min(min_blocks * _MOST_CUTS, cores), 1))
        hot_keys = find_hot_keys(rows, [self.near], 2 * self.count)
        self.split = sorted(row[0] for row in hot_keys.collect())

        partition_cols = self._part(self.near, SALT).alias(_PART), self._part(
            self.far
        ).alias(_PEER)
        self._links = self._cached(
            add_salt(rows, hot_keys).select(*partition_cols, *rows.columns), self.near
        )
        totals = [
            F.count("*").alias("links"),
            *[F.sum(name).alias(name) for name in sum_cols],
        ]
        routes = self._links.groupBy(_PART, _PEER, self.far).agg(*totals)
        self._routes = self._cached(
            routes.toDF(_PEER, _PART, *routes.columns[2:]), _PEER
        )

    def near_sizes(self) -> DataFrame:
        """Return the degree of each near node as `links`."""
        block_counts = self._links.groupBy(_PART, self.near).count()
        return block_counts.groupBy(self.near).agg(F.sum("count").alias("links"))

    def apply(
        self, values: DataFrame, func: Callable[[Arrays], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block. A call sees only some of the links of a node in `split`."""
        return self._in_blocks(self._parcels(values), func, schema)

    def near_values(self, values: DataFrame, aggregation: NodeAggregation) -> DataFrame:
        """Evaluate `aggregation` for each near node."""
        near, messages = self.near, self._parcels(values)
        evaluate = self._evaluator(messages, aggregation)

        def aggregate_block(block: Arrays) -> pa.Table:
            first, _ = _factorize(block[near])
            return pa.table(
                {near: block[near][first], aggregation.name: evaluate(block)[first]}
            )

        schema = f"{_schema_ddl(self._links.select(near))}, {aggregation.name} double"
        return self._in_blocks(messages, aggregate_block, schema).dropDuplicates([near])

    def exchange(
        self,
        values: DataFrame,
        aggregation: NodeAggregation,
        **measures: Callable[[Arrays], np.ndarray],
    ) -> DataFrame:
        """Send `values` to the near nodes, evaluate `aggregation`, and sum `measures` by far node.

        `measures` can also read the near nodes' aggregated values. The result has each far node's
        number of `links` and its sums of `sum_cols` and `measures`.
        """
        far, messages = self.far, self._parcels(values)
        evaluate = self._evaluator(messages, aggregation)
        sum_cols = [*self._routes.columns[3:], *measures]

        def build_replies(block: Arrays) -> pa.Table:
            block[aggregation.name] = evaluate(block)
            first, index = _factorize(block[far])
            sums = {
                name: np.bincount(index, measure(block))
                for name, measure in measures.items()
            }
            return _pack_messages(block[_PART], block[_PEER][first], sums)

        def sum_replies(routes: pa.Table, replies: pa.Table) -> pa.Table:
            shard = _to_sorted_arrays(routes, far)
            shard |= _unpack_messages(replies, shard[_PEER])
            first, _ = _factorize(shard[far])
            sums = {name: np.add.reduceat(shard[name], first) for name in sum_cols}
            return pa.table({far: shard[far][first], **sums})

        replies = self._in_blocks(
            messages, build_replies, _message_schema((n, "double") for n in measures)
        )
        fields = [
            _schema_ddl(self._routes.drop(_PART, _PEER)),
            *[f"{n} double" for n in measures],
        ]
        return self._meet(self._routes, replies, sum_replies, ", ".join(fields))

    def poll(
        self,
        labels: DataFrame,
        num_labels: int,
        select_label: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Run one round of label propagation, with labels in `range(num_labels)`.

        Far nodes may be unlabelled. Near nodes with a labelled link get their label from
        `select_label`, which receives their link counts with one row per label. The result has each
        far node's link `counts` by selected label, and whether it was `labelled` in the input.
        """
        far, label = labels.columns
        sql_type, dtype = (
            ("tinyint", np.int8) if num_labels <= 128 else ("int", np.int32)
        )
        messages = self._parcels(
            labels.withColumn(label, F.col(label).cast(sql_type)), missing=-1
        )
        aggregation = NodeAggregation(
            "choice",
            lambda block: (block[label] == n for n in range(num_labels)),
            lambda counts: np.where(
                counts.any(axis=0), select_label(counts), -1
            ).astype(dtype),
        )
        evaluate = self._evaluator(messages, aggregation)

        def build_replies(block: Arrays) -> pa.Table:
            payload = {"choice": evaluate(block), "labelled": block[label] >= 0}
            return _pack_messages(block[_PART], block[_PEER], payload)

        def count_labels(routes: pa.Table, replies: pa.Table) -> pa.Table:
            shard = _to_sorted_arrays(routes, far)
            first, index = _factorize(shard[far])
            payload = _unpack_messages(replies, np.repeat(shard[_PEER], shard["links"]))
            node_index = np.repeat(index, shard["links"])
            flat_index = (node_index * num_labels + payload["choice"])[
                payload["choice"] >= 0
            ]
            counts = np.bincount(flat_index, minlength=len(first) * num_labels)
            counts = pa.ListArray.from_arrays(
                np.arange(len(first) + 1) * num_labels, counts
            )
            labelled = np.bincount(node_index, payload["labelled"]) > 0
            return pa.table(
                {far: shard[far][first], "labelled": labelled, "counts": counts}
            )

        reply_schema = _message_schema([("choice", sql_type), ("labelled", "boolean")])
        schema = f"{_schema_ddl(self._links.select(far))}, labelled boolean, counts array<bigint>"
        return self._meet(
            self._routes,
            self._in_blocks(messages, build_replies, reply_schema),
            count_labels,
            schema,
        )

    def release(self) -> None:
        """Unpersist the cached blocks and routing tables."""
        self._routes.unpersist()
        self._links.unpersist()

    def _evaluator(
        self, messages: DataFrame, aggregation: NodeAggregation
    ) -> Callable[[Arrays], np.ndarray]:
        """Build a function that maps each link in a block to its near node's aggregated value."""
        near = self.near
        hot_nodes = self.split
        hot_totals = {}

        def sum_by_node(block: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            nodes, index = np.unique(block[near], return_inverse=True)
            return (
                nodes,
                index,
                np.array([np.bincount(index, a) for a in aggregation.amounts(block)]),
            )

        def compute_partial_sums(block: Arrays) -> pa.Table:
            nodes, _, sums = sum_by_node(block)
            is_hot = np.isin(nodes, hot_nodes)
            partials = pa.array(sums.T[is_hot].tolist(), pa.list_(pa.float64()))
            return pa.table({near: nodes[is_hot], "sums": partials})

        if hot_nodes:
            schema = f"{_schema_ddl(self._links.select(near))}, sums array<double>"
            for node, partial in self._in_blocks(
                messages, compute_partial_sums, schema
            ).collect():
                hot_totals[node] = hot_totals.get(node, 0) + np.array(partial)

        def evaluate(block: Arrays) -> np.ndarray:
            nodes, index, sums = sum_by_node(block)
            for position in np.flatnonzero(np.isin(nodes, hot_nodes)):
                sums[:, position] = hot_totals[nodes[position]]
            return aggregation.of_sums(sums)[index]

        return evaluate

    def _parcels(self, values: DataFrame, missing: int | None = None) -> DataFrame:
        """Build messages with the values that each block needs from each shard."""
        far = self.far
        value_fields = values.drop(self.far).dtypes

        def build_messages(routes: pa.Table, shard_values: pa.Table) -> pa.Table:
            shard = _to_sorted_arrays(routes, far)
            shard_values = shard_values.take(
                pc.index_in(shard[far], shard_values[far].combine_chunks())
            )
            columns = {
                name: shard_values[name].fill_null(missing).to_numpy()
                for name, _ in value_fields
            }
            return _pack_messages(shard[_PART], shard[_PEER], columns)

        sharded = values.withColumn(_PART, self._part(far))
        return self._meet(
            self._routes, sharded, build_messages, _message_schema(value_fields)
        )

    def _in_blocks(
        self, messages: DataFrame, func: Callable[[Arrays], pa.Table], schema: str
    ) -> DataFrame:
        far = self.far

        def process_block(links: pa.Table, incoming: pa.Table) -> pa.Table:
            block = _to_sorted_arrays(links, far)
            first, index = _factorize(block[far])
            values = _unpack_messages(incoming, block[_PEER][first])
            return func(
                block | {name: column[index] for name, column in values.items()}
            )

        return self._meet(self._links, messages, process_block, schema)

    def _meet(
        self, cached: DataFrame, incoming: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        shuffled = incoming.repartitionById(self.count, _PART)
        return (
            cached.groupBy(_PART)
            .cogroup(shuffled.groupBy(_PART))
            .applyInArrow(func, schema)
        )

    def _cached(self, rows: DataFrame, secondary_sort_col: str) -> DataFrame:
        partitioned = rows.repartitionById(self.count, _PART)
        cached = partitioned.sortWithinPartitions(
            _PART, self.far, secondary_sort_col
        ).persist()
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached.count()
        return cached

    def _part(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self.count)).cast("int")


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def _message_schema(columns: Iterable[tuple[str, str]]) -> str:
    array_fields = [f"{name} array<{dtype}>" for name, dtype in columns]
    return ", ".join([f"{_PART} int", f"{_PEER} int", *array_fields])


def _to_sorted_arrays(table: pa.Table, sort_col: str) -> Arrays:
    order = np.argsort(table[sort_col].to_numpy(), kind="stable")
    return {name: table[name].to_numpy()[order] for name in table.column_names}


def _factorize(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each unique id, and each entry's index into the unique ids."""
    return np.unique(ids, return_index=True, return_inverse=True)[1:]


def _pack_messages(sender: np.ndarray, peers: np.ndarray, columns: Arrays) -> pa.Table:
    """Pack `columns` into one message per distinct peer, preserving the order of its entries."""
    order = np.argsort(peers, kind="stable")
    receivers, starts = np.unique(peers[order], return_index=True)
    offsets = np.append(starts, len(order))
    payload = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
    }
    return pa.table({_PART: receivers, _PEER: sender[: len(receivers)], **payload})


def _unpack_messages(messages: pa.Table, peers: np.ndarray) -> Arrays:
    """Flatten `messages` into arrays aligned with `peers`, preserving each sender's order."""
    positions = np.empty(len(peers), np.intp)
    positions[np.argsort(peers, kind="stable")] = np.arange(len(peers))
    payload = messages.sort_by(_PEER).drop_columns([_PART, _PEER])
    return {
        name: pc.list_flatten(payload[name]).to_numpy()[positions]
        for name in payload.column_names
    }
