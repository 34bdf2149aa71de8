"""Message passing over a static bipartite graph, for iterative algorithms."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.blocks import LinkBlocks
from reeltally.operators.skew import SALT, replicate_for_salts, find_hot_keys, add_salt
from reeltally.session import broadcast_limit, shuffle_partitions
from reeltally.sources.scratch import Workspace

_BYTES_PER_NUMBER = 8


class _PartitionedLinks(NamedTuple):
    """Links partitioned by one node column, with that column's hot keys, if any."""

    hot: DataFrame | None
    rows: DataFrame


class BipartiteGraph(Workspace):
    """A materialized set of links, and a workspace for the values computed from them.

    Values are a few numeric columns per node on one side of the graph. They are broadcast if that
    side is small enough. Otherwise they are shuffled to the links, which are partitioned by that
    side once, with hot keys salted, and cached. Lost cache blocks are rebuilt from the saved links.
    Use `blocks` to propagate values over many iterations.
    """

    def __init__(self, rows: DataFrame) -> None:
        super().__init__(rows.sparkSession)
        self.rows = self.save(rows)
        self._node_counts: dict[str, int] = {}
        self._layouts: dict[str, _PartitionedLinks] = {}
        self._blocks: dict[tuple[str, ...], LinkBlocks] = {}

    def blocks(self, *sum_cols: str) -> LinkBlocks:
        """Return the links in blocks by their first column; each iteration also sums `sum_cols`."""
        if sum_cols not in self._blocks:
            self._blocks[sum_cols] = LinkBlocks(self.rows, sum_cols)
        return self._blocks[sum_cols]

    def attach(self, node_values: DataFrame) -> DataFrame:
        """Inner-join the links with `node_values`, whose first column is the join key."""
        node_col = node_values.columns[0]
        size_bytes = (
            self._node_count(node_col) * len(node_values.columns) * _BYTES_PER_NUMBER
        )
        if size_bytes <= broadcast_limit(node_values.sparkSession):
            return self.rows.join(F.broadcast(node_values), node_col)
        hot_keys, links = self._layout(node_col)
        if hot_keys is None:
            return links.join(node_values, node_col)
        return links.join(
            replicate_for_salts(node_values, hot_keys), [node_col, SALT]
        ).drop(SALT)

    def _node_count(self, node_col: str) -> int:
        if node_col not in self._node_counts:
            self._node_counts[node_col] = self.rows.select(node_col).distinct().count()
        return self._node_counts[node_col]

    def _layout(self, node_col: str) -> _PartitionedLinks:
        if node_col not in self._layouts:
            hot_keys = find_hot_keys(self.rows, [node_col])
            if hot_keys.isEmpty():
                hot_keys = None
                links = self.rows
                keys = [node_col]
            else:
                links = add_salt(self.rows, hot_keys)
                keys = [node_col, SALT]
            links = links.repartition(shuffle_partitions(links.sparkSession), *keys)
            self._layouts[node_col] = _PartitionedLinks(
                hot_keys, links.sortWithinPartitions(*keys).persist()
            )
        return self._layouts[node_col]

    def __exit__(self, *exc_info: object) -> None:
        for layout in self._layouts.values():
            layout.rows.unpersist()
        for blocks in self._blocks.values():
            blocks.release()
        super().__exit__(*exc_info)
