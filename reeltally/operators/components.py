"""Connected components by hooking and contraction.

Each node hooks onto its smallest neighbor, the resulting trees are flattened by pointer jumping,
and each tree is contracted to one node of a smaller graph. The number of nodes with edges halves at
least every two levels, so a long chain takes O(log n) steps instead of one per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import balanced_join
from reeltally.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Roots themselves are omitted.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.save(_canonicalize_edges(edges))
        roots = _find_roots(workspace, edges)
        level_roots = roots
        while True:
            edges = workspace.save(
                _canonicalize_edges(
                    relabel(relabel(edges, "a", level_roots), "b", level_roots)
                )
            )
            if edges.isEmpty():
                return materialize(roots)
            level_roots = _find_roots(workspace, edges)
            roots = workspace.save(
                relabel(roots, "root", level_roots).unionByName(level_roots)
            )


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root. A node missing from `roots` is its own root."""
    joined = balanced_join(
        df, roots.select("node", "root").toDF(column, "_root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that `a` > `b`, dropping self-loops and duplicates."""
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_roots(workspace: Workspace, edges: DataFrame) -> DataFrame:
    roots = workspace.save(edges.groupBy("a").agg(F.min("b")).toDF("node", "root"))
    while _has_deep_tree(roots):
        roots = workspace.save(relabel(roots, "root", roots))
    return roots


def _has_deep_tree(roots: DataFrame) -> bool:
    """Return whether any node is both a parent and a child."""
    endpoints = roots.select(
        F.posexplode(F.array("node", "root")).alias("role", "node")
    )
    in_both_roles = (F.min("role") != F.max("role")).alias("both")
    return not endpoints.groupBy("node").agg(in_both_roles).filter("both").isEmpty()
