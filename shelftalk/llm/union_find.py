"""Connected components via distributed union-find, using only DataFrame operations.

Each iteration attaches every set to its smallest neighboring set (union), points every node directly at its root (find,
with path compression by pointer jumping) and keeps the edges that still connect different sets. The number of sets in a
component at least halves every two iterations. Intermediate tables are materialized, so losing an executor recomputes
at most one step. Only very small tables are broadcast, so driver memory does not grow with the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.skew import LookupTable
from shelftalk.sources.scratch import store

# Keep broadcasts small: dozens of joins each build a hash table several times the on-disk size, retained until GC.
_BROADCAST_FRACTION = 1 / 128


class UnionFind:
    """Disjoint sets of nodes of any sortable type. Each set is identified by its root, which is its smallest node."""

    def __init__(self) -> None:
        self._roots: LookupTable | None = None

    def union(self, edges_df: DataFrame) -> "UnionFind":
        """Merge the sets containing the endpoints ``a`` and ``b`` of each edge."""
        edges_df = _edges_across_components(edges_df, self._roots)
        while not edges_df.isEmpty():
            parents_df = edges_df.groupBy(F.col("b").alias("_node")).agg(
                F.min("a").alias("_parent")
            )
            roots = _compress_paths(_build_parent_lookup(parents_df))
            edges_df = _edges_across_components(edges_df, roots)
            if self._roots is not None:
                remapped_df = _replace_with_parent(
                    self._roots.table.toDF("node", "root"), "root", roots
                )
                roots = _build_parent_lookup(roots.table.union(remapped_df))
            self._roots = roots
        return self

    def find(self, df: DataFrame, node_col: str) -> DataFrame:
        """Add a ``root`` column with the root of each node in ``node_col``. An isolated node is its own root."""
        return _replace_with_parent(
            df.withColumn("root", F.col(node_col)), "root", self._roots
        )


def _build_parent_lookup(parents_df: DataFrame) -> LookupTable:
    return LookupTable(parents_df, ["_node"], share=_BROADCAST_FRACTION)


def _replace_with_parent(
    df: DataFrame, node_col: str, parents: LookupTable | None
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if any. Skew join optimization splits up hot keys."""
    if parents is None:
        return df
    parents_df = parents.table.hint("broadcast" if parents.is_broadcast else "merge")
    joined_df = df.withColumn("_node", F.col(node_col)).join(
        parents_df, "_node", "left"
    )
    return joined_df.withColumn(node_col, F.coalesce("_parent", node_col)).select(
        df.columns
    )


def _edges_across_components(df: DataFrame, roots: LookupTable | None) -> DataFrame:
    """Return the distinct edges between different roots, with the smaller root as ``a``."""
    df = _replace_with_parent(
        _replace_with_parent(df.select("a", "b"), "a", roots), "b", roots
    ).filter("a != b")
    return store(
        df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _compress_paths(parents: LookupTable) -> LookupTable:
    """Apply pointer jumping until every parent is a root."""
    while True:
        pointers_df = parents.table.toDF("node", "parent").withColumn(
            "grandparent", F.col("parent")
        )
        grandparents_df = _replace_with_parent(pointers_df, "grandparent", parents)
        if grandparents_df.filter("grandparent != parent").isEmpty():
            return parents
        parents = _build_parent_lookup(
            grandparents_df.select("node", "grandparent").toDF("_node", "_parent")
        )
