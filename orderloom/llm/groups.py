"""Group near duplicates into connected components, first within a task and then across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from orderloom.scaling.components import connected_components
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint


class UnionFind:
    """Vectorized union-find over the indices of ``nodes``.

    Lets a task reduce any number of links to a spanning forest, which preserves connectivity with
    fewer links than nodes.
    """

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._parents = np.arange(len(nodes))

    def join(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union each index in ``src`` with the corresponding index in ``dst``."""
        while len(src):
            src, dst = self._find(src), self._find(dst)
            is_disjoint = src != dst
            src, dst = (
                np.minimum(src, dst)[is_disjoint],
                np.maximum(src, dst)[is_disjoint],
            )
            np.minimum.at(self._parents, dst, src)

    def roots(self) -> np.ndarray:
        """Return the root of each node's tree."""
        return self._nodes[self._find(np.arange(len(self._nodes)))]

    def links(self) -> pa.RecordBatch:
        """Return a ``node, other`` link from each non-root node to its root."""
        roots = self.roots()
        is_non_root = roots != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_non_root], "other": roots[is_non_root]}
        )

    def _find(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents[indices]
        while not np.array_equal(grandparents := self._parents[parents], parents):
            self._parents[indices] = parents = grandparents
        return parents


def with_roots(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``root`` column shared by all rows whose ``node`` is in the same connected component."""
    node_roots = checkpoint(connected_components(links))
    return lookup_join(df, node_roots, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )


def with_component_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``: the smallest id per ``root``, or the row's own id if ``root`` is null."""
    by_root = df.where("root IS NOT NULL").groupBy("root")
    components = by_root.agg(
        F.min(id_column).alias("component_id"), count("*").alias("members")
    )
    non_singletons = checkpoint(components.where("members > 1").drop("members"))
    return lookup_join(df, non_singletons, ["root"]).withColumn(
        "component_id", coalesce("component_id", id_column)
    )
