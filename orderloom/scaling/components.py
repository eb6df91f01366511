"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count and converges in about log(n) iterations, even for a long path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Given an edge list, map each ``node`` to its ``root``, the smallest id in its component.

    Roots and isolated nodes are omitted from the result.
    """
    src_col, dst_col = node_pairs.columns
    edges = node_pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    ).where(col("node") != col("root"))
    while True:
        edges = checkpoint(edges.distinct()).frame
        neighbours = edges.union(edges.select("root", "node")).toDF("node", "other")
        is_smaller_neighbour = col("other") < col("node")
        node_stats = checkpoint(
            neighbours.groupBy("node").agg(
                least(F.min("other"), col("node")).alias("lowest"),
                (bool_or(is_smaller_neighbour) & (count("*") > 1)).alias("unsettled"),
            ),
            unsettled=bool_or("unsettled"),
        )
        # Every component has converged to a star once all nodes with a smaller neighbour have degree one.
        if not node_stats.measures["unsettled"]:
            return edges
        min_ids = node_stats.select(col("node").alias("root"), "lowest")
        large_star_edges = lookup_join(edges, min_ids, ["root"], "inner").select(
            "node", "lowest"
        )
        edges = _small_star(large_star_edges.toDF("node", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_ids = checkpoint(edges.groupBy("node").agg(F.min("root").alias("lowest")))
    src_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup_join(edges, min_ids, ["node"], "inner")
        .select(src_node, "lowest")
        .toDF("node", "root")
    )
