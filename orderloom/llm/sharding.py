"""Sharding on a consistent-hash ring with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each shard
has many virtual nodes on a hash ring. A key is assigned to the next node clockwise, skipping nodes whose
shard is full. All keys in the arc between two nodes share a probe sequence, so overflow is computed
from one count per arc, regardless of the number of rows.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64
from xxhash import xxh64_intdigest

from orderloom.llm.runs import locate_in_runs, unpack_row_struct
from orderloom.llm.workers import share
from orderloom.scaling.ranking import with_position


class HashRing:
    """A ring of virtual nodes in clockwise order. Adding a shard never moves existing nodes."""

    def __init__(self, shards: int, virtual_nodes: int = 256):
        if shards < 1 or virtual_nodes < 1:
            raise ValueError("shards and virtual_nodes must be positive")
        node_names = [
            f"{shard}:{node}".encode()
            for shard in range(shards)
            for node in range(virtual_nodes)
        ]
        points = np.fromiter(map(xxh64_intdigest, node_names), np.uint64).view(np.int64)
        ring_order = np.argsort(points, kind="stable")
        self.shards = shards
        self.points = points[ring_order]
        self.owners, self._ranks = np.divmod(ring_order, virtual_nodes)

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. Without slack, the capacities sum to exactly ``num_rows``."""
        if slack > 0:
            return [math.ceil(num_rows * (1 + slack) / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]

    def settle(
        self, arc_counts: Mapping[int, int], slack: float
    ) -> list[tuple[int, int, int]]:
        """Assign rows to shards and return runs of ``(row count, shard, first slot)`` in ring order.

        ``arc_counts`` holds the row count of the arc before each node. Each step advances all pending
        keys by one node. A shard processes its nodes in a fixed order, so mostly the same arcs overflow
        when the rows or the number of shards change.
        """
        num_nodes = len(self.points)
        owners = self.owners.tolist()
        capacities = self.capacities(sum(arc_counts.values()), slack)
        loads = [0] * self.shards
        pending = dict(
            sorted(
                arc_counts.items(),
                key=lambda entry: (self._ranks[entry[0] % num_nodes], entry),
            )
        )
        runs, step = [], 0
        while pending:
            for arc, num_rows in pending.items():
                shard = owners[(arc + step) % num_nodes]
                if num_assigned := min(num_rows, capacities[shard] - loads[shard]):
                    runs.append((arc, step, num_assigned, shard, loads[shard]))
                    loads[shard] += num_assigned
                    pending[arc] -= num_assigned
            pending = {arc: num_rows for arc, num_rows in pending.items() if num_rows}
            step += 1
        return [run[2:] for run in sorted(runs)]


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "doc_id", *, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows move when the ring changes. Null keys are treated like any other key.
    Rows with the same key are ordered by a content hash and overflow normally, so duplicate keys cannot
    cause skew. Existing ``shard`` and ``slot`` columns are overwritten; all others are preserved.
    """
    spark = df.sparkSession
    shared_points = share(spark, ring.points)

    @arrow_udf("long")
    def lookup_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared_points.value, hashes.to_numpy()))

    hashed = df.select(xxhash64(key).alias("point"), struct("*").alias("row"))
    hashed = hashed.withColumn("content", xxhash64(col("row").cast("string")))
    numbered = with_position(hashed, ["point", "content"], "position")
    arc_counts = dict(numbered.groupBy(lookup_arc("point")).count().collect())
    assignment = locate_in_runs(
        spark, ring.settle(arc_counts, slack), col("position") - 1
    )
    assigned = numbered.withColumn("place", assignment)
    return unpack_row_struct(
        assigned, shard=col("place.label").cast("int"), slot=col("place.number")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields rows in slot order.

    A large shard is written by multiple tasks. ``path`` must not already exist.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
