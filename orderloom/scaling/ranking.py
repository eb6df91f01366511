"""Global row numbers and running totals, without moving the table into a single partition.

The table is range-partitioned by the sort order, with the partition ID in ``_slice``. Each partition
is numbered or summed independently, then offset by the totals of the preceding partitions.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from orderloom.scaling.limits import estimate_task_count, task_rows
from orderloom.scaling.staging import stage

# ``monotonically_increasing_id`` holds a row's number within its partition in the low 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def with_position(
    frame: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a bigint column with the 1-based row number in the given order."""
    sorted_df = _range_partition(frame, order_by).sortWithinPartitions(*order_by)
    partitioned = stage(sorted_df.withColumn(name, _row_in_partition()), "sorted")
    return _add_partition_offsets(partitioned, partitioned, {name: lit(1)})


def with_running_totals(
    frame: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named amount. Amounts must be non-null."""
    partitioned = stage(_range_partition(frame, order_by), "sliced")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(col).over(running_window) for name, col in amounts.items()}
    )
    return _add_partition_offsets(local_totals, partitioned, amounts)


def _row_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) + 1


def _range_partition(frame: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows, breaking ties by input partition so that skewed sort keys can be split."""
    partitioned = frame.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order_by, "_source"
    )
    return partitioned.drop("_source").withColumn("_slice", spark_partition_id())


def _add_partition_offsets(
    within: DataFrame, partitioned: DataFrame, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the totals of preceding partitions. Collects and broadcasts one row per shuffle partition."""
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = partitioned.groupBy("_slice").agg(*sums).toArrow().sort_by("_slice")
    prefix_sums = {
        f"_earlier_{name}": pc.subtract(pc.cumulative_sum(totals[name]), totals[name])
        for name in amounts
    }
    offsets = partitioned.sparkSession.createDataFrame(
        pa.table({"_slice": totals["_slice"], **prefix_sums})
    )
    global_totals = {name: F.col(name) + F.col(f"_earlier_{name}") for name in amounts}
    return (
        within.join(broadcast(offsets), "_slice")
        .withColumns(global_totals)
        .drop("_slice", *prefix_sums)
    )


def top_k_rows(
    frame: DataFrame, order_by: Sequence[Column | str], k: int, name: str
) -> DataFrame:
    """Return the top ``k`` rows in the given order, with a bigint row number.

    Each task selects its local top ``k``, and these candidates are tree-reduced through buckets of tasks
    until they fit in one task. Falls back to numbering all rows only if ``k`` itself exceeds the
    per-task row limit.
    """
    if k > task_rows(frame.sparkSession):
        return with_position(frame, order_by, name).where(F.col(name) <= k)
    candidates = frame
    for num_buckets in _bucket_counts(frame, k):
        locally_ranked = candidates.sortWithinPartitions(*order_by).withColumn(
            name, _row_in_partition()
        )
        bucketed = locally_ranked.where(F.col(name) <= k).withColumn(
            name, spark_partition_id() % num_buckets
        )
        candidates = bucketed.repartitionById(num_buckets, name).drop(name)
    position = row_number().over(Window.orderBy(*order_by)).cast("long")
    return candidates.orderBy(*order_by).limit(k).withColumn(name, position)


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``rank``, without shuffling whole groups to one task.

    Groups are limited to ``k`` rows per task, then per bucket of tasks, then globally. For a small ``k``,
    Spark applies the first limit automatically, before the shuffle.
    """

    def keep_top_k(rows: DataFrame, *within: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys, *within).orderBy(*order_by))
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    candidates = frame.withColumn("_task", spark_partition_id())
    bucket_id = F.col("_task")
    if k > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates = keep_top_k(candidates, bucket_id)
    for num_buckets in _bucket_counts(frame, k):
        bucket_id %= num_buckets
        candidates = keep_top_k(candidates, bucket_id)
    return keep_top_k(candidates).drop("_task")


def _bucket_counts(frame: DataFrame, k: int) -> Iterator[int]:
    """Yield the number of buckets at each intermediate level of the tree reduction."""
    fan_in = max(2, task_rows(frame.sparkSession) // max(1, k))
    num_buckets = estimate_task_count(frame)
    while (num_buckets := math.ceil(num_buckets / fan_in)) > 1:
        yield num_buckets
