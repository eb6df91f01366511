"""Size limits, read from the session configuration so they can be tuned per cluster."""

import re

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.orderloom.taskRows"
_DEFAULT_TASK_ROWS = 500_000
_STORED_BYTES_PER_ORDER = 32
_MAX_TASKS = 2**22


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def is_estimated_large(orders: DataFrame) -> bool:
    """Return whether Spark's size estimate implies more than ``task_rows`` orders. Triggers no job.

    This is a heuristic; use it only to choose between plans that are both safe at any size.
    """
    return _estimate_required_tasks(orders) > 1


def exceeds_task_capacity(orders: DataFrame) -> bool:
    """Apply the ``is_estimated_large`` heuristic to the number of orders per scan or shuffle task."""
    spark = orders.sparkSession
    return _estimate_required_tasks(orders) > min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )


def _estimate_required_tasks(orders: DataFrame) -> int:
    estimated_bytes = int(
        str(orders._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return -(
        -estimated_bytes // (task_rows(orders.sparkSession) * _STORED_BYTES_PER_ORDER)
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many scan or shuffle tasks produce ``df``, erring high. Triggers no job."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    split_bytes = _bytes_setting(spark, "spark.sql.files.maxPartitionBytes")
    # A checkpoint inherits its source plan's size estimate, which is far too high after a join.
    scan_tasks = sum(
        (
            leaf.rdd().getNumPartitions()
            if leaf.nodeName() == "LogicalRDD"
            else int(str(leaf.stats().sizeInBytes())) // split_bytes
        )
        for leaf in map(leaves.apply, range(leaves.size()))
    )
    return max(
        min(scan_tasks, _MAX_TASKS),
        shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasts are disabled."""
    return _bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def _bytes_setting(spark: SparkSession, config_key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(config_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    adaptive_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_unbuffered_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions a task can write without buffering rows in memory."""
    return max(1, int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")))
