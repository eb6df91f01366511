"""Duplicate detection that avoids buffering or shuffling the many rows that are unique."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import AtomicType, DataType, StringType

from orderloom.scaling.joins import lookup_join
from orderloom.scaling.limits import (
    estimate_task_count,
    exceeds_task_capacity,
    task_rows,
    max_unbuffered_partitions,
)
from orderloom.scaling.sieve import with_bloom_filter_flag
from orderloom.scaling.staging import SizedTable, checkpoint
from orderloom.schema import all_columns

# A hash is a bucket ID followed by 32 bits. A bucket gets about an eighth as many hashes as one task reads.
_BUCKETS_PER_TASK = 8
# Spark assumes a source of unknown size is huge, which would put every row in its own bucket.
_MAX_BUCKETS = 2**16
# The size that ``checkpoint`` reports for a row containing only a hash.
_HASH_ROW_BYTES = 16
# Rows with more duplicates than this are pre-aggregated before the shuffle. Few rows can have that many.
_MAX_SHUFFLED_DUPLICATES = 1000
# The Bloom filter passes some unique rows. One task can group the false positives from this many scan tasks.
_SCANS_PER_TASK = 8
# A task may buffer this multiple of ``task_rows`` for a shuffle. A lower value would need more table scans.
_BUFFERED_LOADS = 2


def count_equal_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``. Nulls compare equal.

    Grouping keeps a task's entire partition in memory, so a large table is first scanned for duplicate
    hashes, and only the candidate rows are grouped by value. If the candidates do not fit in one task, they
    are first repartitioned to about ``task_rows`` per task. The input must be deterministic: it is read
    three or four times, or more if repartitioning needs hundreds of tasks. Heavily duplicated rows are
    aggregated map-side to avoid skew.
    """
    columns = all_columns(df)

    def group_and_count(rows: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            rows.groupBy(*partition_cols, *columns)
            .agg(count("*").alias(count_col))
            .drop(*partition_cols)
        )

    if not exceeds_task_capacity(df):
        return group_and_count(df)
    hash_cols = [
        column
        for column, field in zip(columns, df.schema)
        if _has_consistent_hash(field.dataType)
    ]
    num_buckets = min(_BUCKETS_PER_TASK * estimate_task_count(df), _MAX_BUCKETS)
    hashed = df.withColumn(
        "_row_hash", pmod(xxhash64(lit(0), *hash_cols), lit(num_buckets << 32))
    )
    num_scan_tasks = num_buckets // _BUCKETS_PER_TASK
    duplicates = checkpoint(
        _find_duplicate_hashes(hashed.select("_row_hash"), num_scan_tasks),
        copies=F.sum("count"),
    )
    candidates, unique_rows = _split_by_candidate_hashes(hashed, duplicates)
    # Add 0 to normalize -0.0 to 0.0, as grouping does.
    normalized_cols = [
        (
            (column + lit(0).cast(dtype)).alias(name)
            if dtype in ("float", "double")
            else column
        )
        for column, (name, dtype) in zip(columns, df.dtypes)
    ]
    unique_counts = unique_rows.select(
        *normalized_cols, lit(1).cast("long").alias(count_col)
    )
    spark = df.sparkSession
    if duplicates.rows <= task_rows(spark):
        return unique_counts.union(group_and_count(candidates))

    result = unique_counts
    hot_hashes = checkpoint(
        duplicates.frame.where(
            col("count") > min(_MAX_SHUFFLED_DUPLICATES, task_rows(spark))
        )
    )
    if hot_hashes.rows:
        hot_rows, candidates = _split_by_candidate_hashes(candidates, hot_hashes)
        result = result.union(group_and_count(hot_rows))
    num_tasks = (
        1
        + duplicates.measures["copies"] // task_rows(spark)
        + num_scan_tasks // _SCANS_PER_TASK
    )
    for partitioned in _partition_by_hash(candidates, num_tasks):
        result = result.union(group_and_count(partitioned, "_row_hash"))
    return result


def distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows like ``DataFrame.distinct``, using ``count_equal_rows``."""
    return count_equal_rows(df, "_copies").drop("_copies")


def _split_by_candidate_hashes(
    hashed: DataFrame, target_hashes: SizedTable
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``target_hashes`` and the rest. Rows with the same hash stay together."""
    hashes = SizedTable(
        target_hashes.frame.select("_row_hash"),
        target_hashes.rows,
        target_hashes.rows * _HASH_ROW_BYTES,
    )
    if hashes.broadcastable:
        return lookup_join(hashed, hashes, ["_row_hash"], "semi"), lookup_join(
            hashed, hashes, ["_row_hash"], "anti"
        )
    flagged = with_bloom_filter_flag(hashed, hashes, ["_row_hash"])
    return flagged.where("_suspect").drop("_suspect"), flagged.where(
        "NOT _suspect"
    ).drop("_suspect")


def _partition_by_hash(hashed: DataFrame, num_tasks: int) -> list[DataFrame]:
    """Hash-partition the rows across ``num_tasks`` tasks in total, returning DataFrames with disjoint hashes.

    A task that writes to many shuffle partitions buffers all its rows first. If they do not fit, the input is
    split into parts, each read in a separate pass. Uses the fewest parts for which each one either has few
    enough partitions or fits in the buffer.
    """
    num_passes = math.ceil(num_tasks / max_unbuffered_partitions(hashed.sparkSession))
    if num_passes > 1:
        max_rows = (
            hashed.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            or 0
        )
        num_passes = min(
            num_passes,
            math.ceil(max_rows / (_BUFFERED_LOADS * task_rows(hashed.sparkSession))),
        )
    if num_passes <= 1:
        return [hashed.repartition(num_tasks, "_row_hash")]
    parts = (
        hashed.where(col("_row_hash") % num_passes == index)
        for index in range(num_passes)
    )
    return [
        part.repartition(math.ceil(num_tasks / num_passes), "_row_hash")
        for part in parts
    ]


def _find_duplicate_hashes(hashes: DataFrame, num_tasks: int) -> DataFrame:
    """Return each ``_row_hash`` that occurs more than once with its ``count``, using ``num_tasks`` tasks.

    A hash aggregate would hold an entry for every row in a task. Instead, each task sorts about
    ``task_rows`` hashes at a time and shuffles each to its bucket as four bytes, plus eight if it has
    duplicates in that run. Buckets are then searched one at a time. The helpers are nested so that
    executors do not need to import this package.
    """
    rows_per_run = task_rows(hashes.sparkSession)

    def encode_chunks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [chunk.tobytes() for chunk in np.split(values.astype("<u4"), offsets[1:])],
            pa.binary(),
        )

    def decode_chunks(chunks: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(chunks.to_pylist()), "<u4")

    def pack_run(run: list[np.ndarray]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(run), return_counts=True)
        buckets, offsets = np.unique(distinct >> 32, return_index=True)
        dup_indices = np.flatnonzero(counts > 1)
        pairs = np.column_stack([distinct[dup_indices], counts[dup_indices] - 1])
        low_bits = encode_chunks(distinct, offsets)
        dups = encode_chunks(pairs, np.searchsorted(dup_indices, offsets))
        return pa.record_batch(
            {"bucket": buckets, "low_bits": low_bits, "further": dups}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, buffered_rows = [], 0
        for batch in batches:
            run.append(batch.column(0).to_numpy())
            buffered_rows += batch.num_rows
            if buffered_rows >= rows_per_run:
                yield pack_run(run)
                run, buffered_rows = [], 0
        if buffered_rows:
            yield pack_run(run)

    def find_bucket_duplicates(chunks: pa.Table) -> pa.Table:
        distinct, counts = np.unique(
            decode_chunks(chunks["low_bits"]), return_counts=True
        )
        dup_low_bits, extra_counts = decode_chunks(chunks["further"]).reshape(-1, 2).T
        np.add.at(counts, np.searchsorted(distinct, dup_low_bits), extra_counts)
        full_hashes = (
            distinct[counts > 1].astype(np.int64) | chunks["bucket"][0].as_py() << 32
        )
        return pa.table({"_row_hash": full_hashes, "count": counts[counts > 1]})

    runs = hashes.mapInArrow(
        pack_batches, "bucket long, low_bits binary, further binary"
    )
    partitioned = runs.repartition(num_tasks, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "_row_hash long, count long"
    )


def _has_consistent_hash(dtype: DataType) -> bool:
    """Return whether equal values always hash equally, which is not guaranteed for collated strings or maps."""
    return (
        dtype == StringType()
        if isinstance(dtype, StringType)
        else isinstance(dtype, AtomicType)
    )
