"""Skew-resistant joins between order rows and lookup tables."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from orderloom.scaling.limits import (
    broadcast_threshold_bytes,
    shuffle_partitions,
    task_rows,
)
from orderloom.scaling.staging import (
    SizedTable,
    checkpoint,
    prevent_filter_pushdown,
    stage,
)
from orderloom.schema import all_columns

_HOT_KEYS_PER_TASK = 8
_SALTS_PER_HOT_THRESHOLD = 4
_SAMPLES_PER_HOT_KEY = 32
_HASH_TABLE_BYTES = 32 * 2**20
# The broadcast subset is sized from the mean row size, so leave headroom for estimation error.
_BROADCAST_FILL_RATIO = 0.8


def lookup_join(
    df: DataFrame,
    lookup: SizedTable,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table; ``how`` is "left", "inner", "semi" or "anti".

    The lookup table is broadcast if its measured size allows. Otherwise a shuffle join is used, with
    hot keys salted across several tasks. Hot keys are detected by sampling ``df``, unless ``sizes``
    provides the candidate keys and their approximate ``count``.
    """
    if lookup.broadcastable:
        return df.join(broadcast(lookup.frame), list(keys), how)
    # A shuffle hash join avoids sorting the rows, but only a sort-merge join can spill to disk.
    fits_in_memory = lookup.size <= _HASH_TABLE_BYTES * shuffle_partitions(
        df.sparkSession
    )
    join_hint = "shuffle_hash" if fits_in_memory else "merge"
    return _salted_join(
        df, lookup.frame, keys, how, join_hint, _find_hot_keys(df, keys, sizes)
    )


def partial_broadcast_join(
    df: DataFrame, lookup: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` against a table that includes each key's approximate ``count``.

    If ``lookup`` is too large to broadcast, the most frequent keys that fit are broadcast. Only rows with
    other keys are shuffled, and they are staged so the shuffle runs once. ``df`` should be cheap to rescan.
    """
    entries = lookup.select(*all_columns(lookup.frame.drop("count")))
    if lookup.broadcastable:
        return lookup_join(df, entries, keys)
    fraction = (
        _BROADCAST_FILL_RATIO
        * max(0, broadcast_threshold_bytes(df.sparkSession))
        / max(1, lookup.size)
    )
    count_threshold = lookup.frame.agg(
        approx_percentile("count", 1.0 - fraction)
    ).first()[0]
    is_frequent = coalesce(col("count") > lit(count_threshold), lit(False))
    frequent = checkpoint(lookup.frame.where(is_frequent).drop("count"))
    if not frequent.broadcastable:
        return stage(lookup_join(df, entries, keys), "looked-up")
    rare = lookup.where(~is_frequent).select(*all_columns(entries.frame))
    unmatched_df = prevent_filter_pushdown(lookup_join(df, frequent, keys, "anti"))
    return lookup_join(df, frequent, keys, "inner").unionByName(
        stage(lookup_join(unmatched_df, rare, keys), "looked-up")
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    join_hint: str,
    hot_keys: pa.Table,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows once per salt.

    The salt is a hash of the row's values and input partition id. This spreads duplicate rows too,
    and a retried task assigns every row the same salt regardless of read order.
    """
    if not hot_keys.num_rows:
        return df.join(lookup_df.hint(join_hint), list(keys), how)
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    num_salts = coalesce("_salts", lit(1))

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(hot_keys_df, xxhash64(*keys) == col("_key_hash"), "left")

    atomic_columns = [
        column
        for column, field in zip(all_columns(df), df.schema)
        if isinstance(field.dataType, AtomicType)
    ]
    key_casts = {key: col(key).cast(dict(df.dtypes)[key]) for key in keys}
    row_hash = xxhash64(spark_partition_id(), *atomic_columns)
    salted_df = with_salt_count(df).withColumn("_salt", pmod(row_hash, num_salts))
    replicated_df = with_salt_count(lookup_df.withColumns(key_casts)).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df, replicated_df = (
        side.drop("_key_hash", "_salts") for side in (salted_df, replicated_df)
    )
    return salted_df.join(replicated_df.hint(join_hint), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> pa.Table:
    """Return each hot key's hash and a salt count proportional to its row count.

    A key is hot if its row count exceeds an eighth of both the mean partition size and ``task_rows``,
    so there are fewer than eight hot keys per partition. Unless ``sizes`` is given, counts come from a
    small sample; estimation errors can unbalance tasks but never affect correctness.
    """
    spark = df.sparkSession
    min_hot_rows = math.ceil(task_rows(spark) / _HOT_KEYS_PER_TASK)
    key_hash = xxhash64(*keys).alias("_key_hash")
    row_count = col("count")
    sample_fraction = 1.0
    if sizes is None:
        sample_fraction = min(sample_fraction, _SAMPLES_PER_HOT_KEY / min_hot_rows)
        counts = (
            df.select(key_hash)
            .sample(sample_fraction, seed=0)
            .groupBy("_key_hash")
            .count()
        )
    else:
        counts = sizes.select(key_hash, row_count)
    mean_partition_rows = counts.agg(F.sum(row_count)).scalar() / shuffle_partitions(
        spark
    )
    threshold = greatest(
        mean_partition_rows / _HOT_KEYS_PER_TASK, lit(min_hot_rows * sample_fraction)
    )
    salt_counts = counts.select(
        "_key_hash",
        ceil(_SALTS_PER_HOT_THRESHOLD * row_count / threshold).alias("_salts"),
    )
    return salt_counts.where(col("_salts") > _SALTS_PER_HOT_THRESHOLD).toArrow()


def join_group_statistics(
    df: DataFrame, statistics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics, evaluating the statistics only once.

    If ``keys`` is empty, the single row of global statistics is added as literal columns.
    """
    if keys:
        return lookup_join(df, checkpoint(statistics), keys)
    values = next(iter(statistics.collect()), [None] * len(statistics.columns))
    return df.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(statistics.schema, values)
        }
    )
