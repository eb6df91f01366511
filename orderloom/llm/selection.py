"""Key-based filters, joins and deduplication that avoid shuffling text when the keys can be broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from orderloom.scaling.joins import lookup_join
from orderloom.scaling.limits import broadcast_threshold_bytes
from orderloom.scaling.staging import SizedTable, checkpoint

# Broadcasting keys avoids shuffling full texts, so it is worthwhile well above the usual threshold.
_KEY_BROADCAST_BYTES = 64 * 2**20


def filter_by_keys(df: DataFrame, keys: SizedTable, how: str = "semi") -> DataFrame:
    """Filter ``df`` with a "semi" or "anti" join on ``keys``, avoiding a shuffle if they can be broadcast."""
    return join_lookup(df, keys, keys.frame.columns, how)


def join_lookup(
    df: DataFrame, lookup: SizedTable, join_keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a narrow lookup table with one row per key, broadcasting the table when possible."""
    if (
        broadcast_threshold_bytes(df.sparkSession) >= 0
        and lookup.size <= _KEY_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup.frame), join_keys, how)
    return lookup_join(df, lookup, join_keys, how)


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row per key, given every row's key in ``keys``. Only rows with duplicate keys are grouped."""
    duplicate_keys = checkpoint(
        keys.groupBy(*keys.columns).count().where("count > 1").drop("count")
    )
    if not duplicate_keys.rows:
        return df
    unique_rows = filter_by_keys(df, duplicate_keys, "anti")
    return unique_rows.unionByName(
        filter_by_keys(df, duplicate_keys).dropDuplicates(keys.columns)
    )
