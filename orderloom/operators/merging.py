"""Deduplication and upserts of incoming feed messages into a stored order table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.sieve import split_by_keys, with_bloom_filter_flag
from orderloom.scaling.staging import checkpoint
from orderloom.schema import ORDER_COLUMNS, RAW_ORDER_SCHEMA

VERSION_SCHEMA = f"{RAW_ORDER_SCHEMA}, origin string, received_at timestamp_ntz, feed_id bigint, pending boolean"
_ARRIVAL_COLUMNS = ("received_at", "feed_id")
_ORDER_DETAIL_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_id")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on the order columns, keeping the ``feed_id`` of the earliest message."""
    earliest_feed_id = F.min(struct(*_ARRIVAL_COLUMNS))["feed_id"].alias("feed_id")
    return (
        feed.groupBy(*ORDER_COLUMNS)
        .agg(earliest_feed_id)
        .select("feed_id", *ORDER_COLUMNS)
    )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return the ``incoming`` rows with no null-safe match in ``stored`` on ``columns``.

    Expects ``incoming`` to be deduplicated. A Bloom filter prefilters the stored table, so only
    candidate matches are shuffled for the exact anti join.
    """
    batch = checkpoint(incoming)
    candidates = with_bloom_filter_flag(stored, batch, columns).where("_suspect")
    stored_keys = candidates.select(struct(*columns).alias("_stored"))
    return batch.frame.join(stored_keys, struct(*columns) == col("_stored"), "anti")


def get_latest_messages(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the full latest message per order id, plus any ``aggregates`` over that order's messages."""
    latest = F.max(struct(*_ARRIVAL_COLUMNS, *_ORDER_DETAIL_COLUMNS)).alias("_latest")
    orders = (
        drop_null_keys(messages, "order_id")
        .groupBy("order_id")
        .agg(latest, *aggregates)
    )
    return orders.select("*", "_latest.*").drop("_latest")


def to_stored_versions(stored: DataFrame) -> DataFrame:
    """Convert stored orders to ``VERSION_SCHEMA``. They are treated as older than any message."""
    return stored.select(
        *ORDER_COLUMNS,
        lit("kept").alias("origin"),
        lit(None).cast("timestamp_ntz").alias("received_at"),
        lit(None).cast("long").alias("feed_id"),
        lit(False).alias("pending"),
    )


def get_pending_versions(feed: DataFrame) -> DataFrame:
    """Return the latest message per order id as a pending version in ``VERSION_SCHEMA``."""
    return _as_pending(get_latest_messages(feed))


def _as_pending(messages: DataFrame) -> DataFrame:
    return messages.select(
        *ORDER_COLUMNS,
        lit("inserted").alias("origin"),
        *_ARRIVAL_COLUMNS,
        lit(True).alias("pending"),
    )


def resolve_versions(versions: DataFrame) -> DataFrame:
    """Keep only the latest version of each order id with a pending version; leave other rows unchanged.

    An order stored before its first message gets the ``origin`` "updated". The result can be resolved
    again with more messages, in any order. Nearly all unaffected rows avoid the shuffle.
    """
    pending = versions.where("pending")
    resolved = versions.where("NOT pending")
    matched, unmatched = split_by_keys(
        resolved, checkpoint(pending.select("order_id").distinct())
    )
    candidates = pending.unionByName(matched)
    origin = when(bool_and(col("origin") == "inserted"), "inserted").otherwise(
        "updated"
    )
    latest_versions = get_latest_messages(
        candidates, origin.alias("origin")
    ).withColumn("pending", lit(False))
    return unmatched.unionByName(latest_versions)


def upsert(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored orders with the feed's updates and inserts applied."""
    # resolve_versions already selects the latest message, so deduplicating here would shuffle the feed twice.
    versions = to_stored_versions(stored).union(
        _as_pending(drop_null_keys(feed, "order_id"))
    )
    return resolve_versions(versions).select(*ORDER_COLUMNS)
