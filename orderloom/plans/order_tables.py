"""Persistent raw order tables, updated from the feed by append or upsert."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.types import StructType

from orderloom.functions.dates import month_text
from orderloom.operators import merging
from orderloom.scaling.repeats import distinct_rows
from orderloom.schema import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    ORDER_COLUMNS,
    RAW_ORDER_SCHEMA,
    require_columns,
)
from orderloom.sources.commits import BatchTable, CommitLog
from orderloom.sources.monthly_orders import UNDATED

_HISTORY_BATCH = "history"


def _distinct_orders(raw: DataFrame) -> DataFrame:
    return distinct_rows(require_columns(raw).select(*ORDER_COLUMNS))


def _order_month() -> Column:
    return coalesce(month_text(col("order_date")), lit(UNDATED))


class OrderArchive:
    """Append-only table of every distinct raw row received.

    Rows are partitioned by order month. Duplicates always fall in the same partition, so an incoming
    batch is deduplicated only against the months it contains.
    """

    _SCHEMA = f"feed_id bigint, {RAW_ORDER_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def initialize(self, raw: DataFrame) -> None:
        """Initialize the table with the distinct rows of ``raw``. No-op if it already has commits."""
        if not self._log.count():
            self._add(_HISTORY_BATCH, _distinct_orders(raw))

    def append(self, feed: DataFrame) -> None:
        """Deduplicate the feed and append the rows not already in the table."""
        incoming_df = merging.deduplicate_feed(require_columns(feed, FEED_COLUMNS))
        months = {row[0] for row in feed.select(_order_month()).distinct().collect()}
        existing_df = self._log.read_parts(lambda month: month in months, self._SCHEMA)
        self._add("append", merging.find_new_rows(incoming_df, existing_df))

    def read(self) -> DataFrame:
        """Return all rows. ``feed_id`` is the first message containing the row, or null for the initial load."""
        return self._log.read_parts(lambda month: True, self._SCHEMA)

    def _add(self, commit_name: str, df: DataFrame) -> None:
        draft = self._log.draft(commit_name)
        by_month = df.to(StructType.fromDDL(self._SCHEMA)).withColumn(
            "part", _order_month()
        )
        draft.write_split(by_month.hint("rebalance", "part"))
        self._log.publish(draft)


class CurrentOrders:
    """Merge-on-read table of current orders, where the latest message replaces all rows with its order ID.

    A merge writes only the changed orders, so its cost scales with the feed rather than the table.
    Reads apply these deltas to the stored rows, and the table is compacted every few merges.
    """

    def __init__(self, spark: SparkSession, path: str, max_batches: int = 8):
        self.table = BatchTable(
            spark,
            f"{path}/orders",
            merging.VERSION_SCHEMA,
            merging.resolve_versions,
            max_batches,
        )
        self._quarantine = BatchTable(
            spark, f"{path}/quarantine", FEED_SCHEMA, DataFrame.distinct
        )

    def initialize(self, raw: DataFrame) -> None:
        """Initialize the table with the distinct rows of ``raw``. No-op if already initialized."""
        if not self.table.log.has(_HISTORY_BATCH):
            self.table.add(
                _HISTORY_BATCH, merging.to_stored_versions(_distinct_orders(raw))
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert messages idempotently, in any arrival order. Quarantine those with a null order ID."""
        require_columns(feed, FEED_COLUMNS)
        self._quarantine.add("merge", feed.where(isnull("order_id")))
        self.table.add("merge", merging.get_pending_versions(feed))

    def read(self) -> DataFrame:
        """Return all rows with their ``origin`` and the ``feed_id`` of the latest message, if any."""
        return self.table.read().drop("received_at", "pending")

    def quarantine(self) -> DataFrame:
        """Return the messages with a null order ID."""
        return self._quarantine.read()
