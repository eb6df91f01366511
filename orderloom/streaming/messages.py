"""Streaming jobs over raw feed messages. Redelivered messages are deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, zeroifnull

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.dates import hour_start
from orderloom.operators import rows
from orderloom.operators.merging import get_latest_messages
from orderloom.schema import RAW_ORDER_SCHEMA
from orderloom.sources.commits import BatchTable
from orderloom.streaming.feed import FeedJob


class LatestOrderStream(FeedJob):
    """Maintains the latest version of each order, even when corrections arrive out of order."""

    identity = ("feed_id",)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.orders = self._table(
            "current_orders",
            f"{RAW_ORDER_SCHEMA}, feed_id bigint, received_at timestamp_ntz, "
            "first_received_at timestamp_ntz, messages bigint",
            self._keep_latest,
        )

    @staticmethod
    def _keep_latest(versions: DataFrame) -> DataFrame:
        return get_latest_messages(
            versions,
            F.min("first_received_at").alias("first_received_at"),
            F.sum("messages").alias("messages"),
        )

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        audit_columns = {"first_received_at": col("received_at"), "messages": lit(1)}
        return {self.orders: self._keep_latest(messages.withColumns(audit_columns))}

    def result(self) -> DataFrame:
        """Return the current orders. ``active`` is false for orders cancelled with a quantity of 0."""
        current_orders = self.orders.read()
        return current_orders.withColumn(
            "active", rows.has_positive_qty(current_orders)
        )


class QualityMonitorStream(FeedJob):
    """Counts invalid and late messages per arrival hour."""

    identity = ("feed_id",)
    _COUNTS = (
        "messages",
        "bad_qty",
        "missing_prices",
        "bad_prices",
        "impossible_discounts",
        "unknown_regions",
        "late",
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        late_after: timedelta = timedelta(hours=24),
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self._late_after = late_after
        self._rules = rules
        schema = ", ".join(
            ["hour_start timestamp_ntz", *[f"{name} bigint" for name in self._COUNTS]]
        )
        self.counts = self._table("hourly_counts", schema, self._add_up)

    def _add_up(self, counts: DataFrame) -> DataFrame:
        sums = [zeroifnull(F.sum(name)).alias(name) for name in self._COUNTS]
        return counts.groupBy("hour_start").agg(*sums)

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        quality_checks = {
            "messages": lit(True),
            "bad_qty": isnull("qty") | (col("qty") <= 0),
            "missing_prices": isnull("unit_price"),
            "bad_prices": col("unit_price") <= 0,
            "impossible_discounts": col("discount") > self._rules.max_discount,
            "unknown_regions": col("region") == self._rules.unknown_region,
            "late": col("received_at") - col("order_date") > lit(self._late_after),
        }
        flags = rows.parse_numbers(messages, rules=self._rules).select(
            hour_start(col("received_at")).alias("hour_start"),
            *[
                condition.cast("long").alias(name)
                for name, condition in quality_checks.items()
            ],
        )
        return {self.counts: self._add_up(flags)}

    def result(self) -> DataFrame:
        return self.counts.read()
