"""Streaming jobs that clean incoming orders using statistics from historical orders.

Missing values are imputed with historical medians, and fraud is flagged using the historical threshold.
Both stay fixed, so results do not depend on arrival order or micro-batch boundaries.
Messages are deduplicated on the eight order columns.
"""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.dates import hour_start
from orderloom.functions.numbers import sum_money_or_zero
from orderloom.operators import inventory, rows
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.fills import fill_batch
from orderloom.operators.outliers import exceeds_threshold
from orderloom.operators.summaries import drop_null_keys
from orderloom.plans.fill_values import (
    has_fill_values,
    load_fill_values,
    save_fill_values,
)
from orderloom.schema import ORDER_COLUMNS, RAW_ORDER_SCHEMA, TYPED_ORDER_SCHEMA
from orderloom.sources.commits import BatchTable
from orderloom.streaming.feed import FeedJob

HISTORY_BATCH = "history"


class CleaningJob(FeedJob):
    """A feed job that processes cleaned orders.

    Statistics computed from the raw ``history`` are saved with the output on first initialization.
    Restarts reuse them, so the history is not reread and later additions to it have no effect.
    """

    identity = ORDER_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self._raw_history = history
        self._rules = rules
        fills_path = f"{output}/fill_values"
        if has_fill_values(spark, fills_path):
            self._fills = load_fill_values(spark, fills_path)
        else:
            self._fills = self._history.fills
            save_fill_values(self._fills, fills_path, rules.fallback_discount)
        self._set_up()

    @abstractmethod
    def _set_up(self) -> None:
        """Initialize the job's tables and any other state derived from the history."""

    @cached_property
    def _history(self) -> Cleaning:
        return Cleaning(self._raw_history, rules=self._rules)

    def _saved_threshold(self) -> Column:
        threshold_table = self._table("threshold", "threshold double")
        if not threshold_table.log.has(HISTORY_BATCH):
            threshold_table.add(HISTORY_BATCH, self._history.thresholds)
        return lit(threshold_table.read().first().threshold).cast("double")

    def clean(self, messages: DataFrame) -> DataFrame:
        """Keep messages with a positive quantity, standardize them, impute missing values and add revenue."""
        valid_orders = rows.standardize_valid(messages, self._rules)
        imputed_orders = fill_batch(
            valid_orders, self._fills, self._rules.fallback_discount
        )
        return rows.with_revenue(imputed_orders).select(*ORDER_COLUMNS, "revenue")


class CleanOrderStream(CleaningJob):
    """Appends cleaned orders to a table, and messages with an invalid quantity to ``quarantine``."""

    def _set_up(self) -> None:
        self.orders = self._table("orders", f"{TYPED_ORDER_SCHEMA}, revenue double")
        self.quarantine = self._table("quarantine", RAW_ORDER_SCHEMA)

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        rejected = messages.where(~rows.has_positive_qty(messages))
        return {self.orders: self.clean(messages), self.quarantine: rejected}

    def result(self) -> DataFrame:
        return self.orders.read()


class FraudAlertStream(CleaningJob):
    """Appends an alert for each order whose revenue exceeds the historical threshold."""

    def _set_up(self) -> None:
        self._threshold = self._saved_threshold()
        self.alerts = self._table(
            "alerts",
            "order_id string, product string, region string, revenue double, "
            "order_date timestamp_ntz, threshold double",
        )

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        alerts = self.clean(messages).where(exceeds_threshold(self._threshold))
        return {self.alerts: alerts.withColumn("threshold", self._threshold)}

    def result(self) -> DataFrame:
        return self.alerts.read()


class HourlyRevenueStream(CleaningJob):
    """Maintains totals per region and order hour. Late orders update their hour, with no lateness cutoff."""

    def _set_up(self) -> None:
        self._threshold = self._saved_threshold()
        self.totals = self._table(
            "hourly_totals",
            "region string, hour_start timestamp_ntz, order_count bigint, revenue double, "
            "fraud_count bigint",
            self._add_up,
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("region", "hour_start").agg(
            F.sum("order_count").alias("order_count"),
            sum_money_or_zero("revenue").alias("revenue"),
            F.sum("fraud_count").alias("fraud_count"),
        )

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        increments = drop_null_keys(
            self.clean(messages), "region", "order_date"
        ).select(
            "region",
            hour_start(col("order_date")).alias("hour_start"),
            isnotnull("order_id").cast("long").alias("order_count"),
            "revenue",
            exceeds_threshold(self._threshold).cast("long").alias("fraud_count"),
        )
        return {self.totals: self._add_up(increments)}

    def result(self) -> DataFrame:
        return self.totals.read()


class RestockStream(CleaningJob):
    """Maintains per-product totals for the restock ranking, seeded from historical orders."""

    def _set_up(self) -> None:
        self.totals = self._table(
            "product_totals",
            "product string, order_rows bigint, priced_rows bigint, total_qty double, total_price double",
            inventory.merge_stock_totals,
        )
        if not self.totals.log.has(HISTORY_BATCH):
            self.totals.add(HISTORY_BATCH, inventory.stock_totals(self._history.priced))

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        return {self.totals: inventory.stock_totals(self.clean(messages))}

    def result(self) -> DataFrame:
        ranked = inventory.rank_scores(inventory.with_restock_score(self.totals.read()))
        return ranked.select(
            "rank", "product", "restock_score", "order_rows", "total_qty"
        )
