"""Net sales per product, where a correction or cancellation reverses the order's earlier amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from orderloom.functions.numbers import (
    to_cents,
    stable_sum,
    sum_money,
    sum_money_or_zero,
)
from orderloom.operators.merging import get_latest_messages
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.sieve import with_bloom_filter_flag
from orderloom.scaling.staging import checkpoint
from orderloom.sources.commits import BatchTable
from orderloom.streaming.orders import HISTORY_BATCH, CleaningJob

_AMOUNTS_SCHEMA = "order_rows bigint, total_qty double, total_revenue double"
_LEDGER_SCHEMA = f"order_id string, received_at timestamp_ntz, feed_id bigint, product string, {_AMOUNTS_SCHEMA}"
_ARRIVAL_COLUMNS = ("received_at", "feed_id")


class NetSalesStream(CleaningJob):
    """Maintains a ledger of entries and reversals for each order, along with per-product totals.

    A message newer than all of its order's entries reverses them and records the new version. Stale
    messages are ignored, so the result does not depend on arrival order.
    """

    identity = ("feed_id",)

    def _set_up(self) -> None:
        self.ledger = self._table("ledger", _LEDGER_SCHEMA)
        self.totals = self._table(
            "product_totals",
            f"product string, {_AMOUNTS_SCHEMA}, at_start double",
            _add_up,
        )
        if not self.ledger.log.has(HISTORY_BATCH):
            self.ledger.add(HISTORY_BATCH, _to_ledger_entries(self._history.priced))
        if not self.totals.log.has(HISTORY_BATCH):
            opening_entries = self.ledger.read().withColumn(
                "at_start", col("total_revenue")
            )
            self.totals.add(HISTORY_BATCH, _add_up(opening_entries))

    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        latest = checkpoint(get_latest_messages(messages))
        candidates = with_bloom_filter_flag(
            self.ledger.read(), latest, ["order_id"]
        ).where("_suspect")
        max_version = F.max(struct(*_ARRIVAL_COLUMNS)).alias("_newest")
        balances = checkpoint(
            candidates.groupBy("order_id", "product").agg(
                *_amount_aggregates(), max_version
            )
        ).frame

        ledger_versions = balances.groupBy("order_id").agg(
            F.max("_newest").alias("_newest")
        )
        joined = latest.frame.join(ledger_versions, "order_id", "left")
        updates = checkpoint(
            joined.where(
                isnull("_newest") | (struct(*_ARRIVAL_COLUMNS) > col("_newest"))
            )
        )
        superseded = lookup_join(
            balances.where("order_rows > 0"),
            updates.select("order_id"),
            ["order_id"],
            "semi",
        )
        negated_amounts = {
            name: -col(name) for name in ("order_rows", "total_qty", "total_revenue")
        }
        reversals = superseded.withColumns(negated_amounts).drop("_newest")
        changes = checkpoint(
            reversals.unionByName(_to_ledger_entries(self.clean(updates.frame)))
        ).frame
        version_markers = updates.frame.select("order_id", *_ARRIVAL_COLUMNS)
        # Write the totals first: a replay computes the same changes only until the ledger commits the batch.
        return {
            self.totals: _add_up(
                changes.withColumn("at_start", lit(None).cast("double"))
            ),
            self.ledger: changes.unionByName(version_markers, allowMissingColumns=True),
        }

    def result(self) -> DataFrame:
        revenue_change = (to_cents("total_revenue") - to_cents("at_start")) / 100.0
        # Exclude products that appear only in superseded feed messages, since they were never sold.
        sold_products = self.totals.read().where(
            "order_rows > 0 OR at_start IS NOT NULL"
        )
        return (
            sold_products.fillna({"at_start": 0.0})
            .withColumn("revenue_change", revenue_change)
            .drop("at_start")
        )


def _to_ledger_entries(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id",
        "product",
        "1L AS order_rows",
        "qty AS total_qty",
        "zeroifnull(revenue) AS total_revenue",
    )


def _amount_aggregates() -> list[Column]:
    return [
        F.sum("order_rows").alias("order_rows"),
        stable_sum("total_qty").alias("total_qty"),
        sum_money_or_zero("total_revenue").alias("total_revenue"),
    ]


def _add_up(entries: DataFrame) -> DataFrame:
    by_product = entries.where("product IS NOT NULL").groupBy("product")
    return by_product.agg(
        *_amount_aggregates(), sum_money("at_start").alias("at_start")
    )
