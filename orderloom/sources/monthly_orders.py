"""Cleaned orders partitioned by calendar month, so each month can be read or overwritten independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from orderloom.functions.dates import month_text
from orderloom.sources import files

UNDATED = "undated"


def with_period(orders: DataFrame) -> DataFrame:
    """Add ``period``: the month of the order, like "2024-03", or "undated"."""
    return orders.withColumn(
        "period", coalesce(month_text(col("order_date")), lit(UNDATED))
    )


class MonthlyOrders:
    """A Parquet table under ``output``, partitioned by period."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.path = f"{output}/orders_by_month"

    def write(self, orders: DataFrame) -> None:
        """Overwrite the entire table."""
        self._overwrite(with_period(orders), "static")
        if not self.periods():
            self._blank(orders, UNDATED)

    def rewrite(self, orders: DataFrame, period: str) -> None:
        """Overwrite only the ``period`` partition with the matching rows from ``orders``."""
        period_orders = with_period(orders).where(col("period") == period)
        if not period_orders.isEmpty():
            self._overwrite(period_orders, "dynamic")
        elif period in self.periods():
            self._blank(orders, period)

    def periods(self) -> list[str]:
        """List the stored periods in chronological order, with "undated" last."""
        names = files.list_names(self._spark, self.path)
        return [
            name.removeprefix("period=") for name in names if name.startswith("period=")
        ]

    def read(self) -> DataFrame:
        """Read all orders with their ``period``. Filtering on it enables partition pruning."""
        return self._spark.read.parquet(self.path)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing produces few files per month and, unlike repartitioning, splits skewed partitions.
        writer = df.hint("rebalance", "period").write.partitionBy("period")
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)

    def _blank(self, orders: DataFrame, period: str) -> None:
        orders.limit(0).write.mode("overwrite").parquet(f"{self.path}/period={period}")
