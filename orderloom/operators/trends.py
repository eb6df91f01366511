"""Period-over-period trends and comparisons between runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    month,
    when,
    year,
)

from orderloom.functions.dates import month_start
from orderloom.functions.numbers import ratio_if_positive, sum_money_or_zero
from orderloom.operators.inventory import inventory_priority
from orderloom.operators.summaries import revenue_by, drop_null_keys


def calendar_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compare each product's monthly revenue with its revenue one and twelve months earlier."""
    orders_with_month = orders.withColumn("month_start", month_start(col("order_date")))
    month_number = year("month_start") * 12 + month("month_start")
    product_window = Window.partitionBy("product").orderBy("_month_number")

    def lag_revenue(months: int) -> Column:
        return coalesce(
            F.max("revenue").over(product_window.rangeBetween(-months, -months)),
            lit(0.0),
        )

    change = 100 * (col("revenue") - col("previous_month"))
    return (
        revenue_by(orders_with_month, "product", "month_start")
        .withColumn("_month_number", month_number)
        .withColumns(
            {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
        )
        .withColumn("change_pct", ratio_if_positive(change, "previous_month"))
        .drop("_month_number")
    )


def rank_products(orders: DataFrame) -> DataFrame:
    """Compute each product's ``revenue``, ``fraud`` count and restock ``rank`` for ``compare_rankings``."""
    totals = (
        drop_null_keys(orders, "product")
        .groupBy("product")
        .agg(
            sum_money_or_zero("revenue").alias("revenue"),
            count_if("is_fraud").alias("fraud"),
        )
    )
    return totals.join(
        inventory_priority(orders).select("product", "rank"), "product", "left"
    )


def compare_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two product rankings. If only its rank changed, a product's status is "same"."""
    measures = ("revenue", "fraud", "rank")
    before_renamed = before.withColumnsRenamed(
        {name: f"{name}_before" for name in measures}
    )
    after_renamed = after.withColumnsRenamed(
        {name: f"{name}_after" for name in measures}
    )

    def has_changed(name: str) -> Column:
        return col(f"{name}_before") != col(f"{name}_after")

    status = (
        when(isnull("fraud_before"), "new")
        .when(isnull("fraud_after"), "gone")
        .when(has_changed("revenue") | has_changed("fraud"), "changed")
        .otherwise("same")
    )
    return before_renamed.join(after_renamed, "product", "full").select(
        "product",
        status.alias("status"),
        *[f"{name}_{suffix}" for name in measures for suffix in ("before", "after")],
    )
