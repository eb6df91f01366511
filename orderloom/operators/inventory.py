"""Product ranking by restock priority.

A product's restock score is its units sold divided by its mean unit price, and the lowest score ranks
first. A product whose mean price is not positive has no score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, unix_date

from orderloom.functions.numbers import ratio_if_positive, round_half_even, stable_sum
from orderloom.operators import rollup
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.ranking import top_k_rows, top_per_group, with_position

URGENCY_ORDER = ("restock_score", "product")


def stock_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the score inputs per product: row count, non-null price count, and quantity and price sums."""
    return (
        drop_null_keys(sales, *by, "product")
        .groupBy(*by, "product")
        .agg(
            rollup.row_count(sales).alias("order_rows"),
            F.sum(rollup.non_null_weight(sales, "unit_price")).alias("priced_rows"),
            stable_sum("qty").alias("total_qty"),
            stable_sum("unit_price").alias("total_price"),
        )
    )


def merge_stock_totals(totals: DataFrame) -> DataFrame:
    """Sum the ``stock_totals`` of multiple batches by product."""
    return totals.groupBy("product").agg(
        F.sum("order_rows").alias("order_rows"),
        F.sum("priced_rows").alias("priced_rows"),
        stable_sum("total_qty").alias("total_qty"),
        stable_sum("total_price").alias("total_price"),
    )


def with_restock_score(totals: DataFrame) -> DataFrame:
    """Add ``avg_unit_price`` and ``restock_score`` (six decimals); drop products without a score."""
    score = round_half_even(ratio_if_positive("total_qty", "avg_unit_price"), 6)
    return (
        totals.withColumn("avg_unit_price", try_divide("total_price", "priced_rows"))
        .where(col("avg_unit_price") > 0)
        .withColumn("restock_score", score)
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``rank`` by ascending score, breaking ties by ascending product name."""
    return with_position(scores, URGENCY_ORDER, "rank").withColumn(
        "rank", col("rank").cast("int")
    )


def restock_scores(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each product's units sold, mean price and restock score."""
    scores = with_restock_score(stock_totals(orders, by))
    return scores.select(*by, "product", "total_qty", "avg_unit_price", "restock_score")


def inventory_priority(orders: DataFrame) -> DataFrame:
    """Rank all scored products by restock priority."""
    ranked = rank_scores(restock_scores(orders).select(*URGENCY_ORDER))
    return ranked.select("rank", "product", "restock_score")


def restock_top_k(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of ``inventory_priority`` without a global sort."""
    top_products = top_k_rows(
        restock_scores(orders).select(*URGENCY_ORDER), URGENCY_ORDER, k, "rank"
    )
    return top_products.select(col("rank").cast("int"), "product", "restock_score")


def regional_restock_priority(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products to restock in each region, scored on that region's orders."""
    top_products = top_per_group(
        restock_scores(orders, ["region"]), ["region"], URGENCY_ORDER, k
    )
    return top_products.select("region", "rank", "product", "restock_score")


def rolling_restock_scores(orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute each product's unrounded score over the ``window_days`` days ending on each sale date.

    The window runs over daily totals, so even a high-volume product has only one row per date.
    """
    dated_orders = orders.withColumn("score_date", col("order_date").cast("date"))
    trailing_window = (
        Window.partitionBy("product")
        .orderBy(unix_date("score_date"))
        .rangeBetween(1 - window_days, 0)
    )
    totals = stock_totals(dated_orders, ["score_date"]).select(
        "product",
        "score_date",
        F.sum("order_rows").over(trailing_window).alias("order_rows"),
        F.sum("priced_rows").over(trailing_window).alias("priced_rows"),
        stable_sum("total_qty", over=trailing_window).alias("total_qty"),
        stable_sum("total_price", over=trailing_window).alias("total_price"),
    )
    return (
        totals.withColumn("avg_unit_price", try_divide("total_price", "priced_rows"))
        .withColumn("restock_score", ratio_if_positive("total_qty", "avg_unit_price"))
        .drop("total_price", "priced_rows")
    )
