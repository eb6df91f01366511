"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import SEED
from orderloom.functions.draws import row_hash
from orderloom.operators import sampling, sketches
from orderloom.operators.cleaning import clean_orders, valid_unfilled_orders
from orderloom.queries.inputs import history, raw_orders
from orderloom.schema import ORDER_COLUMNS


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price and discount per product."""
    return sketches.approx_fill_medians(
        valid_unfilled_orders(raw_orders(spark, data_dir))
    )


def approx_region_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of revenue per region."""
    return sketches.approx_region_quartiles(history(spark, data_dir).priced)


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and product counts by region and month, by region, and overall."""
    return sketches.approx_distinct_overview(
        valid_unfilled_orders(raw_orders(spark, data_dir))
    )


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 1% of raw rows, without running the cleaning pipeline."""
    return sketches.frequent_products(raw_orders(spark, data_dir))


def map_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of each region's orders for plotting, including all fraud orders.

    Each order carries a hash of its raw row, so rows made identical by cleaning are sampled independently.
    """
    raw = raw_orders(spark, data_dir).withColumn(
        "raw_hash", row_hash(ORDER_COLUMNS, SEED)
    )
    return sampling.map_order_sample(clean_orders(raw))
