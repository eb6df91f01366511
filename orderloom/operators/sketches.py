"""Single-pass approximate aggregations for profiling very large inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.functions.dates import month_start
from orderloom.operators import rows
from orderloom.operators.summaries import append_null_row, drop_null_keys
from orderloom.scaling.joins import join_group_statistics
from orderloom.scaling.staging import checkpoint, prevent_filter_pushdown

# A quantile's rank error is at most 1 / accuracy, relative to the group size.
QUANTILE_ACCURACY = 500
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14


def approx_fill_medians(
    valid_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the median price and discount per product, with exact non-null counts."""
    return (
        drop_null_keys(valid_orders, "product")
        .groupBy("product")
        .agg(
            count("unit_price").alias("known_prices"),
            percentile_approx("unit_price", 0.5, accuracy).alias("median_price"),
            count("discount").alias("known_discounts"),
            percentile_approx("discount", 0.5, accuracy).alias("median_discount"),
        )
    )


def approx_region_quartiles(
    orders: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate revenue quartiles and the 99th percentile per region, with exact min and max."""
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    region_stats = (
        drop_null_keys(orders, "region", "revenue")
        .groupBy("region")
        .agg(
            count("*").alias("order_rows"),
            F.min("revenue").alias("min_revenue"),
            percentile_approx("revenue", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
            F.max("revenue").alias("max_revenue"),
        )
    )
    estimates = [
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return region_stats.select(
        "region", "order_rows", "min_revenue", *estimates, "max_revenue"
    )


def approx_distinct_overview(orders: DataFrame) -> DataFrame:
    """Estimate distinct order and product counts by region and month, by region, and overall.

    HyperLogLog sketches are built once per region and month, then merged for the higher rollup levels.
    """

    def build_sketch(name: str) -> Column:
        # Hash first because the sketch would ignore empty strings.
        hashed = when(isnotnull(name), xxhash64(name))
        return hll_sketch_agg(hashed, _DISTINCT_PRECISION).alias(name)

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name))

    monthly_sketches = (
        drop_null_keys(orders, "region", "order_date")
        .groupBy("region", month_start(col("order_date")).alias("month_start"))
        .agg(
            count("*").alias("order_rows"),
            build_sketch("order_id"),
            build_sketch("product"),
        )
    )
    level = (
        when(grouping("month_start") == 0, "month")
        .when(grouping("region") == 0, "region")
        .otherwise("all")
    )
    rolled_up = (
        append_null_row(monthly_sketches)
        .rollup("region", "month_start")
        .agg(
            level.alias("level"),
            zeroifnull(F.sum("order_rows")).alias("order_rows"),
            estimate_distinct("order_id").alias("distinct_orders"),
            estimate_distinct("product").alias("distinct_products"),
        )
    )
    return rolled_up.where((col("level") == "all") | isnotnull("region")).select(
        "level",
        "region",
        "month_start",
        "order_rows",
        "distinct_orders",
        "distinct_products",
    )


def frequent_products(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products that appear in at least ``min_share`` of the raw rows with a positive quantity.

    Rows are not deduplicated, so the counts only approximate those after cleaning. Raw values are
    aggregated first, so this is one scan of two columns and parsing runs per group, not per row.
    """
    raw_counts = drop_null_keys(raw, "product").groupBy("product", "qty").count()
    product_counts = (
        rows.normalize_product(
            rows.filter_positive_qty(prevent_filter_pushdown(raw_counts))
        )
        .groupBy("product")
        .agg(F.sum("count").alias("estimated_rows"))
    )
    counts = checkpoint(product_counts).frame
    total = counts.agg(F.sum("estimated_rows").alias("total_rows"))
    return join_group_statistics(counts, total, []).where(
        col("estimated_rows") / col("total_rows") >= min_share
    )
