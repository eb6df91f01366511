"""Summary aggregations over cleaned orders.

Fraud orders are included. Rows with a null key are excluded when grouping by that key, but still
count towards totals that do not use it. A ``sales`` parameter also accepts ``Rollup`` totals
pre-aggregated by the relevant keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from orderloom.config import HOUR_EDGES
from orderloom.functions.dates import hour_bin
from orderloom.functions.numbers import (
    to_cents,
    ratio_if_positive,
    round_half_even,
    stable_sum,
    sum_money,
    sum_money_or_zero,
)
from orderloom.functions.winners import key_of_most
from orderloom.operators import rollup
from orderloom.operators.rows import with_calendar_parts
from orderloom.scaling.ranking import top_per_group, with_position, with_running_totals
from orderloom.scaling.staging import checkpoint


def drop_null_keys(orders: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of the key columns."""
    for key in keys:
        orders = orders.where(isnotnull(key))
    return orders


def append_null_row(totals: DataFrame) -> DataFrame:
    """Append an all-null row, so a cube or rollup over empty input still produces a grand total."""
    null_row = totals.sparkSession.range(1, numPartitions=1).drop("id")
    return totals.unionByName(null_row, allowMissingColumns=True)


def revenue_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum ``revenue`` by the given keys."""
    return (
        drop_null_keys(sales, *keys)
        .groupBy(*keys)
        .agg(sum_money_or_zero("revenue").alias("revenue"))
    )


def sales_totals(sales: DataFrame) -> list[Column]:
    """Return aggregates for ``total_revenue``, ``order_count`` (non-null IDs) and ``fraud_count``."""
    return [
        sum_money_or_zero("revenue").alias("total_revenue"),
        F.sum(rollup.non_null_weight(sales, "order_id")).alias("order_count"),
        rollup.fraud_count(sales).alias("fraud_count"),
    ]


def product_summary(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, units, unweighted mean price, fraud count and order count per product."""
    revenue, order_count, fraud_count = sales_totals(sales)
    return (
        drop_null_keys(sales, "product")
        .groupBy(*by, "product")
        .agg(
            revenue,
            round_half_even(stable_sum("qty")).alias("total_qty"),
            round_half_even(rollup.mean(sales, "unit_price")).alias("avg_unit_price"),
            fraud_count,
            order_count,
        )
    )


def region_summary(sales: DataFrame) -> DataFrame:
    """Compute revenue, order count and fraud count per region."""
    return drop_null_keys(sales, "region").groupBy("region").agg(*sales_totals(sales))


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue by month of year and product, combining the same month across years."""
    return revenue_by(sales, "order_month", "product")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Sum revenue by day of month and product, combining the same day across months."""
    sales_with_day = (
        sales
        if "order_date" not in sales.columns
        else with_calendar_parts(sales, day=True)
    )
    return revenue_by(sales_with_day, "order_day", "product")


def select_rollup_revenue(totals: DataFrame, grain: str) -> DataFrame:
    """Select revenue by grain and product from ``Rollup.by`` output, like ``revenue_by`` without regrouping."""
    revenue = coalesce(to_cents("revenue") / 100.0, lit(0.0))
    return drop_null_keys(totals, grain, "product").select(
        grain, "product", revenue.alias("revenue")
    )


def hourly_heatmap(sales: DataFrame, edges: Sequence[int] = HOUR_EDGES) -> DataFrame:
    """Compute mean order revenue, rounded to the cent, for each observed product and hour bin pair."""
    return (
        drop_null_keys(
            sales.withColumn("hour_bin", hour_bin(col("order_hour"), edges)),
            "product",
            "hour_bin",
        )
        .groupBy("product", "hour_bin")
        .agg(round_half_even(rollup.mean(sales, "revenue")).alias("revenue"))
    )


def overview(sales: DataFrame) -> DataFrame:
    """Return a "total" row of overall metrics, plus a numbered row per product and per region.

    Names are returned as rows rather than arrays because the catalogue size is unbounded.
    """
    kind = when(grouping("product") == 0, "product").otherwise("region")
    group_totals = checkpoint(
        sales.groupingSets([["product"], ["region"]], "product", "region")
        .agg(
            kind.alias("kind"),
            rollup.row_count(sales).alias("order_rows"),
            sum_money_or_zero("revenue").alias("revenue"),
            rollup.fraud_count(sales).alias("fraud_count"),
        )
        .withColumn("name", coalesce("product", "region"))
        .drop("product", "region")
    ).frame
    grand_total = group_totals.where(col("kind") == "region").agg(
        lit("total").alias("kind"),
        lit(0).cast("long").alias("position"),
        lit(None).cast("string").alias("name"),
        zeroifnull(F.sum("order_rows")).alias("total_orders"),
        sum_money_or_zero("revenue").alias("total_revenue"),
        zeroifnull(F.sum("fraud_count")).alias("total_fraud"),
    )
    names = drop_null_keys(group_totals, "name").select("kind", "name")
    product_count = names.agg(count_if(col("kind") == "product")).scalar()
    position_offset = when(col("kind") == "region", product_count).otherwise(0)
    numbered = with_position(names, ["kind", "name"], "position").withColumn(
        "position", col("position") - position_offset
    )
    return grand_total.unionByName(numbered, allowMissingColumns=True)


def top_product_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``top_product`` by revenue, if any, breaking ties by ascending name."""
    return (
        drop_null_keys(sales, *keys, "product", "revenue")
        .groupBy(*keys, "product")
        .agg(sum_money("revenue").alias("revenue"))
        .groupBy(*keys)
        .agg(key_of_most(col("product"), col("revenue")).alias("top_product"))
    )


def top_products_by_category(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue per region and category, with the category total."""
    group_keys = ["region", "category"]
    sales = revenue_by(orders, *group_keys, "product")
    totals = sales.groupBy(*group_keys).agg(
        sum_money_or_zero("revenue").alias("category_revenue")
    )
    top_products = top_per_group(sales, group_keys, [desc("revenue"), "product"], k)
    return top_products.join(totals, group_keys).select(
        *group_keys, "rank", "product", "revenue", "category_revenue"
    )


def product_revenue_shares(orders: DataFrame) -> DataFrame:
    """Rank products by revenue and compute their individual and cumulative revenue shares."""
    product_revenue = revenue_by(orders, "product").withColumnRenamed(
        "revenue", "total_revenue"
    )
    ranked = with_running_totals(
        product_revenue,
        [desc("total_revenue"), "product"],
        {"rank": lit(1), "_cents_so_far": to_cents("total_revenue")},
    )
    total_cents = ranked.agg(F.sum(to_cents("total_revenue"))).scalar()
    return ranked.withColumn("_all_cents", total_cents).select(
        "product",
        "rank",
        "total_revenue",
        ratio_if_positive(to_cents("total_revenue"), "_all_cents").alias("share"),
        ratio_if_positive("_cents_so_far", "_all_cents").alias("cumulative_share"),
    )


def revenue_cube(
    orders: DataFrame, dimensions: Sequence[str] = ("product", "region", "order_month")
) -> DataFrame:
    """Compute totals for every subset of the dimensions; ``level`` names the subset, or is "all".

    Orders are pre-aggregated to the finest grain, so the cube expands only the aggregated rows.
    """
    base_totals = orders.groupBy(*dimensions).agg(*sales_totals(orders))
    is_grouped_by = {name: grouping(name) == 0 for name in dimensions}
    level = concat_ws(
        ",", *[when(is_grouped, name) for name, is_grouped in is_grouped_by.items()]
    )
    has_null_key = array_max(
        array(
            *[is_grouped & isnull(name) for name, is_grouped in is_grouped_by.items()]
        )
    )
    padded = append_null_row(base_totals)
    cube = padded.cube(*dimensions).agg(
        when(level == "", "all").otherwise(level).alias("level"),
        has_null_key.alias("_lacks_key"),
        sum_money_or_zero("total_revenue").alias("total_revenue"),
        zeroifnull(F.sum("order_count")).alias("order_count"),
        zeroifnull(F.sum("fraud_count")).alias("fraud_count"),
    )
    return cube.where(~col("_lacks_key")).select(
        "level", *dimensions, "total_revenue", "order_count", "fraud_count"
    )
