"""Aggregations for the dashboard's stacked chart, box plot and heatmap."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.config import HOT_CELL_RATIO, HOUR_EDGES, WHISKER_IQR_MULTIPLIER
from orderloom.functions.dates import hour_bins
from orderloom.functions.labels import compact_money_label
from orderloom.functions.numbers import to_cents, sum_money_or_zero
from orderloom.functions.text import format_template
from orderloom.operators import rollup
from orderloom.operators.summaries import revenue_by, drop_null_keys
from orderloom.scaling.joins import join_group_statistics
from orderloom.scaling.quantiles import group_quantiles
from orderloom.scaling.ranking import with_running_totals
from orderloom.scaling.staging import checkpoint

MONTHS = range(1, 13)
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _group_dated_orders_by_product(
    orders: DataFrame, date_part: str = "order_month"
) -> GroupedData:
    return drop_null_keys(orders, "product", date_part).groupBy("product")


def _month_totals() -> list[Column]:
    return [
        sum_money_or_zero(when(F.col("order_month") == month, F.col("revenue"))).alias(
            f"m{month}"
        )
        for month in MONTHS
    ]


def monthly_pivot(orders: DataFrame) -> DataFrame:
    """Pivot revenue to one row per product with columns ``m1`` to ``m12``; empty cells are 0.

    Pivoting on month rather than product keeps the schema fixed as the catalogue grows.
    """
    return _group_dated_orders_by_product(orders).agg(*_month_totals())


def transposed_monthly_pivot(orders: DataFrame, products: Sequence[str]) -> DataFrame:
    """Return the transpose of ``monthly_pivot``: one row per month and one column per listed product."""
    by_month = drop_null_keys(orders, "product", "order_month").groupBy("order_month")
    return by_month.agg(
        *[
            sum_money_or_zero(
                when(F.col("product") == product, F.col("revenue"))
            ).alias(product)
            for product in products
        ]
    )


def get_best_selling_products(orders: DataFrame, top_n: int) -> list[str]:
    """Return the ``top_n`` products by revenue from dated orders, sorted by name; ties break by ascending name."""
    revenues = revenue_by(drop_null_keys(orders, "order_month"), "product")
    return sorted(
        row.product for row in revenues.orderBy(desc("revenue"), "product").take(top_n)
    )


def monthly_product_chart(
    orders: DataFrame, products: Sequence[str | None]
) -> DataFrame:
    """Return monthly revenue for each listed product and for all others, plus the total and its label.

    Columns are numbered by position in ``products``; a None entry is an empty placeholder.
    """
    literals = [lit(product).cast("string") for product in products]
    filters = {
        f"revenue_{index}": F.col("product") == name
        for index, name in enumerate(literals, 1)
    }
    filters["other_revenue"] = ~F.col("product").isin(
        [item for item in products if item is not None]
    )
    by_month = drop_null_keys(orders, "product", "order_month").groupBy("order_month")
    return by_month.agg(
        format_template("M{}", F.col("order_month")).alias("month_label"),
        *[name.alias(f"product_{index}") for index, name in enumerate(literals, 1)],
        *[
            sum_money_or_zero(when(condition, F.col("revenue"))).alias(name)
            for name, condition in filters.items()
        ],
        sum_money_or_zero("revenue").alias("total_revenue"),
    ).withColumn("total_label", compact_money_label(F.col("total_revenue"), "M"))


def monthly_stack(orders: DataFrame) -> DataFrame:
    """Return each product's revenue band, stacked in name order, for every month with sales."""
    month_bit = call_function("shiftleft", lit(1), F.col("order_month"))
    products = _group_dated_orders_by_product(orders).agg(
        *_month_totals(), bit_or(month_bit).alias("_months")
    )
    stacked = with_running_totals(
        products,
        ["product"],
        {f"_top{month}": to_cents(f"m{month}") for month in MONTHS},
    )
    bands = [
        struct(
            lit(month).alias("order_month"),
            F.col(f"m{month}").alias("revenue"),
            F.col(f"_top{month}").alias("_top"),
        )
        for month in MONTHS
    ]
    months_with_sales = stacked.agg(bit_or("_months")).scalar()
    return (
        stacked.select("product", inline(array(*bands)))
        .where(months_with_sales.bitwiseAND(month_bit) != 0)
        .select(
            "order_month",
            "product",
            "revenue",
            ((F.col("_top") - to_cents("revenue")) / 100.0).alias("lower_edge"),
            (F.col("_top") / 100.0).alias("upper_edge"),
        )
    )


def _bin_column(hours: tuple[int, int]) -> str:
    return "hours_{}_{}".format(*hours)


def heatmap_pivot(orders: DataFrame, edges: Sequence[int] = HOUR_EDGES) -> DataFrame:
    """Pivot unrounded mean revenue to one row per product and one column per hour bin; empty cells are 0."""

    def compute_bin_mean(hours: tuple[int, int]) -> Column:
        in_bin = F.col("order_hour").between(*hours)
        sums = (
            F.sum(when(in_bin, col))
            for col in (to_cents("revenue"), rollup.non_null_weight(orders, "revenue"))
        )
        mean_cents = try_divide(*sums)
        return (zeroifnull(mean_cents) / 100.0).alias(_bin_column(hours))

    return _group_dated_orders_by_product(orders, "order_hour").agg(
        *map(compute_bin_mean, hour_bins(edges).values())
    )


def heatmap_hot_cells(
    orders: DataFrame, ratio: float = HOT_CELL_RATIO, edges: Sequence[int] = HOUR_EDGES
) -> DataFrame:
    """Return every heatmap cell with its label, flagged ``is_hot`` if it exceeds ``ratio`` times the maximum."""
    columns = [
        F.col(_bin_column(hours)).alias(label)
        for label, hours in hour_bins(edges).items()
    ]
    matrix = checkpoint(heatmap_pivot(orders, edges)).frame
    cells = matrix.unpivot(["product"], columns, "hour_bin", "mean_revenue")
    max_mean = cells.agg(F.max("mean_revenue")).scalar()
    mean = F.col("mean_revenue")
    return cells.withColumns(
        {"is_hot": mean > max_mean * ratio, "label": compact_money_label(mean)}
    )


def region_box_stats(
    orders: DataFrame,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
    row_bound: float = math.inf,
) -> DataFrame:
    """Compute exact revenue quartiles, fences, whiskers and the outlier count for each region.

    A whisker ends at the most extreme revenue within its fence, but never inside the box. Values are
    computed in cents so that quartiles and fences are exact and a revenue on a fence is not an outlier.
    ``row_bound`` is the number of orders, if known.
    """
    amounts = drop_null_keys(orders, "region", "revenue").select(
        "region", to_cents("revenue").alias("_cents")
    )
    amount = F.col("_cents")
    q1 = F.col("q1")
    q3 = F.col("q3")
    box_stats = (
        group_quantiles(
            amounts,
            ["region"],
            {"box": amount},
            list(_QUARTILES.values()),
            group_rows=row_bound,
        )
        .select(
            "region",
            *[F.col("box")[index].alias(name) for index, name in enumerate(_QUARTILES)],
        )
        .withColumns(
            {
                "fence_low": q1 - iqr_multiplier * (q3 - q1),
                "fence_high": q3 + iqr_multiplier * (q3 - q1),
            }
        )
    )
    below_fence = amount < F.col("fence_low")
    above_fence = amount > F.col("fence_high")
    aggregates = {
        name: F.max(name) for name in (*_QUARTILES, "fence_low", "fence_high")
    }
    aggregates["whisker_low"] = F.min(least(when(~below_fence, amount), q1))
    aggregates["whisker_high"] = F.max(greatest(when(~above_fence, amount), q3))
    return (
        join_group_statistics(amounts, box_stats, ["region"])
        .groupBy("region")
        .agg(
            count("*").alias("order_rows"),
            *[(cents / 100.0).alias(name) for name, cents in aggregates.items()],
            count_if(below_fence | above_fence).alias("outlier_count"),
        )
    )


def region_outliers(orders: DataFrame, box_stats: DataFrame) -> DataFrame:
    """Return the orders overlaid on the box plot: those outside their region's whiskers or flagged as fraud."""
    whiskers = box_stats.select("region", "whisker_low", "whisker_high")
    within_whiskers = F.col("revenue").between(
        F.col("whisker_low"), F.col("whisker_high")
    )
    return (
        join_group_statistics(drop_null_keys(orders, "region"), whiskers, ["region"])
        .withColumn("is_outlier", coalesce(~within_whiskers, lit(False)))
        .where(F.col("is_outlier") | F.col("is_fraud"))
        .select("order_id", "region", "product", "revenue", "is_outlier", "is_fraud")
    )


def dashboard_panels(
    stack: DataFrame, box_stats: DataFrame, outliers: DataFrame, hot_cells: DataFrame
) -> DataFrame:
    """Union the dashboard tables into long-format ``panel, item, measure, value`` rows."""
    fraud_counts = outliers.groupBy("region").agg(
        count_if("is_fraud").cast("double").alias("fraud_count")
    )
    measure_columns = [*_QUARTILES, "whisker_low", "whisker_high", "fraud_count"]
    regions = box_stats.join(fraud_counts, "region", "left").fillna(
        {"fraud_count": 0.0}
    )
    panels = {
        "monthly": stack.select(
            "product", format_template("M{}", F.col("order_month")), "revenue"
        ),
        "regions": regions.unpivot(["region"], measure_columns, "measure", "value"),
        "heatmap": hot_cells.select("product", "hour_bin", "mean_revenue"),
    }
    panel_dfs = [df.select(lit(panel), "*") for panel, df in panels.items()]
    return reduce(DataFrame.union, panel_dfs).toDF("panel", "item", "measure", "value")
