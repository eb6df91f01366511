"""Sales map layers: region markers, order points and point clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    when,
)

from orderloom import config
from orderloom.functions.draws import row_hash, uniform_from_hash
from orderloom.functions.labels import money_label
from orderloom.functions.numbers import to_cents, sum_money, sum_money_or_zero
from orderloom.functions.text import null_to_empty, format_template
from orderloom.functions.winners import key_of_most
from orderloom.operators import rollup
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.joins import join_group_statistics
from orderloom.scaling.quantiles import overall_quantiles
from orderloom.scaling.staging import checkpoint
from orderloom.schema import ORDER_COLUMNS

# Tooltip templates for the marker and point layers.
MARKER_LABEL = "<b>{}</b><br>Total Revenue: {}<br>Top Product: {}<br>Fraud Orders: {}"
POINT_LABEL = "Order: {} | {}"
FRAUD_COLOR, NORMAL_COLOR = "red", "blue"


def with_region_coordinates(
    df: DataFrame, coords: DataFrame, default: tuple[float, float] = config.MAP_CENTER
) -> DataFrame:
    """Add the ``lat`` and ``lon`` of each row's region, using ``default`` for unmatched regions."""
    joined = join_group_statistics(
        df, coords.select("region", "lat", "lon"), ["region"]
    )
    return joined.withColumns(
        {
            axis: coalesce(axis, lit(degrees))
            for axis, degrees in zip(("lat", "lon"), default)
        }
    )


def region_profile(sales: DataFrame) -> DataFrame:
    """Compute each region's revenue, fraud count and top product by revenue in a single scan."""
    grouped = drop_null_keys(sales, "region").groupBy("region", "product")
    return (
        grouped.agg(
            sum_money("revenue").alias("revenue"),
            rollup.fraud_count(sales).alias("flagged"),
        )
        .groupBy("region")
        .agg(
            sum_money_or_zero("revenue").alias("total_revenue"),
            F.sum("flagged").alias("fraud_count"),
            key_of_most(col("product"), col("revenue")).alias("top_product"),
        )
    )


def with_tiers(
    regions: DataFrame, quantiles: tuple[float, float] = config.TIER_QUANTILES
) -> DataFrame:
    """Add ``color``: by default, green for the bottom quartile of ``total_revenue`` and red for the top.

    Other regions are orange. A total that meets both cut-offs, as when all totals are equal, is green.
    """
    regions = checkpoint(regions).frame
    revenue_cents = to_cents("total_revenue")
    lower, upper = overall_quantiles(regions, revenue_cents, quantiles)
    color = when(revenue_cents <= lit(lower), "green").when(
        revenue_cents >= lit(upper), "red"
    )
    return regions.withColumn("color", color.otherwise("orange"))


def region_markers(
    orders: DataFrame,
    coords: DataFrame,
    revenue_per_radius_unit: float = config.REVENUE_PER_RADIUS_UNIT,
    min_radius: float = config.MIN_MARKER_RADIUS,
) -> DataFrame:
    """Build one marker per region with its profile, coordinates, radius, color tier and tooltip."""
    revenue = col("total_revenue")
    label_values = (
        col("region"),
        money_label(revenue),
        null_to_empty("top_product"),
        col("fraud_count"),
    )
    return with_region_coordinates(with_tiers(region_profile(orders)), coords).select(
        *("region", "total_revenue", "fraud_count", "top_product", "lat", "lon"),
        greatest(revenue / revenue_per_radius_unit, lit(min_radius)).alias("radius"),
        "color",
        format_template(MARKER_LABEL, *label_values).alias("label"),
    )


def order_points(
    orders: DataFrame,
    coords: DataFrame,
    jitter: float = config.JITTER_DEGREES,
    seed: int = config.SEED,
) -> DataFrame:
    """Build one point per order, offset from its region by up to ``jitter`` degrees on each axis."""
    hashed_orders = orders.select(
        "order_id",
        "region",
        "revenue",
        "is_fraud",
        row_hash(ORDER_COLUMNS, seed).alias("_hash"),
    )

    def add_jitter(axis: str) -> Column:
        return (
            col(axis) + (uniform_from_hash(col("_hash"), axis) * 2 - 1) * jitter
        ).alias(axis)

    revenue_label = null_to_empty(money_label(col("revenue")))
    return with_region_coordinates(hashed_orders, coords).select(
        *("order_id", "region", "revenue"),
        col("lat").alias("base_lat"),
        col("lon").alias("base_lon"),
        add_jitter("lat"),
        add_jitter("lon"),
        when(col("is_fraud"), FRAUD_COLOR).otherwise(NORMAL_COLOR).alias("color"),
        format_template(POINT_LABEL, null_to_empty("order_id"), revenue_label).alias(
            "label"
        ),
    )


def point_clusters(
    points: DataFrame, zoom_levels: Sequence[int] = (5, 6, 7, 8)
) -> DataFrame:
    """Cluster points into square grid cells of ``90 / 2**zoom`` degrees at each zoom level.

    Points are aggregated once at the highest zoom level, and lower levels are rolled up from those cells.
    """
    max_zoom = max(zoom_levels)
    cell_size = 90.0 / 2**max_zoom
    cells = points.groupBy(
        floor(col("lon") / cell_size).alias("_x"),
        floor(col("lat") / cell_size).alias("_y"),
    ).agg(
        count("*").alias("point_count"),
        count_if(col("color") == FRAUD_COLOR).alias("fraud_count"),
        sum_money_or_zero("revenue").alias("revenue"),
        F.sum("lat").alias("_lat_sum"),
        F.sum("lon").alias("_lon_sum"),
    )

    def scale_to_zoom(index_col: str) -> Column:
        return call_function("shiftright", col(index_col), max_zoom - col("zoom")).cast(
            "int"
        )

    return (
        cells.withColumn("zoom", explode(lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            scale_to_zoom("_x").alias("cell_x"),
            scale_to_zoom("_y").alias("cell_y"),
        )
        .agg(
            F.sum("point_count").alias("point_count"),
            F.sum("fraud_count").alias("fraud_count"),
            sum_money_or_zero("revenue").alias("revenue"),
            (F.sum("_lat_sum") / F.sum("point_count")).alias("lat"),
            (F.sum("_lon_sum") / F.sum("point_count")).alias("lon"),
        )
    )
