"""Queries that build the sales map layers."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import geo, summaries
from orderloom.plans.visuals import save_map
from orderloom.queries.inputs import history, region_coords
from orderloom.scaling.staging import scratch_path


def regional_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the marker and point layers and return the markers with their point counts."""
    orders = history(spark, data_dir).orders
    coords = region_coords(spark, data_dir)
    return save_map(orders, coords, scratch_path(spark, "map"))["regional_map"]


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's revenue, fraud count and best-selling product."""
    return geo.region_profile(history(spark, data_dir).orders)


def region_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each region a colour tier based on its revenue relative to other regions."""
    region_revenue = summaries.revenue_by(history(spark, data_dir).priced, "region")
    return geo.with_tiers(region_revenue.withColumnRenamed("revenue", "total_revenue"))


def region_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's marker position, size, colour and label without building the point layer."""
    return geo.region_markers(
        history(spark, data_dir).orders, region_coords(spark, data_dir)
    )


def order_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each order to a point near its region, coloured by its fraud flag."""
    return geo.order_points(
        history(spark, data_dir).orders, region_coords(spark, data_dir)
    )


def order_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster order points into grid cells for each zoom level."""
    return geo.point_clusters(order_points(spark, data_dir))
