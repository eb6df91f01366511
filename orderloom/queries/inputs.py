"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import Cleaning
from orderloom.sources.tables import (
    read_orders,
    read_region_coords,
    read_table,
    table_path,
)


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order history."""
    return read_orders(spark, table_path(data_dir, "raw_orders"))


def history(spark: SparkSession, data_dir: str) -> Cleaning:
    """Create a new cleaning run over the order history."""
    return Cleaning(raw_orders(spark, data_dir))


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages in the order feed."""
    return read_table(spark, data_dir, "order_feed")


def region_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the map coordinates of each region."""
    return read_region_coords(spark, table_path(data_dir, "region_coords"))
