"""Queries for restocking priorities."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import inventory
from orderloom.queries.inputs import history


def restock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold, mean price and restock score per product."""
    return inventory.restock_scores(history(spark, data_dir).priced)


def inventory_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products for restocking, lowest score first."""
    return inventory.inventory_priority(history(spark, data_dir).priced)


def restock_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by restock priority."""
    return inventory.restock_top_k(history(spark, data_dir).priced, k)


def regional_restock_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by restock priority in each region."""
    return inventory.regional_restock_priority(history(spark, data_dir).priced)


def rolling_restock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's restock score over a trailing four-week window."""
    return inventory.rolling_restock_scores(history(spark, data_dir).priced)
