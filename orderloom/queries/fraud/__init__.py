"""Queries for flagged orders and analysis of the fraud detection rule."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import exports, fraud
from orderloom.queries.inputs import history
from orderloom.sources.tables import read_table


def fraud_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders flagged as fraud."""
    return exports.fraud_orders(history(spark, data_dir).orders)


def revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue mean, standard deviation and fraud threshold of the clean orders."""
    return fraud.revenue_stats(history(spark, data_dir).priced)


def product_fraud_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are outliers among orders for the same product."""
    return fraud.product_fraud_orders(history(spark, data_dir).orders)


def point_in_time_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the fraud rule, computing each day's threshold from prior days only."""
    return fraud.point_in_time_fraud(history(spark, data_dir).orders)


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare threshold multipliers 1 to 5 by alert volume and agreement with manual reviews."""
    reviews = read_table(spark, data_dir, "fraud_reviews")
    return fraud.threshold_sweep(history(spark, data_dir).priced, reviews)


def fraud_threshold_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply sigma clipping, recomputing the fraud threshold without flagged orders until it converges."""
    return fraud.threshold_clipping(history(spark, data_dir).priced)
