"""Streaming jobs that run until all available feed messages are processed."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.inputs import order_feed, raw_orders
from orderloom.scaling.staging import scratch_path
from orderloom.sources.tables import table_path
from orderloom.streaming import messages, orders
from orderloom.streaming.feed import read_feed, replay_feed
from orderloom.streaming.net_sales import NetSalesStream


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "order_feed"))


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming orders, imputing missing values with historical medians."""
    job = orders.CleanOrderStream(
        spark, scratch_path(spark, "clean"), raw_orders(spark, data_dir)
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming order above the historical fraud threshold."""
    job = orders.FraudAlertStream(
        spark, scratch_path(spark, "alerts"), raw_orders(spark, data_dir)
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue, order and fraud totals by region and order hour."""
    job = orders.HourlyRevenueStream(
        spark, scratch_path(spark, "hourly"), raw_orders(spark, data_dir)
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_restock_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the restock ranking, initialized from historical orders."""
    job = orders.RestockStream(
        spark, scratch_path(spark, "restock"), raw_orders(spark, data_dir)
    )
    return job.catch_up(_feed(spark, data_dir))


def stream_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each product's net units and revenue as orders are corrected and cancelled."""
    job = NetSalesStream(
        spark, scratch_path(spark, "net-sales"), raw_orders(spark, data_dir)
    )
    return job.catch_up(replay_feed(order_feed(spark, data_dir), batches=2))


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each order in the feed."""
    job = messages.LatestOrderStream(spark, scratch_path(spark, "latest-orders"))
    return job.catch_up(_feed(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late messages by arrival hour."""
    job = messages.QualityMonitorStream(spark, scratch_path(spark, "quality-monitor"))
    return job.catch_up(_feed(spark, data_dir))
