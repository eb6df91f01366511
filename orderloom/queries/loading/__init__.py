"""Queries that ingest source files and feed messages and update stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from orderloom.functions.numbers import sum_money_or_zero
from orderloom.plans import per_file
from orderloom.plans.consolidation import Delivery, consolidate
from orderloom.plans.incremental_summary import IncrementalSummary
from orderloom.plans.loading import CsvLoader, JsonLoader
from orderloom.plans.order_tables import CurrentOrders, OrderArchive
from orderloom.plans.quality_gate import QualityGate
from orderloom.queries.inputs import history, order_feed, raw_orders
from orderloom.scaling.staging import scratch_path, stage
from orderloom.sources import csv_lines
from orderloom.sources.monthly_orders import UNDATED, MonthlyOrders
from orderloom.sources.tables import read_table


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source CSV file with the required columns missing from its header."""
    return csv_lines.check_headers(read_table(spark, data_dir, "order_csv_lines"))


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source CSV file using its own header and return the raw order table."""
    loader = CsvLoader(spark, scratch_path(spark, "csv-orders"))
    loader.load(read_table(spark, data_dir, "order_csv_lines"))
    return loader.orders()


def load_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON orders and return each message's status and typed values."""
    loader = JsonLoader(spark, scratch_path(spark, "json-orders"))
    loader.load(read_table(spark, data_dir, "order_json_lines"))
    return loader.outcomes()


def clean_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and summarize each shop's file using per-file medians and fraud thresholds."""
    parsed_lines = csv_lines.parse_lines(read_table(spark, data_dir, "order_csv_lines"))
    accepted_rows = stage(parsed_lines.drop("line"), "csv-orders").where(
        isnull("reason")
    )
    return per_file.clean_each_file(
        accepted_rows, scratch_path(spark, "file-summaries")
    )


def consolidate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate historical, CSV, JSON and typed orders into one clean table and reconcile row counts."""
    readers = {
        "raw_orders": Delivery.of_table,
        "order_csv_lines": Delivery.of_csv,
        "order_json_lines": Delivery.of_json,
        "numeric_orders": Delivery.of_table,
    }
    deliveries = {
        name: reader(read_table(spark, data_dir, name))
        for name, reader in readers.items()
    }
    return consolidate(deliveries, scratch_path(spark, "consolidated"))


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily feed batches that pass price checks, quarantine the rest and return all statuses."""
    gate = QualityGate(spark, scratch_path(spark, "quality-gate"))
    gate.run(order_feed(spark, data_dir))
    return gate.status().drop("late_messages")


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new feed rows to the order archive and return the appended rows."""
    archive = OrderArchive(spark, scratch_path(spark, "order-archive"))
    archive.initialize(raw_orders(spark, data_dir))
    archive.append(order_feed(spark, data_dir))
    return archive.read().where(isnotnull("feed_id"))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed message for each order into the stored history and return the table."""
    current_orders = CurrentOrders(spark, scratch_path(spark, "current-orders"))
    current_orders.initialize(raw_orders(spark, data_dir))
    current_orders.merge(order_feed(spark, data_dir))
    return current_orders.read()


def incremental_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize historical orders, then update the summary with each half of the feed's time range."""
    feed = order_feed(spark, data_dir)
    start_time = F.min("received_at")
    end_time = F.max("received_at")
    is_first_half = (
        col("received_at")
        <= feed.agg(start_time + (end_time - start_time) / 2).scalar()
    )
    summary = IncrementalSummary(spark, scratch_path(spark, "incremental-summary"))
    summary.add_batch("history", raw_orders(spark, data_dir))
    summary.add_batch("feed-early", feed.where(is_first_half))
    summary.add_batch("feed-late", feed.where(~is_first_half))
    return summary.summary()


def write_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean orders partitioned by month, backfill the latest month and return totals per partition."""
    orders = history(spark, data_dir).orders
    table = MonthlyOrders(spark, scratch_path(spark, "monthly-orders"))
    table.write(orders)
    months = [period for period in table.periods() if period != UNDATED]
    if months:
        table.rewrite(orders, months[-1])
    orders_by_period = table.read().groupBy("period")
    return orders_by_period.agg(
        count("*").alias("row_count"),
        sum_money_or_zero("revenue").alias("total_revenue"),
        count_if("is_fraud").alias("fraud_count"),
    )
