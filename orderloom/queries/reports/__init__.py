"""Queries that build, publish, read and compare reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.operators import merging, trends
from orderloom.operators.cleaning import Cleaning, clean_orders
from orderloom.plans import report
from orderloom.plans.pages import read_report_page
from orderloom.queries.inputs import order_feed, raw_orders
from orderloom.queries.quality import EXPECTED_REMOVALS
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.staging import scratch_path, stage
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.report_store import Report
from orderloom.sources.tables import table_path


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job and return the record count and revenue of each saved output."""
    outputs = report.build_report(
        spark,
        table_path(data_dir, "raw_orders"),
        scratch_path(spark, "batch-job"),
        coords_path=table_path(data_dir, "region_coords"),
        min_removed=EXPECTED_REMOVALS,
    )
    return report.control_totals(outputs)


def write_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten-section JSON report and describe each written section."""
    published_report = report.write_report(
        raw_orders(spark, data_dir), scratch_path(spark, "report")
    )
    return published_report.describe()


def read_report_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, then build a per-product summary using only its saved sections."""
    report_path = scratch_path(spark, "report")
    report.write_report(raw_orders(spark, data_dir), report_path)
    published_report = Report(spark, report_path)
    published_report.create_views()
    return report.summarize_report_products(published_report)


def orders_deep_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a paginated report, then read a middle page, the last page and an out-of-range page."""
    published_report = report.write_report(
        raw_orders(spark, data_dir), scratch_path(spark, "report"), pages=True
    )
    total = published_report.figures.order_rows
    requests = {
        "middle": (100, total // 2 + 7),
        "last": (50, max(0, total - 20)),
        "beyond": (50, total),
    }
    pages = [
        read_report_page(published_report, limit, offset).select(
            lit(name).alias("request"), "*"
        )
        for name, (limit, offset) in requests.items()
    ]
    return reduce(DataFrame.union, pages)


def explain_fraud_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, then explain each fraud flag using only the saved data."""
    published_report = report.write_report(
        raw_orders(spark, data_dir), scratch_path(spark, "report")
    )
    return report.explain_flags(published_report)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the published report after the initial write, an interrupted refresh and its restart."""
    report_path = scratch_path(spark, "report")
    raw_df = raw_orders(spark, data_dir).select(*ORDER_COLUMNS)
    combined_df = raw_df.union(order_feed(spark, data_dir).select(*ORDER_COLUMNS))

    def summarize_published_report(phase: str) -> DataFrame:
        return report.summarize_report(Report(spark, report_path)).select(
            lit(phase).alias("stage"), "*"
        )

    _, cleaning = run_concurrently(
        spark,
        [
            lambda: report.write_report(raw_df, report_path),
            lambda: Cleaning(combined_df),
        ],
    )
    snapshots = [summarize_published_report("first")]
    create_refresh_run = partial(
        report.ReportRun, cleaning.orders, report_path, cleaning.thresholds
    )
    create_refresh_run().write_sections(["meta", "orders", "fraud_orders"])
    snapshots.append(summarize_published_report("stopped"))
    create_refresh_run().finish()
    snapshots.append(summarize_published_report("resumed"))
    return reduce(DataFrame.union, snapshots)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's revenue, fraud count and restock rank before and after upserting the feed."""
    raw_df = raw_orders(spark, data_dir)
    merged_df = stage(
        merging.upsert(raw_df, order_feed(spark, data_dir)), "merged-orders"
    )
    before, after = run_concurrently(
        spark,
        [
            lambda: trends.rank_products(clean_orders(raw_df)),
            lambda: trends.rank_products(clean_orders(merged_df)),
        ],
    )
    return trends.compare_rankings(before, after)
