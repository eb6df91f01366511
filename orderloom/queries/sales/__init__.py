"""Sales aggregations and order listings."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import PAGE_SIZE
from orderloom.operators import exports, summaries, trends
from orderloom.plans.pages import save_pages
from orderloom.queries.inputs import history
from orderloom.scaling.staging import scratch_path
from orderloom.sources.outputs import save_summary_csv


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export revenue, units, mean price, fraud and order counts per product as CSV."""
    summary = summaries.product_summary(history(spark, data_dir).orders)
    return save_summary_csv(summary, scratch_path(spark, "product-summary"))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals and sorted lists of products and regions."""
    return summaries.overview(history(spark, data_dir).orders)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and fraud count per region."""
    return summaries.region_summary(history(spark, data_dir).orders)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month of year and product."""
    return summaries.monthly_revenue(history(spark, data_dir).priced)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day of month and product."""
    return summaries.daily_revenue(history(spark, data_dir).priced)


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean order revenue by product and time of day."""
    return summaries.hourly_heatmap(history(spark, data_dir).priced)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for every combination of product, region and month filters."""
    return summaries.revenue_cube(history(spark, data_dir).orders)


def calendar_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly revenue with month-over-month and year-over-year comparisons."""
    return trends.calendar_revenue_trend(history(spark, data_dir).priced)


def product_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with individual and cumulative revenue shares."""
    return summaries.product_revenue_shares(history(spark, data_dir).priced)


def top_product_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue product in each region."""
    return summaries.top_product_by(history(spark, data_dir).priced, "region")


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category and region."""
    return summaries.top_products_by_category(history(spark, data_dir).priced)


def orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean orders in the report's eleven-column schema."""
    return exports.orders_export(history(spark, data_dir).orders)


def orders_page(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of exported orders with the total row count."""
    return exports.orders_page(orders_export(spark, data_dir), limit, offset)


def orders_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all exported orders with page numbers, so that any page can be read directly."""
    return save_pages(orders_export(spark, data_dir), scratch_path(spark, "pages"))
