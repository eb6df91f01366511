"""Queries for the dashboard's chart tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import charts
from orderloom.operators.summaries import revenue_by
from orderloom.plans.visuals import save_charts
from orderloom.queries.inputs import history
from orderloom.scaling.staging import checkpoint, scratch_path


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tables for the three dashboard panels and return all plotted values."""
    tables = save_charts(history(spark, data_dir), scratch_path(spark, "dashboard"))
    return charts.dashboard_panels(
        tables["monthly_stack"],
        tables["region_box_stats"],
        tables["region_outliers"],
        tables["heatmap_hot_cells"],
    )


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue by product and month."""
    return charts.monthly_pivot(history(spark, data_dir).priced)


def monthly_product_chart(
    spark: SparkSession, data_dir: str, shown: int = 5
) -> DataFrame:
    """Return monthly revenue for the top ``shown`` products and all others, with totals in millions."""
    monthly_revenue = checkpoint(
        revenue_by(history(spark, data_dir).priced, "order_month", "product")
    ).frame
    top_products = charts.get_best_selling_products(monthly_revenue, shown)
    return charts.monthly_product_chart(
        monthly_revenue, top_products + [None] * (shown - len(top_products))
    )


def monthly_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's segment in the stacked monthly revenue chart."""
    return charts.monthly_stack(history(spark, data_dir).priced)


def heatmap_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean order revenue by product and time of day."""
    return charts.heatmap_pivot(history(spark, data_dir).priced)


def heatmap_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labeled heatmap cells, flagging those close to the maximum value."""
    return charts.heatmap_hot_cells(history(spark, data_dir).priced)


def region_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact revenue quartiles, fences and whiskers per region."""
    run = history(spark, data_dir)
    return charts.region_box_stats(run.priced, row_bound=run.counts["final_rows"])


def region_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are outside their region's box plot whiskers or flagged as fraud."""
    run = history(spark, data_dir)
    box_stats = charts.region_box_stats(run.priced, row_bound=run.counts["final_rows"])
    return charts.region_outliers(run.orders, box_stats)
