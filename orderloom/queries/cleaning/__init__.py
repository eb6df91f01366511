"""Queries for the full cleaning pipeline, its individual steps and defect injection for testing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.operators import audit, defects, outliers, rows
from orderloom.operators.cleaning import Cleaning
from orderloom.plans.fill_values import save_fill_values
from orderloom.queries.inputs import history, raw_orders
from orderloom.scaling.staging import scratch_path
from orderloom.sources.tables import read_table


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, drop invalid quantities, impute missing values, compute revenue and flag fraud."""
    return history(spark, data_dir).orders


def clean_numeric_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning pipeline on a source with numeric types and extra columns."""
    return Cleaning(read_table(spark, data_dir, "numeric_orders")).orders


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order history and validate that it has the required columns."""
    return raw_orders(spark, data_dir)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw orders."""
    return rows.drop_duplicate_rows(raw_orders(spark, data_dir))


def filter_positive_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities and keep the raw orders with a positive quantity."""
    return rows.filter_positive_qty(raw_orders(spark, data_dir))


def normalize_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw product spelling to its title-case name."""
    return audit.product_spellings(raw_orders(spark, data_dir))


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the region "UNKNOWN" with "Other" in the raw orders."""
    return rows.normalize_region(raw_orders(spark, data_dir))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order prices, setting unparseable values to null."""
    return rows.parse_numbers(raw_orders(spark, data_dir), ["unit_price"])


def null_invalid_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order discounts, setting values that are unparseable or above 100 to null."""
    return rows.null_invalid_discount(raw_orders(spark, data_dir))


def impute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's price and, if it was missing, which median was used to impute it."""
    imputation_source = col("_price_source").alias("filled_from")
    return history(spark, data_dir).filled.select(
        "order_id", "product", "unit_price", imputation_source
    )


def impute_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's discount and, if it was missing or invalid, its imputation source."""
    imputation_source = col("_discount_source").alias("filled_from")
    return history(spark, data_dir).filled.select(
        "order_id", "product", "discount", imputation_source
    )


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's revenue with its quantity, unit price and discount."""
    priced = history(spark, data_dir).priced
    return priced.select("order_id", "qty", "unit_price", "discount", "revenue")


def flag_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean order's revenue and whether it exceeds the fraud threshold."""
    run = history(spark, data_dir)
    return outliers.flag_fraud(run.priced.select("order_id", "revenue"), run.thresholds)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, hour and day of month from each raw order's date."""
    dates = raw_orders(spark, data_dir).select("order_id", "order_date")
    return rows.with_calendar_parts(dates, day=True)


def hour_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw order to a time-of-day bin."""
    return rows.with_hour_bin(
        raw_orders(spark, data_dir).select("order_id", "order_date")
    )


def product_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each product's price and discount imputation values for use on new orders."""
    return save_fill_values(
        history(spark, data_dir).fills, scratch_path(spark, "fill-values")
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject known defects into the deduplicated raw orders at fixed rates."""
    return defects.inject_defects(drop_duplicate_rows(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exact copies of randomly sampled rows to the deduplicated raw orders."""
    return defects.inject_duplicates(drop_duplicate_rows(spark, data_dir))
