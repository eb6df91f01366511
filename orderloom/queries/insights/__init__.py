"""Queries for rule-based insights and recommendations, combined or individually."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import insights as findings
from orderloom.queries.inputs import history


def insight_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight insight facts in a single pass over the clean orders."""
    return findings.insight_facts(history(spark, data_dir).orders)


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the five insight sentences and five recommendations."""
    return findings.insights(history(spark, data_dir).orders)


def regional_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products and peak periods for each region."""
    return findings.regional_insights(history(spark, data_dir).orders)


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest revenue."""
    return findings.insight_facts(history(spark, data_dir).priced, ["top_product"])


def weakest_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the lowest revenue."""
    return findings.insight_facts(history(spark, data_dir).priced, ["weakest_product"])


def most_discounted_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest mean discount."""
    return findings.insight_facts(
        history(spark, data_dir).priced, ["most_discounted_product"]
    )


def top_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the highest revenue and its share of the total as a whole percentage."""
    return findings.insight_facts(history(spark, data_dir).priced, ["top_region_share"])


def weakest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the lowest revenue."""
    return findings.insight_facts(history(spark, data_dir).priced, ["weakest_region"])


def fraud_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the most orders flagged as fraud."""
    return findings.insight_facts(history(spark, data_dir).orders, ["fraud_hotspot"])


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the highest revenue."""
    return findings.insight_facts(history(spark, data_dir).priced, ["peak_hour"])


def best_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of the year with the highest revenue."""
    return findings.insight_facts(history(spark, data_dir).priced, ["best_month"])
