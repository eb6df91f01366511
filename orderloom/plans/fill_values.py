"""Persistence of fill values computed from historical orders, for imputing later batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderloom.config import DEFAULT_RULES
from orderloom.operators.fills import FillValues, describe_fills
from orderloom.scaling.staging import checkpoint
from orderloom.sources.commits import CommitLog


def save_fill_values(
    fill_values: FillValues,
    path: str,
    fallback_discount: float = DEFAULT_RULES.fallback_discount,
) -> DataFrame:
    """Publish per-product fill values and the overall median price; return the saved per-product table."""
    product_fills = describe_fills(fill_values, fallback_discount)
    commit_log = CommitLog(product_fills.sparkSession, path)
    draft = commit_log.draft("fills")
    draft.write("products", product_fills)
    draft.write("overall", fill_values.overall)
    commit_log.publish(draft)
    return commit_log.read("products", product_fills.schema, [draft])


def has_fill_values(spark: SparkSession, path: str) -> bool:
    """Return whether fill values have been published at ``path``."""
    return bool(CommitLog(spark, path).commits())


def load_fill_values(spark: SparkSession, path: str) -> FillValues:
    """Load the latest published fill values."""
    latest_commit = CommitLog(spark, path).latest()
    overall = spark.read.parquet(latest_commit.part("overall"))
    medians = {
        "median_price": when(col("known_prices") > 0, col("price_fill")),
        "median_discount": when(col("known_discounts") > 0, col("discount_fill")),
    }
    product_fills = spark.read.parquet(latest_commit.part("products")).withColumns(
        medians
    )
    return FillValues(
        checkpoint(product_fills.drop("price_fill", "price_source", "discount_fill")),
        overall,
        tuple(overall.drop("overall_price").columns),
    )
