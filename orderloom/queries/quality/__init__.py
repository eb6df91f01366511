"""Data quality checks and cleaning audits for historical orders."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import audit, spelling
from orderloom.operators.cleaning import valid_unfilled_orders
from orderloom.queries.inputs import history, raw_orders
from orderloom.scaling.staging import scratch_path
from orderloom.sources.outputs import save_table

# A historical extract always has at least this many duplicates and this many invalid quantities.
EXPECTED_REMOVALS = 10


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows dropped by cleaning, with the rejection reason and number of copies dropped."""
    rejected_rows = audit.rejected_orders(raw_orders(spark, data_dir))
    return save_table(
        rejected_rows, scratch_path(spark, "quarantine"), "rejected_orders"
    )


def repaired_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every imputed price and discount with its raw text and imputation source."""
    return audit.repaired_values(raw_orders(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and values repaired by each cleaning stage."""
    return audit.cleaning_audit(raw_orders(spark, data_dir))


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seven data quality rules for a cleaning run and report their violations."""
    return audit.quality_checks(history(spark, data_dir), EXPECTED_REMOVALS)


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids still duplicated after cleaning and the revenue they may double-count."""
    return audit.order_id_conflicts(history(spark, data_dir).priced)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each region's revenue and fraud depends on imputed values."""
    return audit.imputation_impact(history(spark, data_dir))


def product_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product spelling variants that remain after title-casing under canonical names."""
    return spelling.product_spelling_groups(
        valid_unfilled_orders(raw_orders(spark, data_dir))
    )
