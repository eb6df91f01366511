"""Clean files from multiple shops independently within a single job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.numbers import sum_money_or_zero
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.summaries import product_summary, top_product_by
from orderloom.schema import ORDER_COLUMNS, require_columns
from orderloom.sources.outputs import save_table


def clean_each_file(
    raw: DataFrame, output_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean each file, save its product summary and return one row of totals per file.

    The file name is an additional grouping key in every step, so a large file is still distributed
    across the cluster.
    """
    columns = ["file_name", *ORDER_COLUMNS]
    run = Cleaning(
        require_columns(raw, columns).select(*columns), by=["file_name"], rules=rules
    )
    save_table(
        product_summary(run.orders, run.by), output_dir, "file_product_summaries"
    )

    row_counts = run.stage_counts("file_name").select(
        "file_name",
        col("raw_rows").alias("loaded_rows"),
        col("final_rows").alias("clean_rows"),
    )
    totals = run.orders.groupBy("file_name").agg(
        sum_money_or_zero("revenue").alias("total_revenue"),
        count_if("is_fraud").alias("fraud_count"),
        count_if(isnull("unit_price") | (col("unit_price") <= 0)).alias("bad_prices"),
    )
    return (
        row_counts.join(totals, "file_name", "left")
        .join(top_product_by(run.priced, "file_name"), "file_name", "left")
        .fillna(0)
        .select(
            *row_counts.columns,
            "total_revenue",
            "fraud_count",
            "top_product",
            "bad_prices"
        )
    )
