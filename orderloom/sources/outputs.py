"""Read and write job outputs, overwriting any previous version.

Each output has its own fixed subdirectory under the job's output path. Nothing else under that
path is modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, when

from orderloom.functions.text import null_to_empty

SUMMARY_CSV = "product_summary_csv"
_SUMMARY_TYPES = {
    "product": "string",
    "total_revenue": "double",
    "total_qty": "double",
    "avg_unit_price": "double",
    "fraud_count": "bigint",
    "order_count": "bigint",
}
# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_table(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a Parquet table to ``output/name`` and read it back."""
    path = f"{output}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_summary_csv(summary: DataFrame, output: str) -> DataFrame:
    """Write the product summary as CSV and read it back.

    Doubles use fixed-point notation with two decimals. Rows are sorted by product across the part
    files, taken in file name order.
    """
    columns = [
        (
            when(isnotnull(name), format_string("%.2f", name)).alias(name)
            if dtype == "double"
            else col(name)
        )
        for name, dtype in _SUMMARY_TYPES.items()
    ]
    writer = summary.select(*columns).orderBy("product").write.options(**_CSV_DIALECT)
    writer.mode("overwrite").csv(f"{output}/{SUMMARY_CSV}")
    return read_summary_csv(summary.sparkSession, output)


def read_summary_csv(spark: SparkSession, output: str) -> DataFrame:
    """Read the product summary. ``product`` is never null, so an empty field means an empty string."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SUMMARY_TYPES.items())
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", **_CSV_DIALECT
    )
    return reader.csv(f"{output}/{SUMMARY_CSV}").withColumn(
        "product", null_to_empty("product")
    )
