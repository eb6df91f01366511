"""Readers for order tables and region coordinates."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.config import STANDARD_REGIONS
from orderloom.schema import require_columns

ORDER_FORMATS = ("parquet", "orc", "csv", "json")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw orders from Parquet, ORC, CSV or JSON Lines files sharing a schema, keeping extra columns.

    For text formats, numbers stay as strings to be parsed during cleaning. A malformed record or date
    fails the job; the loaders in ``orderloom.plans.loading`` quarantine them instead.
    """
    if file_format in ("parquet", "orc"):
        return require_columns(spark.read.format(file_format).load(path))
    if file_format == "csv":
        raw = spark.read.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    elif file_format == "json":
        raw = spark.read.json(path, primitivesAsString=True, mode="FAILFAST")
    else:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {', '.join(ORDER_FORMATS)}"
        )
    return require_columns(raw).withColumn(
        "order_date", col("order_date").cast("timestamp_ntz")
    )


def read_region_coords(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``region, lat, lon`` from a Parquet table, or use the standard regions if ``path`` is None."""
    if path is not None:
        return require_columns(spark.read.parquet(path), ["region", "lat", "lon"])
    lats, lons = zip(*STANDARD_REGIONS.values())
    return spark.createDataFrame(
        pa.table({"region": list(STANDARD_REGIONS), "lat": lats, "lon": lons})
    )
