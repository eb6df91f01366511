"""Sensitivity of order quantity to discount, per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope

from orderloom.functions.numbers import stable_mean
from orderloom.operators.summaries import drop_null_keys


def discount_response(valid_orders: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of quantity on percent discount for each product.

    Expects orders before imputation, so that only observed discounts are used. A product needs at
    least ``min_rows`` observed discounts and two distinct values.
    """
    return (
        drop_null_keys(valid_orders, "product", "discount")
        .groupBy("product")
        .agg(
            count("*").alias("order_rows"),
            stable_mean("discount").alias("mean_discount"),
            regr_slope("qty", "discount").alias("slope"),
            regr_intercept("qty", "discount").alias("intercept"),
            (F.min("discount") < F.max("discount")).alias("varies"),
        )
        .where((col("order_rows") >= min_rows) & col("varies"))
        .drop("varies")
    )
