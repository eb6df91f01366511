"""Stratified sampling of orders for plotting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from orderloom.config import SEED
from orderloom.functions.draws import row_hash
from orderloom.scaling.ranking import top_per_group
from orderloom.schema import all_columns

_SAMPLE_COLUMNS = ("order_id", "product", "region", "order_date", "revenue", "is_fraud")


def map_order_sample(
    orders: DataFrame, per_region: int = 200, seed: int = SEED
) -> DataFrame:
    """Return all fraud orders and up to ``per_region`` others per region, including the null region.

    ``weight`` is the number of orders a sampled row represents. Non-fraud orders are selected by the
    lowest hash of all columns; add a distinguishing column to sample duplicate orders
    independently.
    """
    non_fraud = orders.where(~col("is_fraud"))
    hashed = non_fraud.select(
        *_SAMPLE_COLUMNS, row_hash(all_columns(orders), seed).alias("_ticket")
    )
    sampled = top_per_group(hashed, ["region"], ["_ticket"], per_region)
    weights = non_fraud.groupBy(col("region").alias("_region")).agg(
        (count("*") / least(count("*"), lit(per_region))).alias("weight")
    )
    weighted = sampled.join(weights, col("region").eqNullSafe(col("_region")))
    fraud = orders.where("is_fraud").select(*_SAMPLE_COLUMNS, lit(1.0).alias("weight"))
    return fraud.unionByName(weighted.select(*_SAMPLE_COLUMNS, "weight"))
