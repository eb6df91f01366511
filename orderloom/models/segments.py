"""Product segmentation by volume, price and discount."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    lit,
    log,
    sort_array,
    stddev_pop,
    struct,
)

from orderloom.config import SEED
from orderloom.functions.numbers import round_half_even, stable_mean, stable_sum
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.staging import checkpoint

_PRICE_AXIS = 1
_MIN_PARTITIONS = 8
_PRODUCTS_PER_PARTITION = 200_000


def product_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = SEED, num_runs: int = 2
) -> DataFrame:
    """Assign a ``segment``, numbered by ascending price, to each product with a positive mean price.

    Uses the best of ``num_runs`` k-means runs on standardized log volume, log price and discount.
    """
    spark = orders.sparkSession
    products = checkpoint(
        drop_null_keys(orders, "product")
        .groupBy("product")
        .agg(
            stable_sum("qty").alias("total_qty"),
            stable_mean("unit_price").alias("avg_unit_price"),
            stable_mean("discount").alias("avg_discount"),
        )
        .where(col("avg_unit_price") > 0)
    ).frame
    num_products = products.count()
    unsegmented = products.withColumn("segment", lit(1))
    if not num_products:
        return unsegmented

    # k-means samples its initial centroids per partition, so make partitioning and row order deterministic.
    features_df = checkpoint(
        products.repartition(
            _MIN_PARTITIONS + num_products // _PRODUCTS_PER_PARTITION, "product"
        )
        .sortWithinPartitions("product")
        .withColumn("position", _standardized_features(products))
    ).frame.withColumn("features", array_to_vector(col("position")))
    k = min(num_segments, features_df.select("position").distinct().count())
    if k < 2:
        return unsegmented

    estimators = [
        KMeans(k=k, initSteps=k, maxIter=100, tol=1e-3, seed=seed + n)
        for n in range(num_runs)
    ]
    models = run_concurrently(
        spark, [partial(kmeans.fit, features_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    clustered = best_model.transform(features_df)
    prices = clustered.groupBy("prediction").agg(
        avg(col("position")[_PRICE_AXIS]).alias("price")
    )
    clusters_by_price = prices.agg(
        sort_array(collect_list(struct("price", "prediction")))
    ).scalar()
    segment = array_position(clusters_by_price["prediction"], col("prediction")).cast(
        "int"
    )
    return clustered.select(*products.columns, segment.alias("segment"))


def _standardized_features(products: DataFrame) -> Column:
    """Return the three features as z-scores, rounded to remove floating-point noise from summation order."""
    features = [log("total_qty"), log("avg_unit_price"), col("avg_discount")]
    stats = products.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    standardized = [
        round_half_even((feature - mean) / stddev, 6) if stddev > 0 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array(*standardized)
