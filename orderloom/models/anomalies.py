"""Unsupervised anomaly scores for orders.

Orders are binned on five features, and the probability of an order is estimated from counts as

    P(region) * P(hour | region) * P(discount) * P(quantity | discount) * P(price)

where the price is relative to the product's median. Each factor's surprisal is its negative logarithm,
in bits. The score therefore rises for rare values and for rare combinations of common values, and it
decomposes into per-feature contributions that explain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log2,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

from orderloom.functions.winners import key_of_most
from orderloom.operators.fills import FillValues
from orderloom.scaling.joins import join_group_statistics, partial_broadcast_join
from orderloom.scaling.ranking import with_position
from orderloom.scaling.staging import checkpoint

# Maps each feature to the feature it is conditioned on, if any.
_CONDITIONED_ON = {
    "qty": "discount",
    "price": None,
    "discount": None,
    "hour": "region",
    "region": None,
}
_OUTPUT_COLUMNS = (
    "order_id",
    "product",
    "region",
    "order_date",
    "qty",
    "unit_price",
    "discount",
    "revenue",
)


def _feature_bins() -> dict[str, Column]:
    """Bin the features: quantities and relative prices in steps of 41%, discounts in steps of five points.

    Bins are hashed so that they share one data type, and so that nulls get a bin like any other value.
    """
    relative_price = when(
        col("unit_price") > 0, try_divide("unit_price", "_usual_price")
    )
    bins = {
        "qty": rint(2 * log2("qty")),
        "price": rint(2 * log2(relative_price)),
        "discount": rint(col("discount") / 5),
        "hour": col("order_hour"),
        "region": col("region"),
    }
    return {f"_{feature}": xxhash64(value) for feature, value in bins.items()}


def _score_combinations(binned: DataFrame) -> DataFrame:
    """Compute the count, score and main reason for each observed ``_combination`` of bins in one scan."""

    def build_factor(feature: str) -> Column:
        context = (
            col(f"_{_CONDITIONED_ON[feature]}")
            if _CONDITIONED_ON[feature]
            else lit(0).cast("long")
        )
        feature_bin = col(f"_{feature}")
        return struct(
            lit(feature).alias("trait"),
            context.alias("context"),
            feature_bin.alias("bin"),
        )

    combinations = checkpoint(
        binned.groupBy("_combination", *_feature_bins()).count()
    ).frame
    factors = combinations.select(
        "_combination", "count", inline(array(*map(build_factor, _CONDITIONED_ON)))
    )
    bin_counts = factors.groupBy("trait", "context", "bin").agg(
        F.sum("count").alias("in_bin")
    )
    context_counts = factors.groupBy("trait", "context").agg(
        F.sum("count").alias("in_context")
    )
    surprisals = bin_counts.join(context_counts, ["trait", "context"]).select(
        "trait", "context", "bin", log2(col("in_context") / col("in_bin")).alias("bits")
    )
    # Round to whole millionths so the sum is order-independent and equal scores are bit-for-bit identical.
    score = F.sum(rint(col("bits") * 1e6)) / 1e6
    return (
        join_group_statistics(factors, surprisals, ["trait", "context", "bin"])
        .groupBy("_combination", "count")
        .agg(
            score.alias("anomaly_score"),
            key_of_most(col("trait"), col("bits")).alias("main_reason"),
        )
    )


def order_anomaly_scores(orders: DataFrame, fill_values: FillValues) -> DataFrame:
    """Return every order with its ``anomaly_score``, its ``rank`` by that score and the ``main_reason``."""
    order_count = col("known_prices") + col("missing_prices")
    medians = fill_values.products.select(
        "product", "median_price", order_count.alias("count")
    )
    binned = (
        partial_broadcast_join(
            orders.select(*_OUTPUT_COLUMNS, "order_hour"), medians, ["product"]
        )
        .withColumn("_usual_price", coalesce("median_price", "unit_price"))
        .withColumns(_feature_bins())
        .withColumn("_combination", xxhash64(*_feature_bins()))
    )
    columns = (*_OUTPUT_COLUMNS, "anomaly_score", "main_reason")
    scores = checkpoint(_score_combinations(binned))
    scored = partial_broadcast_join(binned, scores, ["_combination"]).select(*columns)
    sort_order = [desc("anomaly_score"), *map(asc_nulls_last, _OUTPUT_COLUMNS)]
    return with_position(scored, sort_order, "rank").select("rank", *columns)
