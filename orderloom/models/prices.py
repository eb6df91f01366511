"""Price model that imputes missing prices more accurately than the product median.

    log price = product level + product slope * time + region effect

Fitting uses only grouped aggregations, so it scales to any catalogue size. Product slopes are shrunk
toward the pooled slope: the fewer prices a product has, the stronger the shrinkage.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    greatest,
    least,
    lit,
    log,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    unix_date,
    when,
    zeroifnull,
)

from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.quantiles import group_quantiles, overall_quantiles
from orderloom.scaling.staging import SizedTable, checkpoint

# Prices that differ from their product's median by more than this factor are treated as data entry errors.
_PLAUSIBLE_FACTOR = 3.0
# Shrinkage priors: the data needed for an effect to get half weight (rows for a region, squared years for a slope).
_REGION_PRIOR_ROWS = 10.0
_SLOPE_PRIOR_SPREAD = 1.0


@dataclass(frozen=True)
class PriceModel:
    """Fitted model parameters. ``fallback_price`` is used for unseen products and is None if there were no prices."""

    products: SizedTable
    regions: SizedTable
    common_slope: float
    fallback_price: float | None

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a positive ``predicted_price``, even for null or unseen products, regions and dates."""
        joined = lookup_join(
            lookup_join(orders, self.products, ["product"]), self.regions, ["region"]
        )
        slope = (col("_covariation") + _SLOPE_PRIOR_SPREAD * self.common_slope) / (
            col("_spread") + _SLOPE_PRIOR_SPREAD
        )
        trend = zeroifnull(slope * (_years_since_epoch() - col("_mean_years")))
        log_factor = zeroifnull("_offset") + trend + zeroifnull("_region_effect")
        bound = math.log(_PLAUSIBLE_FACTOR)
        factor = exp(least(greatest(log_factor, lit(-bound)), lit(bound)))
        base_price = coalesce("_median", lit(self.fallback_price).cast("double"))
        return joined.select(
            *orders.columns, (base_price * factor).alias("predicted_price")
        )


def _years_since_epoch() -> Column:
    return unix_date(col("order_date").cast("date")) / 365.25


def fit_price_model(orders: DataFrame) -> PriceModel:
    """Fit the model to the positive prices in standardized orders, before imputation."""
    price = col("unit_price")
    priced = orders.where(price > 0).select(
        "product", "region", "order_date", "unit_price"
    )

    def compute_product_medians() -> SizedTable:
        quantiles = group_quantiles(
            priced, ["product"], {"level": price}, [0.5], group_rows=priced.count()
        )
        return checkpoint(quantiles.selectExpr("product", "level[0] AS _median"))

    medians, (overall_median,) = run_concurrently(
        orders.sparkSession,
        [compute_product_medians, lambda: overall_quantiles(priced, price, [0.5])],
    )
    deviation = log(price) - log("_median")
    is_plausible = F.abs(deviation) < math.log(_PLAUSIBLE_FACTOR)
    deviations = lookup_join(
        drop_null_keys(priced, "product"), medians, ["product"]
    ).withColumn("_deviation", when(is_plausible, deviation))

    region_effect = F.sum("_deviation") / (count("_deviation") + _REGION_PRIOR_ROWS)
    regions = checkpoint(
        deviations.groupBy("region").agg(region_effect.alias("_region_effect"))
    )

    residual = col("_deviation") - zeroifnull("_region_effect")
    products = checkpoint(
        lookup_join(deviations, regions, ["region"])
        .withColumns({"_rest": residual, "_years": _years_since_epoch()})
        .groupBy("product")
        .agg(
            F.max("_median").alias("_median"),
            avg("_rest").alias("_offset"),
            regr_avgx("_rest", "_years").alias("_mean_years"),
            regr_sxx("_rest", "_years").alias("_spread"),
            regr_sxy("_rest", "_years").alias("_covariation"),
        )
    )
    pooled_slope = F.sum("_covariation") / (F.sum("_spread") + _SLOPE_PRIOR_SPREAD)
    return PriceModel(
        products,
        regions,
        products.frame.agg(zeroifnull(pooled_slope)).first()[0],
        overall_median,
    )


def price_model_fill(
    valid_orders: DataFrame, test_days: tuple[int, ...] = (5, 10, 15, 20, 25, 30)
) -> DataFrame:
    """Predict missing prices ("fill") and held-out prices for model evaluation ("test").

    Positive prices on the ``test_days`` of each month form the holdout set and are excluded from training.
    """
    price = col("unit_price")
    is_holdout = coalesce(dayofmonth("order_date").isin(*test_days), lit(False))
    split = when(price.isNull(), "fill").when((price > 0) & is_holdout, "test")
    candidates = valid_orders.select(
        "order_id",
        "product",
        "region",
        "order_date",
        split.alias("split"),
        price.alias("known_price"),
    )
    return fit_price_model(valid_orders.where(~is_holdout)).predict(
        drop_null_keys(candidates, "split")
    )
