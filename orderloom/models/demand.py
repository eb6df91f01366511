"""Top-down demand forecast per product.

Most products have too few sales to estimate their own seasonality. Total shop demand is therefore
forecast first, from the same weeks of the previous year and year-over-year growth, and then
allocated to products by their recency-weighted share of units sold.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    least,
    lit,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.functions.numbers import stable_sum
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.joins import join_group_statistics
from orderloom.scaling.staging import checkpoint

# Periods in days. All are whole weeks, so that weekdays line up.
_YEAR_DAYS = 364
_QUARTER_DAYS = 91
_SHARE_HALF_LIFE_DAYS = 182


def demand_forecast(orders: DataFrame, cutoff: date, horizon: int = 28) -> DataFrame:
    """Return ``forecast_qty`` for the ``horizon`` days from ``cutoff``, per product sold before that date.

    ``recent_qty`` (the preceding period) and ``actual_qty`` (the forecast period) are included for
    comparison. The forecast uses only orders before the cutoff.
    """
    if not 0 < horizon <= _YEAR_DAYS:
        raise ValueError(f"horizon must be 1 to {_YEAR_DAYS} days, got {horizon}")
    age = col("age")
    sales = drop_null_keys(orders, "product", "qty", "order_date").select(
        "product",
        "qty",
        datediff(lit(cutoff), col("order_date").cast("date")).alias("age"),
    )

    def sum_qty(max_age: int, days: int) -> Column:
        return zeroifnull(
            stable_sum(when(age.between(max_age - days + 1, max_age), col("qty")))
        )

    # Integer weights keep the sum exact, so the forecast is bit-for-bit reproducible.
    weight = ceil(1024 * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS))
    products = checkpoint(
        sales.groupBy("product")
        .agg(
            F.max(age).alias("history_days"),
            sum_qty(horizon, horizon).alias("recent_qty"),
            sum_qty(0, horizon).alias("actual_qty"),
            sum_qty(_YEAR_DAYS, horizon).alias("season"),
            sum_qty(_QUARTER_DAYS, _QUARTER_DAYS).alias("quarter"),
            sum_qty(_YEAR_DAYS + _QUARTER_DAYS, _QUARTER_DAYS).alias(
                "quarter_a_year_ago"
            ),
            stable_sum(when(age > 0, col("qty") * weight)).alias("presence"),
        )
        .where(col("history_days") > 0)
    ).frame

    history = F.max("history_days")
    yoy_growth = when(
        history >= _YEAR_DAYS + _QUARTER_DAYS,
        try_divide(stable_sum("quarter"), stable_sum("quarter_a_year_ago")),
    )
    seasonal_forecast = when(
        history >= _YEAR_DAYS, stable_sum("season") * coalesce(yoy_growth, lit(1.0))
    )
    run_rate_forecast = (
        stable_sum("quarter") / least(history, lit(_QUARTER_DAYS)) * horizon
    )
    shop_total = coalesce(nullifzero(seasonal_forecast), run_rate_forecast)
    rate = products.agg(
        zeroifnull(try_divide(shop_total, stable_sum("presence"))).alias("rate")
    )
    forecast = (col("presence") * col("rate")).alias("forecast_qty")
    return join_group_statistics(products, rate, []).select(
        "product", "recent_qty", "actual_qty", forecast
    )
