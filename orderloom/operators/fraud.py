"""Fraud threshold analysis, and rule variants that detect outliers the global threshold misses."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from orderloom.config import DEFAULT_RULES
from orderloom.functions.numbers import to_cents, ratio_if_positive
from orderloom.operators.outliers import exceeds_threshold, compute_revenue_thresholds
from orderloom.operators.summaries import drop_null_keys
from orderloom.scaling.joins import join_group_statistics
from orderloom.scaling.staging import stage

MULTIPLIER = DEFAULT_RULES.fraud_multiplier

_CLIPPING_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "order_rows": pa.int64(),
        "mean_revenue": pa.float64(),
        "std_revenue": pa.float64(),
        "threshold": pa.float64(),
        "flagged": pa.int64(),
    }
)


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def revenue_stats(orders: DataFrame, multiplier: float = MULTIPLIER) -> DataFrame:
    """Return one row with the revenue mean, standard deviation, threshold and flagged order count."""
    stats = compute_revenue_thresholds(orders, multiplier=multiplier).first()
    return orders.agg(
        count("*").alias("order_rows"),
        *[
            _double_literal(stats[name]).alias(name)
            for name in ("mean_revenue", "std_revenue", "threshold")
        ],
        count_if(exceeds_threshold(_double_literal(stats.threshold))).alias(
            "fraud_count"
        ),
    )


def product_fraud_orders(
    orders: DataFrame, multiplier: float = MULTIPLIER
) -> DataFrame:
    """Return orders that are outliers within their product, which a global threshold can miss."""
    product_orders = drop_null_keys(orders, "product").select(
        "order_id", "product", "region", "revenue", "is_fraud"
    )
    thresholds = compute_revenue_thresholds(
        product_orders, ["product"], multiplier
    ).where(col("std_revenue") > 0)
    return (
        join_group_statistics(
            product_orders, thresholds.select("product", "threshold"), ["product"]
        )
        .where(col("revenue") > col("threshold"))
        .select("order_id", "product", "region", "revenue", "threshold", "is_fraud")
    )


def point_in_time_fraud(orders: DataFrame, multiplier: float = MULTIPLIER) -> DataFrame:
    """Backtest the fraud rule, evaluating each day against a threshold computed from prior days only."""
    dated_orders = drop_null_keys(orders, "order_date").select(
        col("order_date").cast("date").alias("check_date"),
        "order_date",
        "revenue",
        "is_fraud",
    )
    return (
        join_group_statistics(
            dated_orders,
            _thresholds_before_each_day(dated_orders, multiplier),
            ["check_date"],
        )
        .groupBy("check_date")
        .agg(
            count("*").alias("order_rows"),
            F.max("history_rows").alias("history_rows"),
            F.max("threshold").alias("threshold"),
            count_if(exceeds_threshold(col("threshold"))).alias("flagged"),
            count_if("is_fraud").alias("flagged_overall"),
        )
    )


def _thresholds_before_each_day(
    dated_orders: DataFrame, multiplier: float
) -> DataFrame:
    """Compute each day's threshold from the cumulative moments of prior days.

    The unpartitioned windows process one row per date, so the date range bounds their size.
    Each day adds its own squared deviations plus a correction for its difference from the prior mean
    (Chan, Golub and LeVeque, 1979). All terms are non-negative, which avoids catastrophic cancellation.
    """
    revenue_cents = to_cents("revenue")
    daily_moments = dated_orders.groupBy("check_date").agg(
        count("*").alias("rows"),
        count(revenue_cents).cast("double").alias("n"),
        F.sum(revenue_cents).alias("total"),
        (var_pop(revenue_cents) * count(revenue_cents)).alias("squares"),
    )
    prior_days = Window.orderBy("check_date").rowsBetween(Window.unboundedPreceding, -1)
    history = daily_moments.withColumns(
        {
            "history_rows": coalesce(F.sum("rows").over(prior_days), lit(0)),
            "past_n": F.sum("n").over(prior_days),
            "past_mean": try_divide(
                F.sum("total").over(prior_days), F.sum("n").over(prior_days)
            ),
        }
    )
    n = col("n")
    past_n = col("past_n")
    past_mean = col("past_mean")
    delta = try_divide("total", n) - past_mean
    m2_increment = col("squares") + zeroifnull(
        delta * delta * try_divide(n * past_n, n + past_n)
    )
    stddev = sqrt(ratio_if_positive(F.sum(m2_increment).over(prior_days), past_n - 1))
    threshold = (past_mean + multiplier * stddev) / 100.0
    return history.select("check_date", "history_rows", threshold.alias("threshold"))


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each order's latest non-null review outcome as ``label``."""
    completed_reviews = drop_null_keys(reviews, "order_id", "confirmed")
    latest_outcome = max_by("confirmed", struct("reviewed_at", "review_id"))
    return completed_reviews.groupBy("order_id").agg(latest_outcome.alias("label"))


def with_review_labels(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label``, which is null for orders without a review outcome."""
    return join_group_statistics(orders, latest_review_labels(reviews), ["order_id"])


def threshold_sweep(
    orders: DataFrame,
    reviews: DataFrame,
    multipliers: Sequence[float] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Return each multiplier's flagged order count, and its precision and recall on reviewed orders."""
    stats = compute_revenue_thresholds(orders).first()
    mean = _double_literal(stats.mean_revenue)
    stddev = _double_literal(stats.std_revenue)
    label = col("label")

    def evaluate_multiplier(multiplier: float) -> Column:
        threshold = mean + multiplier * stddev
        is_flagged = exceeds_threshold(threshold)
        return struct(
            lit(multiplier).alias("multiplier"),
            threshold.alias("threshold"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & label).alias("true_alerts"),
            count_if(is_flagged & ~label).alias("false_alerts"),
            count_if(~is_flagged & label).alias("missed"),
        )

    true_positives = col("true_alerts")
    return (
        with_review_labels(orders.select("order_id", "order_date", "revenue"), reviews)
        .agg(array(*map(evaluate_multiplier, multipliers)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn(
            "alert_precision",
            try_divide(true_positives, true_positives + col("false_alerts")),
        )
        .withColumn(
            "alert_recall", try_divide(true_positives, true_positives + col("missed"))
        )
    )


def threshold_clipping(
    orders: DataFrame,
    multiplier: float = MULTIPLIER,
    tolerance: float = 0.002,
    max_iterations: int = 20,
) -> DataFrame:
    """Apply iterative sigma clipping to high revenues so extreme outliers cannot mask smaller ones.

    Returns one row per iteration, stopping once the fraction of rows an iteration removes is at most
    ``tolerance``. Each iteration is one aggregation over a single staged column, and its row count
    determines how many rows the previous iteration removed.
    """
    revenues = stage(drop_null_keys(orders, "revenue").select("revenue"), "revenues")
    results = []
    current_stats = compute_revenue_thresholds(revenues, multiplier=multiplier).first()
    upper_bound = math.inf
    for iteration in range(1, max_iterations + 1):
        next_stats = current_stats
        if (
            current_stats.threshold is not None
            and current_stats.threshold < upper_bound
        ):
            upper_bound = current_stats.threshold
            remaining = revenues.where(col("revenue") <= upper_bound)
            next_stats = compute_revenue_thresholds(
                remaining, multiplier=multiplier
            ).first()
        flagged_count = current_stats.order_rows - next_stats.order_rows
        results.append(
            {"round_no": iteration, **current_stats.asDict(), "flagged": flagged_count}
        )
        if flagged_count <= tolerance * current_stats.order_rows:
            break
        current_stats = next_stats
    return orders.sparkSession.createDataFrame(
        pa.Table.from_pylist(results, _CLIPPING_SCHEMA)
    )
