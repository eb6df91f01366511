"""Fraud detection rule: flag revenue more than ``multiplier`` standard deviations above the mean."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stddev_samp, var_pop

from orderloom.config import DEFAULT_RULES
from orderloom.functions.numbers import to_cents, stable_mean
from orderloom.scaling.joins import join_group_statistics


def compute_revenue_thresholds(
    orders: DataFrame,
    by: Sequence[str] = (),
    multiplier: float = DEFAULT_RULES.fraud_multiplier,
) -> DataFrame:
    """Compute ``order_rows``, ``mean_revenue``, the sample ``std_revenue`` and ``threshold`` per group."""
    moments = orders.groupBy(*by).agg(
        F.count("*").alias("order_rows"),
        stable_mean("revenue").alias("mean_revenue"),
        stddev_samp("revenue").alias("std_revenue"),
    )
    threshold = col("mean_revenue") + multiplier * col("std_revenue")
    return moments.withColumn("threshold", threshold)


def exceeds_threshold(threshold: Column) -> Column:
    """Return whether revenue is strictly above the threshold, or false if either is null."""
    return coalesce(col("revenue") > threshold, lit(False))


def flag_fraud(
    orders: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_fraud`` using the global threshold, or per-group thresholds if ``by`` is set."""
    joined = join_group_statistics(
        orders, thresholds.select(*by, col("threshold").alias("_threshold")), by
    )
    return joined.withColumn("is_fraud", exceeds_threshold(col("_threshold"))).drop(
        "_threshold"
    )


@dataclass(frozen=True)
class RevenueMoments:
    """Count, sum and sum of squared deviations of revenue in cents. Merge batches with ``+``."""

    count: int = 0
    total: float = 0.0
    squares: float = 0.0

    @classmethod
    def of(cls, orders: DataFrame) -> "RevenueMoments":
        revenue_cents = to_cents("revenue")
        count, total, variance = orders.agg(
            F.count(revenue_cents), F.sum(revenue_cents), var_pop(revenue_cents)
        ).first()
        return cls(count, total, variance * count) if count else cls()

    def __add__(self, other: "RevenueMoments") -> "RevenueMoments":
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = self.total / self.count - other.total / other.count
        correction = delta * delta * self.count * other.count / count
        return RevenueMoments(
            count, self.total + other.total, self.squares + other.squares + correction
        )

    def threshold(self, multiplier: float) -> float:
        """Return the fraud threshold, or infinity if there are fewer than two revenue values."""
        if self.count < 2:
            return math.inf
        return (
            self.total / self.count
            + multiplier * math.sqrt(self.squares / (self.count - 1))
        ) / 100
