"""Pre-aggregated totals that summaries can use in place of order-level data.

These aggregate expressions, and the summaries built on them, return the same results for cleaned
orders and for rollups. A job with many summaries therefore scans the orders only to build the rollups.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from orderloom.functions.numbers import stable_sum, sum_money
from orderloom.operators.rows import with_calendar_parts
from orderloom.scaling.limits import task_rows
from orderloom.scaling.staging import stage

GRAINS = ("region", "order_month", "order_day", "order_hour")
_AVERAGED_COLUMNS = ("revenue", "unit_price", "discount")
# The month grain includes every aggregate; the other grains include only those listed here.
_TOTALS_BY_GRAIN = {
    "region": ("_orders", "_flagged", "_known_order_id", "revenue"),
    "order_day": ("_orders", "revenue"),
    "order_hour": (
        "_orders",
        "revenue",
        "_known_revenue",
        "_least_revenue",
        "_most_revenue",
    ),
}


def _is_rolled_up(sales: DataFrame) -> bool:
    return "_orders" in sales.columns


def row_count(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts orders."""
    return F.sum("_orders") if _is_rolled_up(sales) else count("*")


def fraud_count(sales: DataFrame) -> Column:
    """Return an aggregate expression that counts orders flagged as fraud."""
    return F.sum("_flagged") if _is_rolled_up(sales) else count_if("is_fraud")


def non_null_weight(sales: DataFrame, col_name: str) -> Column:
    """Return the number of orders with a non-null ``col_name`` that each row represents."""
    return (
        col(f"_known_{col_name}")
        if _is_rolled_up(sales)
        else isnotnull(col_name).cast("long")
    )


def mean(sales: DataFrame, col_name: str) -> Column:
    """Return an aggregate expression for the order-level ``stable_mean`` of revenue, unit price or discount."""
    min_col, max_col = (
        (f"_least_{col_name}", f"_most_{col_name}")
        if _is_rolled_up(sales)
        else (col_name, col_name)
    )
    unclamped_mean = try_divide(
        stable_sum(col_name), F.sum(non_null_weight(sales, col_name))
    )
    return least(greatest(unclamped_mean, F.min(min_col)), F.max(max_col))


def totals(sales: DataFrame) -> list[Column]:
    """Return all aggregate expressions needed to roll up orders or re-aggregate an existing rollup."""
    return _alias_aggregates(_totals_by_name(sales))


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _totals_by_name(sales: DataFrame) -> dict[str, Column]:
    aggregates = {
        "_orders": row_count(sales),
        "_flagged": fraud_count(sales),
        "_known_order_id": F.sum(non_null_weight(sales, "order_id")),
        "revenue": sum_money("revenue"),
        **{name: stable_sum(name) for name in ("qty", "unit_price", "discount")},
    }
    for name in _AVERAGED_COLUMNS:
        aggregates[f"_known_{name}"] = F.sum(non_null_weight(sales, name))
        for bound_col, agg_fn in ((f"_least_{name}", F.min), (f"_most_{name}", F.max)):
            aggregates[bound_col] = agg_fn(bound_col if _is_rolled_up(sales) else name)
    return aggregates


class Rollup:
    """Per-product totals by region, month, day and hour, plus any extra per-grain aggregates in ``further``.

    If all ``order_count`` orders fit in one task, a single scan computes every grain. On larger inputs, the
    long tail of products would load each task with four wide rows per order. Each grain is then computed
    separately on first access, with only the aggregates it needs.
    """

    def __init__(
        self, orders: DataFrame, order_count: int, **further: Mapping[str, Column]
    ):
        all_aggregates = _totals_by_name(orders)
        self._orders = with_calendar_parts(orders, day=True)
        self._aggregates = {
            grain: {
                name: all_aggregates[name]
                for name in _TOTALS_BY_GRAIN.get(grain, all_aggregates)
            }
            for grain in GRAINS
        }
        for grain, aggregates in further.items():
            self._aggregates[grain].update(aggregates)
        self._locks = {grain: Lock() for grain in GRAINS}
        self._saved = (
            self._all_grains() if order_count <= task_rows(orders.sparkSession) else {}
        )

    def _all_grains(self) -> dict[str, DataFrame]:
        grain = coalesce(*[when(grouping(name) == 0, name) for name in GRAINS])
        grouped = self._orders.groupingSets(
            [["product", name] for name in GRAINS], "product", *GRAINS
        )
        aggregates = {
            name: expr
            for grain_aggs in self._aggregates.values()
            for name, expr in grain_aggs.items()
        }
        all_totals = grouped.agg(*_alias_aggregates(aggregates), grain.alias("_grain"))
        staged = stage(
            all_totals.hint("rebalance", "_grain"), "rollup", partition_by=["_grain"]
        )
        return {name: staged.where(col("_grain") == name) for name in GRAINS}

    def by(self, grain: str) -> DataFrame:
        """Return totals by product and one of ``GRAINS``. Null keys are included, so no order is dropped."""
        aggregates = self._aggregates[grain]
        with self._locks[grain]:
            if grain not in self._saved:
                grouped = self._orders.groupBy("product", grain)
                self._saved[grain] = stage(
                    grouped.agg(*_alias_aggregates(aggregates)), "rollup"
                )
        return self._saved[grain].select("product", grain, *aggregates)

    def by_each(self, keys: Sequence[str]) -> DataFrame:
        """Union the totals for each key. Each row populates only the key column named in ``_grouped_by``."""

        def get_key_totals(key: str) -> DataFrame:
            grain, unused_col = (
                ("order_month", "order_month") if key == "product" else (key, "product")
            )
            return self.by(grain).drop(unused_col).withColumn("_grouped_by", lit(key))

        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            map(get_key_totals, keys),
        )
