"""Median imputation for missing prices and discounts.

A missing price uses its product's median, falling back to the overall median after product-level imputation.
A missing discount uses its product's median, falling back to a constant.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile,
    when,
    zeroifnull,
)

from orderloom.config import DEFAULT_RULES
from orderloom.scaling.joins import join_group_statistics, lookup_join
from orderloom.scaling.limits import is_estimated_large
from orderloom.scaling.quantiles import (
    build_initial_histogram,
    group_quantiles,
    small_group_median,
    overall_quantiles,
)
from orderloom.scaling.staging import (
    SizedTable,
    checkpoint,
    prevent_filter_pushdown,
    stage,
)

SOURCE_COLUMNS = ("_price_source", "_discount_source")
_MEDIAN = [0.5]
# These quantiles of the product medians give the initial search range for the overall median.
_MEDIAN_BRACKET_QUANTILES = {"_from": 0.47, "_to": 0.53}


@dataclass(frozen=True)
class FillValues:
    """Medians computed from a set of orders, used to impute those orders or later batches.

    ``products`` has one row per product and ``overall`` has one row with ``overall_price``. If ``by``
    is set, both are computed per group. ``unnamed_rows`` counts the rows with a null product.
    """

    products: SizedTable
    overall: DataFrame
    by: tuple[str, ...] = ()
    unnamed_rows: int = 0


class InitialAggregates:
    """First pass of the median computation, which also evaluates any extra ``sums``.

    Expects materialized, deduplicated, standardized orders. Only rows with a positive quantity count
    towards the medians. If the input fits in one task, this pass computes the product medians
    directly; otherwise it builds the initial histogram for the overall median.
    """

    def __init__(self, orders: DataFrame, by: Sequence[str] = (), **sums: Column):
        is_valid = col("qty") > 0
        price, discount = (
            when(is_valid, col(name)) for name in ("unit_price", "discount")
        )
        self._kept = orders.where(is_valid)
        self._by = tuple(by)
        self._small = not is_estimated_large(orders)
        counts = {
            "_kept": count_if(is_valid),
            "_unnamed": count_if(isnull("product")),
            "_unnamed_gaps": count_if(is_valid & isnull("product") & price.isNull()),
        }
        counts |= {f"_sum_{name}": expr for name, expr in sums.items()}
        count_columns = [count.alias(name) for name, count in counts.items()]
        measures = {name: zeroifnull(F.sum(name)) for name in counts}
        if self._small:
            measures["_unpriced"] = _count_unpriced_products()
            for name, quantile in _MEDIAN_BRACKET_QUANTILES.items():
                measures[name] = percentile("median_price", quantile, col("_kept"))
            first_pass = orders.groupBy(*by, "product").agg(
                F.count(price).alias("known_prices"),
                count_if(is_valid & price.isNull()).alias("missing_prices"),
                small_group_median(price).alias("median_price"),
                F.count(discount).alias("known_discounts"),
                small_group_median(discount).alias("median_discount"),
                *count_columns,
            )
        else:
            first_pass = build_initial_histogram(orders, price, lit(1), *count_columns)
        self._first = checkpoint(first_pass, **measures)
        self._kept_rows = self._first.measures["_kept"]
        self.sums: dict[str, int] = {
            name: self._first.measures[f"_sum_{name}"] for name in sums
        }

    @cached_property
    def needs_overall_price(self) -> bool:
        """Whether any order has a missing price and no product median to impute it with."""
        return bool(
            self._first.measures["_unnamed_gaps"]
            or self._product_medians.measures["_unpriced"]
        )

    def product_fills(self) -> FillValues:
        """Return only the product medians, skipping the passes needed for the overall median."""
        products = self._product_medians
        overall_template = products.frame.select(
            *self._by, col("median_price").alias("overall_price")
        )
        return FillValues(
            products,
            overall_template.limit(0),
            self._by,
            self._first.measures["_unnamed"],
        )

    def fills(self) -> FillValues:
        """Compute the exact product and overall medians."""
        by, products = self._by, self._product_medians
        # Weight each product median by its missing-price count to avoid building the imputed column.
        imputed_prices = products.frame.selectExpr(
            *by, "median_price AS unit_price", "missing_prices AS _times"
        )
        prices = self._kept.select(*by, "unit_price", lit(1).alias("_times")).union(
            imputed_prices
        )
        price = col("unit_price")
        weight = col("_times")
        if by:
            row_count = self._kept_rows
            medians = group_quantiles(
                prices,
                by,
                {"price": price},
                _MEDIAN,
                weight=weight,
                group_rows=row_count,
            )
            overall = medians.selectExpr(*by, "price[0] AS overall_price")
        else:
            bounds = [
                bound
                for bound in map(self._first.measures.get, _MEDIAN_BRACKET_QUANTILES)
                if bound is not None
            ]
            histograms = (
                []
                if self._small
                else [
                    self._first.frame,
                    build_initial_histogram(imputed_prices, price, weight),
                ]
            )
            median = overall_quantiles(
                prices, price, _MEDIAN, weight, counted=histograms, likely=bounds
            )
            median_table = pa.table({"overall_price": pa.array(median, pa.float64())})
            overall = prices.sparkSession.createDataFrame(median_table)
        return FillValues(products, overall, by, self._first.measures["_unnamed"])

    @cached_property
    def _product_medians(self) -> SizedTable:
        """Exact median price and discount per product, with non-null and missing value counts."""
        keys = [*self._by, "product"]
        if self._small:
            valid_products = (
                self._first.frame.where("_kept > 0")
                .dropna(subset=keys)
                .drop(*self._first.measures)
            )
            return replace(self._first, frame=valid_products)
        # Add a missing-price indicator as a third column so that the same pass counts the nulls.
        columns = {
            "price": col("unit_price"),
            "discount": col("discount"),
            "gap": when(isnull("unit_price"), 0),
        }
        row_count = self._kept_rows
        medians = group_quantiles(
            self._kept, keys, columns, _MEDIAN, group_rows=row_count, long_tail=True
        )
        return checkpoint(
            medians.selectExpr(
                *keys,
                "price_count AS known_prices",
                "gap_count AS missing_prices",
                "price[0] AS median_price",
                "discount_count AS known_discounts",
                "discount[0] AS median_discount",
            ),
            _unpriced=_count_unpriced_products(),
        )


def _count_unpriced_products() -> Column:
    return count_if((col("known_prices") == 0) & (col("missing_prices") > 0))


def fill_missing_values(
    valid_orders: DataFrame,
    fills: FillValues,
    fallback_discount: float = DEFAULT_RULES.fallback_discount,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Impute prices and discounts. ``SOURCE_COLUMNS`` record each fill's source, or null if not imputed."""
    keys = [*fills.by, "product"]
    medians = fills.products.select(
        *keys,
        col("median_price").alias("_price"),
        col("median_discount").alias("_discount"),
    )
    overall = fills.overall.withColumnRenamed("overall_price", "_overall")

    def get_fill_source(value_col: str, median_col: str, fallback_label: str) -> Column:
        source = when(isnotnull(median_col), "product_median").otherwise(fallback_label)
        return when(isnull(value_col), source)

    discount_fallback_label = "zero" if fallback_discount == 0 else "fallback"
    filled_columns = {
        "_price_source": get_fill_source("unit_price", "_price", "overall_median"),
        "_discount_source": get_fill_source(
            "discount", "_discount", discount_fallback_label
        ),
        "unit_price": coalesce("unit_price", "_price", "_overall"),
        "discount": coalesce("discount", "_discount", lit(fallback_discount)),
    }
    joined = join_group_statistics(
        lookup_join(valid_orders, medians, keys, sizes=key_counts), overall, fills.by
    )
    return joined.withColumns(filled_columns).drop("_price", "_discount", "_overall")


def _has_missing_value() -> Column:
    return isnull("unit_price") | isnull("discount")


def fill_batch(
    valid_orders: DataFrame,
    fills: FillValues,
    fallback_discount: float = DEFAULT_RULES.fallback_discount,
) -> DataFrame:
    """Apply ``fill_missing_values`` to a small batch, using medians from a larger dataset.

    If the product medians are too large to broadcast, a semi join first filters them to the products
    the batch needs, to avoid shuffling the full table.
    """
    if not fills.products.broadcastable:
        keys = [*fills.by, "product"]
        required_keys = checkpoint(
            valid_orders.where(_has_missing_value()).select(*keys).distinct()
        )
        fills = replace(
            fills,
            products=checkpoint(
                lookup_join(fills.products.frame, required_keys, keys, "semi")
            ),
        )
    return fill_missing_values(valid_orders, fills, fallback_discount)


def fill_table(
    valid_orders: DataFrame,
    fills: FillValues,
    fallback_discount: float = DEFAULT_RULES.fallback_discount,
) -> DataFrame:
    """Apply ``fill_missing_values`` to the materialized table that ``fills`` was computed from.

    Use this when the result will be read several times. If the product medians are too large to
    broadcast, only rows with missing values are shuffled for the join, and only once.
    """
    if fills.products.broadcastable:
        return fill_missing_values(valid_orders, fills, fallback_discount)
    key_counts = None if fills.by else _count_missing_per_product(fills)
    # Hide the filter from the optimizer, or Spark would rescan the orders to build a Bloom filter for the join.
    incomplete_orders = prevent_filter_pushdown(
        valid_orders.where(_has_missing_value())
    )
    imputed_orders = stage(
        fill_missing_values(incomplete_orders, fills, fallback_discount, key_counts),
        "filled",
    )
    null_sources = dict.fromkeys(SOURCE_COLUMNS, lit(None).cast("string"))
    return imputed_orders.unionByName(
        valid_orders.where(~_has_missing_value()).withColumns(null_sources)
    )


def _count_missing_per_product(fills: FillValues) -> DataFrame:
    """Count missing prices and discounts per product, and append the count of null-product rows."""
    missing_discounts = (
        col("known_prices") + col("missing_prices") - col("known_discounts")
    )
    missing_count = col("missing_prices") + missing_discounts
    product_counts = fills.products.frame.select(
        "product", missing_count.alias("count")
    )
    one_row = product_counts.sparkSession.range(1, numPartitions=1)
    return product_counts.union(one_row.select(lit(None), lit(fills.unnamed_rows)))


def describe_fills(
    fills: FillValues, fallback_discount: float = DEFAULT_RULES.fallback_discount
) -> DataFrame:
    """Return each product's price and discount fill values, with the price source and value counts."""
    return join_group_statistics(fills.products.frame, fills.overall, fills.by).select(
        *fills.by,
        "product",
        "known_prices",
        "missing_prices",
        coalesce("median_price", "overall_price").alias("price_fill"),
        when(isnull("median_price"), "overall")
        .otherwise("product")
        .alias("price_source"),
        "known_discounts",
        coalesce("median_discount", lit(fallback_discount)).alias("discount_fill"),
    )
