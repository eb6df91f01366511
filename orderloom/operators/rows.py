"""Row-level cleaning transformations and deduplication.

Numeric columns may be strings or already typed, so every transformation is idempotent and can be
applied independently, in any order. Unrelated columns pass through unchanged.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dayofmonth,
    hour,
    lit,
    month,
    octet_length,
    when,
)
from pyspark.sql.types import NumericType

from orderloom.config import DEFAULT_RULES, HOUR_EDGES, CleaningRules
from orderloom.functions.dates import hour_bin
from orderloom.functions.numbers import (
    finite,
    parse_money,
    parse_number,
    round_half_even,
)
from orderloom.functions.text import title_case
from orderloom.scaling.limits import is_estimated_large, task_rows
from orderloom.scaling.repeats import count_equal_rows
from orderloom.scaling.staging import prevent_filter_pushdown
from orderloom.schema import NUMERIC_COLUMNS


def _is_typed(orders: DataFrame, name: str) -> bool:
    return isinstance(orders.schema[name].dataType, NumericType)


def number(
    orders: DataFrame, name: str, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Parse one of the three numeric columns as a double, returning null for invalid values."""
    if _is_typed(orders, name):
        return finite(name)
    text = col(name).cast("string")
    return (
        parse_money(text, rules.currency_symbol)
        if name == "unit_price"
        else parse_number(text)
    )


def parse_numbers(
    orders: DataFrame,
    names: Sequence[str] = NUMERIC_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Parse numeric columns as doubles. Only the price may include the currency symbol."""
    return orders.withColumns({name: number(orders, name, rules) for name in names})


def count_copies(raw: DataFrame, name: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count.

    Strings are compared as is. In typed numeric columns, null, NaN and infinities are treated as equal.
    Counts are pre-aggregated within each task, so heavily duplicated rows do not cause skew.
    """
    finite_columns = {
        column: finite(column) for column in NUMERIC_COLUMNS if _is_typed(raw, column)
    }
    return count_equal_rows(raw.withColumns(finite_columns), name)


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Rows that share an order ID but differ elsewhere are kept."""
    return count_copies(raw, "_copies").drop("_copies")


def has_positive_qty(orders: DataFrame) -> Column:
    """Return a non-null predicate that is true when the quantity is a positive number."""
    return coalesce(number(orders, "qty") > 0, lit(False))


def filter_positive_qty(orders: DataFrame) -> DataFrame:
    """Parse the quantity and keep the rows where it is positive."""
    return parse_numbers(orders.where(has_positive_qty(orders)), ["qty"])


def build_spelling_lookup(raw: DataFrame) -> DataFrame | None:
    """Map frequent product names to title case, or return None if ``raw`` is too small to benefit.

    Title-casing is the most expensive per-row step, and a few names cover most rows. Only the first
    rows are sampled, to avoid a full scan; lookup misses are computed directly. The table holds at
    most 10,000 names of at most 200 bytes each, so it is always safe to broadcast.
    """
    if not is_estimated_large(raw):
        return None
    short_names = raw.select(
        when(octet_length("product") <= 200, col("product")).alias("_text")
    )
    sampled_names = short_names.limit(
        min(task_rows(raw.sparkSession), 20_000)
    ).toArrow()
    counts = sampled_names.group_by("_text").aggregate([("_text", "count")])
    frequent_names = raw.sparkSession.createDataFrame(
        counts.filter(pc.field("_text_count") > 1)
    )
    return frequent_names.select("_text", title_case(col("_text")).alias("_name"))


def normalize_product(
    orders: DataFrame, spellings: DataFrame | None = None
) -> DataFrame:
    """Title-case product names, so that "LAPTOP" and "Laptop" are the same product.

    Names in ``spellings`` (see ``build_spelling_lookup``) are looked up instead of computed.
    """
    title_cased = title_case(col("product"))
    if spellings is None:
        return orders.withColumn("product", title_cased)
    joined = orders.join(broadcast(spellings), col("product") == col("_text"), "left")
    return joined.withColumn("product", coalesce("_name", title_cased)).drop(
        "_text", "_name"
    )


def normalize_region(
    orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace exact matches of the placeholder region with the catch-all region."""
    region = col("region")
    recoded = when(region == rules.unknown_region, rules.other_region).otherwise(region)
    return orders.withColumn("region", recoded)


def null_invalid_discount(
    orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the discount and set values above the maximum to null. Negative values are kept."""
    discount = col("discount")
    valid_discount = when(discount <= rules.max_discount, discount)
    return parse_numbers(orders, ["discount"]).withColumn("discount", valid_discount)


def standardize(
    orders: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Parse numeric columns and normalize names, without dropping rows or imputing missing values."""
    return (
        parse_numbers(orders, ["qty", "unit_price"], rules)
        .transform(null_invalid_discount, rules)
        .transform(normalize_region, rules)
        .transform(normalize_product, spellings)
    )


def standardize_valid(
    orders: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Standardize orders and keep those with a positive quantity."""
    return filter_positive_qty(
        prevent_filter_pushdown(standardize(orders, rules, spellings))
    )


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue``: quantity times price, less the percentage discount, rounded to the cent."""
    net_revenue = col("qty") * col("unit_price") * (1.0 - col("discount") / 100.0)
    return orders.withColumn("revenue", round_half_even(net_revenue))


def with_calendar_parts(orders: DataFrame, *, day: bool = False) -> DataFrame:
    """Add ``order_month`` (1-12), ``order_hour`` (0-23) and, optionally, ``order_day`` (1-31)."""
    date_parts = {"order_month": month("order_date"), "order_hour": hour("order_date")}
    if day:
        date_parts["order_day"] = dayofmonth("order_date")
    return orders.withColumns(date_parts)


def with_hour_bin(orders: DataFrame, edges: Sequence[int] = HOUR_EDGES) -> DataFrame:
    """Add ``hour_bin``, the label of the order's time-of-day bin."""
    return orders.withColumn("hour_bin", hour_bin(hour("order_date"), edges))
