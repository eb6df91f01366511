"""Order-level outputs: the export table, pagination and the fraud list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    lit,
    max_by,
    min_by,
)

from orderloom.config import PAGE_SIZE
from orderloom.functions.dates import minute_text
from orderloom.functions.numbers import round_half_even, sum_money_or_zero
from orderloom.scaling.ranking import top_k_rows, with_position
from orderloom.schema import NUMERIC_COLUMNS

EXPORT_COLUMNS = (
    "order_id",
    "product",
    "category",
    "region",
    "qty",
    "unit_price",
    "discount",
    "revenue",
    "is_fraud",
    "order_month",
    "order_hour",
)


def fraud_orders(orders: DataFrame) -> DataFrame:
    """Return orders flagged as fraud, with the date formatted to minute precision."""
    order_date = minute_text(col("order_date")).alias("order_date")
    return orders.where("is_fraud").select(
        "order_id", "product", "region", "revenue", order_date
    )


def orders_export(orders: DataFrame) -> DataFrame:
    """Return all orders without ``order_date``, with numeric columns rounded to two decimals.

    Revenue was computed before rounding, so recomputing it from the exported values may not match.
    """
    rounded = {name: round_half_even(name) for name in NUMERIC_COLUMNS}
    return orders.withColumns(rounded).select(*EXPORT_COLUMNS)


def _page_order() -> list[Column]:
    return [asc_nulls_last(name) for name in EXPORT_COLUMNS]


def validate_pagination(limit: int, offset: int) -> None:
    """Raise ``ValueError`` if ``limit`` or ``offset`` is negative."""
    if limit < 0 or offset < 0:
        raise ValueError(
            f"limit and offset must not be negative, got {limit} and {offset}"
        )


def orders_page(
    exported: DataFrame, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return one page of exported orders, with each row's ``position`` and the ``total`` row count.

    Rows are sorted by all columns, so consecutive pages neither overlap nor skip rows.
    """
    validate_pagination(limit, offset)
    top_rows = top_k_rows(exported, _page_order(), offset + limit, "position")
    return slice_page(top_rows, exported.agg(count("*")).scalar(), limit, offset)


def slice_page(
    ranked: DataFrame, total_rows: Column, limit: int, offset: int
) -> DataFrame:
    """Select one page from orders that already have a ``position`` and add pagination metadata."""
    validate_pagination(limit, offset)
    return ranked.where(col("position").between(offset + 1, offset + limit)).select(
        "position",
        total_rows.cast("long").alias("total"),
        lit(offset).cast("long").alias("page_offset"),
        lit(limit).cast("int").alias("page_limit"),
        *EXPORT_COLUMNS,
    )


def number_pages(exported: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``position`` and ``page_no`` to exported orders, using the same sort order as ``orders_page``."""
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    page_no = call_function("div", col("position") - 1, lit(page_size)) + 1
    return with_position(exported, _page_order(), "position").withColumn(
        "page_no", page_no
    )


def page_index(pages: DataFrame) -> DataFrame:
    """Return the row count, first and last order ids, and revenue of each page."""
    return pages.groupBy("page_no").agg(
        count("*").cast("int").alias("row_count"),
        min_by("order_id", "position").alias("first_order_id"),
        max_by("order_id", "position").alias("last_order_id"),
        sum_money_or_zero("revenue").alias("revenue"),
    )
