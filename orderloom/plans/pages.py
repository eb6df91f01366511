"""Store exported orders in page order so that a page at any offset can be read directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderloom.config import PAGE_SIZE
from orderloom.operators import exports
from orderloom.sources.outputs import save_table
from orderloom.sources.report_store import Report

_TABLE = "order_pages"


def save_pages(
    exported_orders: DataFrame, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Save every exported order with its position and page number, and return the page index."""
    return exports.page_index(
        save_table(exports.number_pages(exported_orders, page_size), output_dir, _TABLE)
    )


def read_page(
    spark: SparkSession, output_dir: str, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return the same rows as ``orders_page``, reading only the row groups that contain those positions."""
    pages = spark.read.parquet(f"{output_dir}/{_TABLE}")
    return exports.slice_page(pages, pages.agg(count("*")).scalar(), limit, offset)


def read_report_page(
    report: Report, limit: int = PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Like ``read_page``, but read from a report published with pages and use its stored row count."""
    exports.validate_pagination(limit, offset)
    candidate_rows = report.numbered_orders(offset + 1, offset + limit)
    return exports.slice_page(
        candidate_rows, lit(report.figures.order_rows), limit, offset
    )
