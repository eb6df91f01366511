"""Consolidation of multiple sources into one cleaned order table, with row count reconciliation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.numbers import finite, sum_money_or_zero
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.summaries import product_summary
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.staging import checkpoint, stage
from orderloom.schema import (
    NUMERIC_COLUMNS,
    ORDER_COLUMNS,
    all_columns,
    require_columns,
)
from orderloom.sources.csv_lines import check_headers, parse_lines
from orderloom.sources.json_messages import parse_messages
from orderloom.sources.outputs import save_summary_csv, save_table

_QUARANTINE_SCHEMA = "source string, place string, text string, reason string"


@dataclass(frozen=True)
class Delivery:
    """A source's input records, its usable orders, and its malformed records as ``place, text, reason``."""

    delivered: DataFrame
    usable: DataFrame
    unreadable: DataFrame | None = None

    @classmethod
    def of_table(cls, orders: DataFrame) -> "Delivery":
        """Create a delivery from an order table, treating every row as usable."""
        return cls(orders, require_columns(orders))

    @classmethod
    def of_csv(cls, lines: DataFrame) -> "Delivery":
        """Create a delivery from numbered CSV lines. Every line of a rejected file is quarantined."""
        masked = _mask_quarantine_columns(
            parse_lines(lines), isnotnull("reason"), "file_name", "line_no", "line"
        )
        parsed = stage(masked, "csv-orders")
        rejected_files = check_headers(lines).where("NOT accepted")
        reasons = rejected_files.select(
            "file_name", concat(lit("missing: "), "missing_columns").alias("reason")
        )
        rejected_lines = parsed.where("reason IS NOT NULL").unionByName(
            lookup_join(lines, checkpoint(reasons), ["file_name"], "inner"),
            allowMissingColumns=True,
        )
        malformed = rejected_lines.select(
            concat_ws(":", "file_name", "line_no"), "line", "reason"
        )
        usable = parsed.where("reason IS NULL").select(*ORDER_COLUMNS)
        return cls(lines.where("line_no != 1"), usable, malformed)

    @classmethod
    def of_json(cls, messages: DataFrame) -> "Delivery":
        """Create a delivery from JSON order messages."""
        is_ok = col("status") == "ok"
        parsed = stage(
            _mask_quarantine_columns(
                parse_messages(messages), ~is_ok, "message_id", "payload"
            ),
            "json-orders",
        )
        malformed = parsed.where(~is_ok).select(
            col("message_id").cast("string"), "payload", "status"
        )
        return cls(messages, parsed.where(is_ok).select(*ORDER_COLUMNS), malformed)


def consolidate(
    deliveries: Mapping[str, Delivery],
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean all sources together and return a per-source reconciliation report.

    Rows are deduplicated only within a source; medians and the fraud threshold are shared. Writes
    ``orders``, ``quarantine`` and the product summary CSV to ``output``, overwriting previous results.
    """
    usable = reduce(
        DataFrame.union,
        (_as_text(source.usable, name) for name, source in deliveries.items()),
    )
    spark = usable.sparkSession
    cleaning = Cleaning(usable, rules=rules)
    quarantine = reduce(
        DataFrame.union,
        (
            source.unreadable.select(lit(name), "*")
            for name, source in deliveries.items()
            if source.unreadable
        ),
        spark.read.schema(_QUARANTINE_SCHEMA).parquet(),
    )
    orders, _ = run_concurrently(
        spark,
        [
            lambda: save_table(cleaning.orders.drop("_further"), output, "orders"),
            lambda: save_table(quarantine, output, "quarantine"),
        ],
    )
    save_summary_csv(product_summary(orders), output)

    input_counts = reduce(
        DataFrame.union,
        (
            source.delivered.agg(
                lit(name).alias("source"), count("*").alias("delivered")
            )
            for name, source in deliveries.items()
        ),
    )
    output_totals = orders.groupBy("source").agg(
        count("*").alias("clean_rows"),
        count_if("is_fraud").alias("fraud_count"),
        sum_money_or_zero("revenue").alias("total_revenue"),
    )
    report = input_counts.join(cleaning.stage_counts("source"), "source", "left").join(
        output_totals, "source", "left"
    )
    return report.fillna(0).select(
        "source",
        "delivered",
        (col("delivered") - col("raw_rows")).alias("unusable"),
        col("duplicates_removed").alias("duplicates"),
        col("qty_rows_removed").alias("bad_qty"),
        *output_totals.drop("source").columns,
    )


def _mask_quarantine_columns(
    parsed: DataFrame, is_malformed: Column, *names: str
) -> DataFrame:
    """Set quarantine-only columns to null on valid rows, to avoid storing each order twice."""
    return parsed.withColumns({name: when(is_malformed, col(name)) for name in names})


def _as_text(orders: DataFrame, source_name: str) -> DataFrame:
    """Convert orders to the schema shared by all sources, without changing which rows are duplicates.

    Doubles round-trip through strings losslessly, and adding 0 normalizes "-0.0" to "0.0".
    """
    typed_columns = [
        name
        for name, dtype in orders.dtypes
        if name in NUMERIC_COLUMNS and dtype != "string"
    ]
    extra_columns = all_columns(orders.drop(*ORDER_COLUMNS))
    digest = md5(to_json(struct(*extra_columns))) if extra_columns else lit("")
    stringified = orders.withColumns(
        {name: (finite(name) + 0.0).cast("string") for name in typed_columns}
    )
    return stringified.select(
        *ORDER_COLUMNS, lit(source_name).alias("source"), digest.alias("_further")
    )
