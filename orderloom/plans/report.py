"""Nightly batch job that cleans orders once, then saves the summary, charts, map and JSON report."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, try_divide, zeroifnull

from orderloom.config import DEFAULT_RULES, SEED, CleaningRules
from orderloom.functions.draws import row_hash
from orderloom.functions.numbers import sum_money_or_zero
from orderloom.operators import audit, exports, insights, inventory, summaries
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.outliers import compute_revenue_thresholds
from orderloom.operators.rollup import Rollup, fraud_count
from orderloom.plans.visuals import save_charts, save_map
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.staging import checkpoint, released_afterwards
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources.outputs import save_summary_csv, save_table
from orderloom.sources.report_store import PAGES, Report, ReportDraft, RunMetrics
from orderloom.sources.tables import read_orders, read_region_coords

log = logging.getLogger(__name__)

SECTION_BUILDERS = {
    "meta": summaries.overview,
    "product_summary": summaries.product_summary,
    "region_summary": summaries.region_summary,
    "monthly_revenue": summaries.monthly_revenue,
    "daily_revenue": summaries.daily_revenue,
    "heatmap": summaries.hourly_heatmap,
    "fraud_orders": exports.fraud_orders,
    "inventory_priority": inventory.inventory_priority,
    "ai_insights": insights.insight_lists,
    "orders": exports.orders_export,
}
# The rollup grain that each summary section is derived from.
_SECTION_GRAINS = {
    "meta": "region",
    "product_summary": "order_month",
    "region_summary": "region",
    "monthly_revenue": "order_month",
    "daily_revenue": "order_day",
    "heatmap": "order_hour",
    "inventory_priority": "order_month",
}
# Sections with one record per rollup row, which need no further aggregation.
_PREAGGREGATED_SECTIONS = ("monthly_revenue", "daily_revenue")


class ReportRun:
    """Resumable writer that builds and publishes a report from clean orders.

    All summaries share one ``Rollup``, and each detail section scans the orders once. ``thresholds`` is
    the ``compute_revenue_thresholds`` result used to flag the orders and defaults to the standard rule.
    ``further`` adds aggregates to the monthly grain of ``rollup`` for the caller's own outputs.

    Sections completed by an interrupted run over the same orders are reused. Readers see the
    previous report until ``finish`` publishes the new one.
    """

    def __init__(
        self,
        orders: DataFrame,
        location: str,
        thresholds: DataFrame | None = None,
        **further: Column,
    ):
        self._orders = orders
        self._location = location
        self._thresholds = (
            compute_revenue_thresholds(orders) if thresholds is None else thresholds
        ).first()
        row_count = self._thresholds.order_rows
        # Hash before aggregating to avoid rehashing each order once per grain.
        hashed = orders.withColumn(
            "_content", row_hash([*ORDER_COLUMNS, "is_fraud"], SEED)
        )
        self.rollup = Rollup(
            hashed,
            row_count,
            region={"_digest": bit_xor("_content")},
            order_month=further,
        )

        region_totals = self.rollup.by("region")
        digest = bit_xor(
            row_hash(["product", "region", "_orders", "revenue", "_digest"], SEED)
        )
        content_key, self._flagged = region_totals.agg(
            F.hex(digest), fraud_count(region_totals)
        ).first()
        self._draft = ReportDraft(
            orders.sparkSession, location, content_key or "empty", row_count
        )

    def write_sections(self, names: Iterable[str]) -> None:
        """Write the named sections, skipping any that are already complete."""
        completed = self._draft.finished()
        details_first = sorted(names, key=_SECTION_GRAINS.__contains__)
        writes = [
            partial(self._write, name)
            for name in details_first
            if name not in completed
        ]
        run_concurrently(self._orders.sparkSession, writes)

    def finish(self, *, pages: bool = False) -> Report:
        """Write the remaining sections, run metrics and optional page table, then publish the report."""
        self.write_sections([PAGES, *SECTION_BUILDERS] if pages else SECTION_BUILDERS)
        metrics = RunMetrics(
            fraud_count=self._flagged or 0, **self._thresholds.asDict()
        )
        for name, value in asdict(metrics).items():
            log.info("%s: %s", name, value)
        self._draft.write_figures(metrics)
        self._draft.publish()
        return Report(self._orders.sparkSession, self._location)

    def _write(self, name: str) -> None:
        if name == PAGES:
            self._draft.write_pages(
                exports.number_pages(exports.orders_export(self._orders))
            )
        elif name in _PREAGGREGATED_SECTIONS:
            self._draft.write(
                name,
                summaries.select_rollup_revenue(
                    self._source_of(name), _SECTION_GRAINS[name]
                ),
            )
        else:
            self._draft.write(name, SECTION_BUILDERS[name](self._source_of(name)))

    def _source_of(self, section: str) -> DataFrame:
        if section == "ai_insights":
            return self.rollup.by_each(insights.FACT_KEYS)
        return (
            self.rollup.by(_SECTION_GRAINS[section])
            if section in _SECTION_GRAINS
            else self._orders
        )


def write_report(
    raw: DataFrame,
    location: str,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    pages: bool = False,
) -> Report:
    """Clean raw orders and publish the report. With ``strict``, nothing is written if a quality check fails."""
    with released_afterwards(raw.sparkSession):
        run = Cleaning(raw, rules=rules)
        if strict:
            audit.enforce_quality_checks(audit.quality_checks(run))
        return ReportRun(run.orders, location, run.thresholds).finish(pages=pages)


def build_report(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    *,
    coords_path: str | None = None,
    file_format: str = "parquet",
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    min_removed: int = 0,
    pages: bool = False,
) -> dict[str, DataFrame]:
    """Run the full job and return the report sections, chart tables and map layers, read back from storage.

    Quality check results and the product summary CSV are also written to ``output_dir``. With ``strict``,
    a failed check aborts the job before anything is saved. With ``pages``, the report can serve any page
    of orders directly, at the cost of a sort. The job is safe to rerun after an interruption.
    """
    coords = read_region_coords(spark, coords_path)
    with released_afterwards(spark):
        run = Cleaning(read_orders(spark, orders_path, file_format), rules=rules)
        report_run = ReportRun(
            run.orders,
            f"{output_dir}/report",
            run.thresholds,
            **audit.violation_counts(rules),
        )
        checks = audit.quality_checks(
            run, min_removed, report_run.rollup.by("order_month")
        )
        if strict:
            checks = checkpoint(checks).frame
            audit.enforce_quality_checks(checks)

        def save_report_and_csv() -> dict[str, DataFrame]:
            report = report_run.finish(pages=pages)
            save_summary_csv(report.section("product_summary"), output_dir)
            return {name: report.section(name) for name in SECTION_BUILDERS}

        sections, chart_tables, map_layers, _ = run_concurrently(
            spark,
            [
                save_report_and_csv,
                lambda: save_charts(run, output_dir, report_run.rollup),
                lambda: save_map(run.orders, coords, output_dir, report_run.rollup),
                lambda: save_table(checks, output_dir, "quality_checks"),
            ],
        )
    return sections | chart_tables | map_layers


def control_totals(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total revenue of each output for reconciliation.

    The revenue sum is null for outputs without revenue and for the heatmap, whose means are non-additive.
    """

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        revenue_columns = [
            column for column in df.columns if column in ("revenue", "total_revenue")
        ]
        revenue_sum = (
            sum_money_or_zero(revenue_columns[0])
            if revenue_columns and name != "heatmap"
            else lit(None)
        )
        return df.agg(
            lit(name).alias("section"),
            count("*").alias("row_count"),
            revenue_sum.cast("double").alias("revenue_sum"),
        )

    return reduce(
        DataFrame.union, (compute_totals(name, df) for name, df in outputs.items())
    )


def summarize_report(report: Report) -> DataFrame:
    """Return one row with the report's stated totals and its actual record counts."""

    def count_records(section: str) -> Column:
        return report.section(section).agg(count("*")).scalar()

    return (
        report.section("meta")
        .where(col("kind") == "total")
        .select(
            *("total_orders", "total_revenue", "total_fraud"),
            count_records("orders").alias("order_records"),
            count_records("fraud_orders").alias("fraud_records"),
        )
    )


def summarize_report_products(report: Report) -> DataFrame:
    """Return revenue, restock rank, fraud revenue and order counts per product, using only the saved report."""
    ranks = report.section("inventory_priority").select("product", "rank")
    fraud_revenue = summaries.revenue_by(report.section("fraud_orders"), "product")
    exported_counts = report.section("orders").groupBy("product").count()
    return (
        report.section("product_summary")
        .join(ranks, "product", "left")
        .join(fraud_revenue, "product", "left")
        .join(exported_counts, "product", "left")
        .select(
            *("product", "total_revenue", "order_count", "rank"),
            zeroifnull("revenue").alias("fraud_revenue"),
            zeroifnull("count").alias("exported_orders"),
        )
    )


def explain_flags(report: Report) -> DataFrame:
    """Return each flagged order in a saved report with its z-score and the run's revenue statistics."""
    metric_columns = {
        name: lit(getattr(report.figures, name)).cast("double")
        for name in ("mean_revenue", "std_revenue", "threshold")
    }
    flagged = report.section("orders").where("is_fraud")
    return (
        flagged.select(
            "order_id", "product", "region", "qty", "unit_price", "discount", "revenue"
        )
        .withColumns(metric_columns)
        .withColumn(
            "deviations",
            try_divide(col("revenue") - col("mean_revenue"), "std_revenue"),
        )
    )
