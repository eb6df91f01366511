"""Tests for reports whose order count exceeds the per-task row limit."""

from datetime import datetime
from pathlib import Path

import pytest

from orderloom.operators import exports
from orderloom.plans.pages import read_report_page
from orderloom.plans.report import (
    SECTION_BUILDERS,
    ReportRun,
    control_totals,
    explain_flags,
    summarize_report_products,
)
from orderloom.scaling.limits import TASK_ROWS_SETTING
from tests.support import make_clean_orders, settings, values
from tests.work import work_done

SMALL_TASK_SETTINGS = {TASK_ROWS_SETTING: "20"}


@pytest.fixture(scope="module")
def orders(spark):
    overrides = [
        {
            "product": f"Éclair {n % 60}",
            "revenue": n,
            "order_date": datetime(2024, 1 + n % 12, 1 + n % 7),
        }
        for n in range(120)
    ]
    return make_clean_orders(
        spark, *overrides, {"product": None}, {"revenue": 9000, "is_fraud": True}
    )


@pytest.fixture(scope="module")
def small(orders, tmp_path_factory):
    return ReportRun(orders, str(tmp_path_factory.mktemp("small"))).finish()


@pytest.fixture(scope="module")
def large(spark, orders, tmp_path_factory):
    with settings(spark, SMALL_TASK_SETTINGS):
        return ReportRun(orders, str(tmp_path_factory.mktemp("large"))).finish(
            pages=True
        )


def test_per_grain_aggregation_produces_same_sections(small, large):
    for name in SECTION_BUILDERS:
        assert values(large.section(name)) == values(small.section(name))


def test_report_run_skips_unused_aggregations(spark, orders, tmp_path):
    with settings(spark, SMALL_TASK_SETTINGS), work_done(spark) as metrics:
        ReportRun(orders, str(tmp_path)).write_sections(["orders"])
    assert metrics.rows_shuffled < 2 * orders.count()


def test_section_files_are_gzipped_and_respect_task_row_limit(small, large):
    part_files = list(Path(large.folder).glob("orders/part-*"))
    assert all(part_file.name.endswith(".json.gz") for part_file in part_files)
    rows_per_file_df = (
        large.section("orders")
        .select("_metadata.file_name")
        .groupBy("file_name")
        .count()
    )
    assert max(values(rows_per_file_df, "count")) <= 20
    assert values(large.describe()) == values(small.describe())


def test_page_read_prunes_files_outside_requested_range(orders, large):
    assert len(large.numbered_orders(61, 61).inputFiles()) == 1
    assert large.numbered_orders(61, 61).count() <= 20
    for limit, offset in [(45, 18), (50, 100), (50, 122)]:
        expected_df = exports.orders_page(exports.orders_export(orders), limit, offset)
        assert values(read_report_page(large, limit, offset)) == values(expected_df)


def test_control_totals_are_read_back_from_gzipped_sections(small, large):
    actual, expected = (
        {name: report.section(name) for name in SECTION_BUILDERS}
        for report in (large, small)
    )
    assert all(
        path.endswith(".gz")
        for section_df in actual.values()
        for path in section_df.inputFiles()
    )
    assert values(control_totals(actual)) == values(control_totals(expected))


def test_products_are_looked_up_in_gzipped_sections(small, large):
    assert all(
        path.endswith(".gz") for path in summarize_report_products(large).inputFiles()
    )
    assert values(summarize_report_products(large)) == values(
        summarize_report_products(small)
    )


def test_flags_are_explained_from_gzipped_sections(small, large):
    assert all(path.endswith(".gz") for path in explain_flags(large).inputFiles())
    assert values(explain_flags(large)) == values(explain_flags(small)) != []


def test_monthly_and_daily_revenue_are_aggregated_only_once(
    spark, orders, large, tmp_path
):
    sections = ["monthly_revenue", "daily_revenue"]
    with settings(spark, SMALL_TASK_SETTINGS):
        run = ReportRun(orders, str(tmp_path))
        for grain in ("order_month", "order_day"):
            run.rollup.by(grain)
        with work_done(spark) as metrics:
            run.write_sections(sections)
    assert metrics.rows_shuffled == 0
    for name in sections:
        assert values(large.section(name)) == values(SECTION_BUILDERS[name](orders))
