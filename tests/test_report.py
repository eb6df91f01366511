"""Tests for the batch job and the published report."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from orderloom import (
    DataQualityError,
    Report,
    ReportNotFoundError,
    UnknownSectionError,
    build_report,
    write_report,
)
from orderloom.plans.pages import read_report_page
from orderloom.plans.report import (
    SECTION_BUILDERS,
    ReportRun,
    control_totals,
    explain_flags,
    summarize_report,
)
from orderloom.sources import report_store
from orderloom.sources.report_store import SECTION_SCHEMAS, ReportDraft, RunMetrics
from tests.support import (
    SimulatedJobFailure,
    physical_plan,
    raw_orders,
    make_clean_orders,
    stopped_before_publishing,
    values,
)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Report:
    raw_df = raw_orders(spark, {"product": 'éclair "27"\n', "category": None})
    return write_report(raw_df, str(tmp_path_factory.mktemp("report")))


def test_sections_are_utf8_json_with_explicit_nulls(published):
    text = "".join(
        part_file.read_text("utf-8")
        for part_file in Path(published.folder).glob("orders/*.json")
    )
    assert "Éclair" in text
    assert (
        json.loads(text).items()
        >= {"product": 'Éclair "27"\n', "category": None}.items()
    )


def test_null_count_ignores_strings_resembling_json_nulls(spark, tmp_path):
    # These synthetic categories deliberately resemble JSON.
    categories = [None, ":null,", 'a":null,', '{"qty":null}', "a\\", "null"]
    report = write_report(
        raw_orders(spark, *[{"category": category} for category in categories]),
        str(tmp_path),
    )
    assert values(
        report.describe().where("section = 'orders'"), "record_count", "null_values"
    ) == [(6, 1)]


def test_empty_section_preserves_schema(published):
    assert published.section("fraud_orders").isEmpty()
    assert dict(published.section("fraud_orders").dtypes)["revenue"] == "double"


def test_declared_schemas_match_operator_output(spark):
    for name, build_section in SECTION_BUILDERS.items():
        declared_schema = StructType.fromDDL(SECTION_SCHEMAS[name])
        assert (
            build_section(make_clean_orders(spark, {})).schema.simpleString()
            == declared_schema.simpleString()
        )


def test_sections_can_be_queried_in_sql(spark, published):
    published.create_views()
    query = "SELECT rank, revenue FROM report_inventory_priority JOIN report_orders USING (product)"
    assert values(spark.sql(query)) == [(1, 10.0)]


def test_missing_report_and_unknown_section_raise_different_errors(
    spark, published, tmp_path
):
    with pytest.raises(ReportNotFoundError):
        Report(spark, str(tmp_path))
    with pytest.raises(UnknownSectionError):
        published.section("profits")


def test_incomplete_report_cannot_be_published(spark, tmp_path):
    with pytest.raises(ValueError, match="without: meta"):
        ReportDraft(spark, str(tmp_path), "key").publish()


def test_readers_see_previous_report_until_interrupted_refresh_completes(
    spark, tmp_path, monkeypatch
):
    def raise_failure(_):
        raise SimulatedJobFailure

    def read_order_counts():
        return values(
            summarize_report(Report(spark, report_path)),
            "total_orders",
            "order_records",
        )

    report_path = str(tmp_path)
    refreshed_df = make_clean_orders(spark, {}, {})
    previous_report = ReportRun(make_clean_orders(spark, {}), report_path).finish()
    with monkeypatch.context() as patcher, pytest.raises(SimulatedJobFailure):
        patcher.setitem(SECTION_BUILDERS, "orders", raise_failure)
        ReportRun(refreshed_df, report_path).finish()
    assert read_order_counts() == [(1, 1)]

    # The restarted run must not rebuild completed sections.
    monkeypatch.setitem(SECTION_BUILDERS, "meta", raise_failure)
    ReportRun(refreshed_df, report_path).finish()
    assert read_order_counts() == [(2, 2)]
    assert previous_report.section("orders").count() == 1


def test_run_with_different_input_does_not_reuse_interrupted_run_sections(
    spark, tmp_path
):
    ReportRun(make_clean_orders(spark, {"revenue": 1}), str(tmp_path)).write_sections(
        ["meta"]
    )
    report = ReportRun(make_clean_orders(spark, {"revenue": 2}), str(tmp_path)).finish()
    assert values(summarize_report(report), "total_revenue") == [2.0]


def test_report_refresh_replaces_pages_and_metrics(
    spark, published, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(report_store, "_POSITIONS_PER_FOLDER", 4)
    ReportRun(make_clean_orders(spark, {}), str(tmp_path)).finish(pages=True)
    with caplog.at_level(logging.INFO, "orderloom"):
        write_report(
            raw_orders(spark, *[{}] * 15, {"unit_price": "170"}),
            str(tmp_path),
            pages=True,
        )
    report = Report(spark, str(tmp_path))
    assert {"fraud_count: 1", "mean_revenue: 20.0"} <= set(caplog.messages)
    assert report.figures == RunMetrics(
        16, 1, 20, pytest.approx(40), pytest.approx(140)
    )
    assert values(explain_flags(report), "order_id", "deviations") == [
        ("o15", pytest.approx(3.75))
    ]

    page = read_report_page(report, limit=3, offset=6)
    assert values(page, "position", "total", "order_id") == [
        (7, 16, "o06"),
        (8, 16, "o07"),
        (9, 16, "o08"),
    ]
    assert {path.split("/")[-2] for path in page.inputFiles()} == {
        "folder=1",
        "folder=2",
    }
    assert (
        "GreaterThanOrEqual(position,7), LessThanOrEqual(position,9)"
        in physical_plan(page)
    )
    assert (
        read_report_page(report, limit=5, offset=16).isEmpty()
        and read_report_page(report, limit=0).isEmpty()
    )
    with pytest.raises(ValueError, match="negative"):
        read_report_page(report, offset=-1)
    with pytest.raises(ReportNotFoundError, match="without pages"):
        read_report_page(published)


def test_strict_mode_writes_nothing_when_quality_check_fails(spark, tmp_path):
    raw_df = raw_orders(spark, {"unit_price": "-1"})
    input_path = tmp_path / "in"
    output_path = tmp_path / "out"
    raw_df.write.parquet(str(input_path))
    with pytest.raises(DataQualityError, match="price_positive"):
        build_report(spark, str(input_path), str(output_path), strict=True)
    with pytest.raises(DataQualityError, match="price_positive"):
        write_report(raw_df, str(output_path), strict=True)
    assert not output_path.exists()


def test_restarted_batch_job_matches_uninterrupted_run(spark, odd_shop, tmp_path):
    input_path = f"{odd_shop}/raw_orders.parquet"
    expected = values(
        control_totals(build_report(spark, input_path, str(tmp_path / "once")))
    )
    with stopped_before_publishing():
        build_report(spark, input_path, str(tmp_path / "twice"))
    assert (
        values(control_totals(build_report(spark, input_path, str(tmp_path / "twice"))))
        == expected
    )
    assert {path.name for path in (tmp_path / "twice").iterdir()} == {
        *(
            "quality_checks",
            "product_summary_csv",
            "report",
            "regional_map",
            "order_points",
        ),
        *("monthly_stack", "region_box_stats", "region_outliers", "heatmap_hot_cells"),
    }
