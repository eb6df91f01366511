"""Tests for the order scan counts of the main jobs and the shuffle volume of merges."""

from datetime import datetime

import pytest

from orderloom.plans.incremental_summary import IncrementalSummary
from orderloom.plans.order_tables import CurrentOrders, OrderArchive
from orderloom.queries import inputs
from orderloom.queries.catalog import QUERIES
from orderloom.scaling.limits import TASK_ROWS_SETTING
from orderloom.scaling.sieve import with_bloom_filter_flag
from orderloom.scaling.staging import checkpoint
from tests.support import (
    assert_same_table,
    expected_table,
    feed,
    make_message,
    settings,
    values,
)
from tests.work import work_done

CLUSTER_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TASK_ROWS_SETTING: "5000",
}


@pytest.fixture(scope="module")
def history(spark, shop):
    return inputs.raw_orders(spark, shop)


@pytest.mark.parametrize(
    ("name", "options", "most_scans"),
    [
        ("region_summary", {}, 5),
        ("region_summary", CLUSTER_PLAN_SETTINGS, 8),
        ("write_report_json", {}, 10),
        ("build_report", {}, 15),
    ],
)
def test_order_scan_count_is_within_limit(
    spark, shop, history, name, options, most_scans
):
    with settings(spark, options), work_done(spark) as metrics:
        result = QUERIES[name](spark, shop).toArrow()
    assert 0 < metrics.scans_of(history.count()) <= most_scans
    assert_same_table(result, expected_table(name, shop))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    batch = checkpoint(spark.range(0, 100_000, 10).selectExpr("int(id) AS id"))
    candidate_ids = values(
        with_bloom_filter_flag(spark.range(100_000), batch, ["id"]).where("_suspect"),
        "id",
    )
    assert (
        set(candidate_ids) >= set(range(0, 100_000, 10))
        and len(candidate_ids) < 10_000 + 90_000 / 30
    )


def test_upsert_shuffles_few_stored_rows_with_broadcast_disabled(
    spark, shop, history, tmp_path
):
    current = CurrentOrders(spark, str(tmp_path))
    current.initialize(history)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        current.merge(inputs.order_feed(spark, shop).where("feed_id % 10 = 0"))
        current.table.compact()
    assert metrics.rows_shuffled < history.count() / 5


def test_append_reads_only_months_in_batch(spark, history, tmp_path):
    archive = OrderArchive(spark, str(tmp_path))
    archive.initialize(history)
    with settings(spark, CLUSTER_PLAN_SETTINGS), work_done(spark) as metrics:
        archive.append(
            feed(spark, make_message(1, "a", order_date=datetime(2024, 3, 9)))
        )
    assert 0 < metrics.rows_read_by_stage.total() < history.count() / 10
    assert metrics.rows_shuffled < 100


def test_summary_refresh_scans_history_at_most_three_times(
    spark, shop, history, tmp_path
):
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.add_batch("history", history)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        summary.add_batch("feed", inputs.order_feed(spark, shop))
    assert metrics.scans_of(history.count()) <= 3
    assert_same_table(
        summary.summary().toArrow(), expected_table("incremental_product_summary", shop)
    )
