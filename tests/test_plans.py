"""Check physical plans for performance regressions that would go unnoticed on small datasets."""

import re

import pytest
from pyspark.sql.functions import col

from orderloom.operators import (
    charts,
    exports,
    insights,
    inventory,
    sampling,
    summaries,
)
from orderloom.operators.merging import upsert
from orderloom.plans.pages import read_page, save_pages
from orderloom.queries import inputs, learning
from orderloom.queries.catalog import QUERIES
from orderloom.sources.monthly_orders import MonthlyOrders
from tests.support import physical_plan, settings, values

pytestmark = pytest.mark.usefixtures("shared_cleaning")


@pytest.fixture
def orders(spark, odd_shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield inputs.history(spark, odd_shop).orders


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_clean_orders_use_single_scan_and_no_shuffle(orders):
    plan = physical_plan(orders)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)


def test_summary_uses_column_pruning_and_partial_aggregation(orders):
    plan = physical_plan(summaries.revenue_by(orders, "region"))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert sorted(columns) == ["discount", "product", "qty", "region", "unit_price"]
    assert (
        "IsNotNull(region)" in plan
        and "partial_sum" in plan
        and count_shuffles(plan) == 1
    )


@pytest.mark.parametrize(
    "operator", [insights.insights, summaries.revenue_cube, charts.monthly_pivot]
)
def test_multiple_groupings_share_single_scan(orders, operator):
    assert physical_plan(operator(orders)).count("FileScan") == 1


@pytest.mark.parametrize(
    "operator",
    [
        inventory.regional_restock_priority,
        summaries.top_products_by_category,
        sampling.map_order_sample,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(orders, operator):
    assert re.search(r"WindowGroupLimit .*Partial", physical_plan(operator(orders)))


def test_shallow_pagination_avoids_global_sort(orders):
    plan = physical_plan(exports.orders_page(exports.orders_export(orders)))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_deep_pagination_pushes_position_filter_down_to_saved_pages(
    spark, orders, tmp_path
):
    export_df = exports.orders_export(orders)
    save_pages(export_df, str(tmp_path))
    page_df = read_page(spark, str(tmp_path), limit=20, offset=400)
    assert (
        "GreaterThanOrEqual(position,401), LessThanOrEqual(position,420)"
        in physical_plan(page_df)
    )
    assert values(page_df) == values(exports.orders_page(export_df, 20, 400)) != []


@pytest.mark.parametrize(
    "operator", [inventory.inventory_priority, exports.number_pages]
)
def test_global_rankings_avoid_single_partition(orders, operator):
    assert "SinglePartition" not in physical_plan(operator(orders))


def test_filter_does_not_recompute_title_case(spark, odd_shop):
    assert (
        physical_plan(learning.discount_response(spark, odd_shop)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_upsert_does_not_shuffle_existing_orders(spark, odd_shop):
    merged_df = upsert(
        inputs.raw_orders(spark, odd_shop), inputs.order_feed(spark, odd_shop)
    )
    assert re.search(r"BroadcastHashJoin .*LeftAnti", physical_plan(merged_df))


def test_month_filter_uses_partition_pruning(spark, orders, tmp_path):
    store = MonthlyOrders(spark, str(tmp_path))
    store.write(orders)
    plan = physical_plan(store.read().where(col("period") == "2024-03"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-03", plan)


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "monthly_stack",
        "heatmap_hot_cells",
        "region_outliers",
        "order_points",
    ],
)
def test_statistics_are_attached_without_cross_join_or_python_udf(
    spark, odd_shop, either_plan, name
):
    plan = physical_plan(QUERIES[name](spark, odd_shop))
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)
