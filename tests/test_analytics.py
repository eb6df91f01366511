"""Tests for summaries, rankings, insights, charts and map markers against hand-computed results."""

import statistics
from datetime import date, datetime

import pytest

from orderloom.operators import (
    charts,
    exports,
    fraud,
    geo,
    insights,
    inventory,
    summaries,
    trends,
)
from orderloom.sources.tables import read_region_coords
from tests.support import (
    collect_by_key,
    collect_records,
    make_clean_orders,
    table,
    values,
)


def make_orders_with_revenues(spark, *revenues):
    return make_clean_orders(spark, *[{"revenue": revenue} for revenue in revenues])


def test_null_keys_are_excluded_from_groups_but_included_in_totals(spark):
    orders = make_clean_orders(
        spark, {}, {"order_id": None}, {"product": None, "region": None}
    )
    assert values(summaries.product_summary(orders)) == [
        ("Lamp", 20.0, 2.0, 10.0, 0, 1)
    ]
    assert values(summaries.overview(orders)) == [
        ("product", 1, "Lamp", None, None, None),
        ("region", 1, "North", None, None, None),
        ("total", 0, None, 3, 30.0, 0),
    ]


def test_summaries_aggregate_across_years_but_trend_separates_years(spark):
    days = [datetime(2023, 1, 5), datetime(2024, 1, 5), datetime(2023, 2, 5)]
    orders = make_clean_orders(
        spark,
        *[{"order_date": day, "revenue": 10 * n} for n, day in enumerate(days, 1)],
    )
    assert values(summaries.monthly_revenue(orders)) == [
        (1, "Lamp", 30.0),
        (2, "Lamp", 30.0),
    ]
    assert values(summaries.daily_revenue(orders)) == [(5, "Lamp", 60.0)]
    assert values(trends.calendar_revenue_trend(orders).drop("product")) == [
        (date(2023, 1, 1), 10.0, 0.0, 0.0, None),
        (date(2023, 2, 1), 30.0, 10.0, 0.0, 200.0),
        (date(2024, 1, 1), 20.0, 0.0, 10.0, None),
    ]


def test_restock_ranks_by_ascending_score_and_breaks_ties_by_name(spark, either_plan):
    prices = {"b": 300, "B": 300, "Cheap": 1, "Dear": 7000, "Free": 0, None: 9000}
    orders = make_clean_orders(
        spark,
        *[{"product": name, "unit_price": price} for name, price in prices.items()],
    )
    ranking = [
        (1, "Dear", 0.000143),
        (2, "B", 0.003333),
        (3, "b", 0.003333),
        (4, "Cheap", 1.0),
    ]
    assert values(inventory.inventory_priority(orders)) == ranking
    assert values(inventory.restock_top_k(orders, 2)) == ranking[:2]


def test_rolling_window_spans_calendar_days(spark):
    days = [datetime(2024, 1, 1, 23), datetime(2024, 1, 28), datetime(2024, 1, 29)]
    scores = inventory.rolling_restock_scores(
        make_clean_orders(spark, *[{"order_date": day} for day in days])
    )
    assert list(collect_by_key(scores, "score_date", "order_rows").values()) == [
        1,
        2,
        2,
    ]


def test_insight_messages(spark):
    orders = make_clean_orders(
        spark,
        {
            "product": "Phone",
            "revenue": 53,
            "order_date": datetime(2024, 3, 1, 7),
            "is_fraud": True,
        },
        {"product": "Watch", "revenue": 47, "region": "South", "discount": 20},
        {"product": None, "revenue": 100, "region": None, "order_date": None},
    )
    assert [message for *_, message in values(insights.insights(orders))] == [
        "Phone generated the highest revenue.",
        "North region contributed 26% of total sales.",
        "Most fraud occurred in North region.",
        "Peak shopping hour was 07:00.",
        "March recorded the highest monthly revenue.",
        "Investigate fraudulent transactions in North.",
        "Boost marketing for Watch.",
        "Increase inventory for Phone.",
        "Reduce discounts on Watchs.",
        "Run promotions in South.",
    ]


def test_insight_messages_without_fraud_revenue_or_dates(spark):
    (result,) = collect_records(
        insights.insight_lists(
            make_clean_orders(spark, {"revenue": 0, "order_date": None})
        )
    )
    assert result["insights"][1:] == [
        "North region contributed 0% of total sales.",
        "No fraudulent transactions were detected.",
        None,
        None,
    ]
    assert result["recommendations"][0] == "Continue regular fraud audit schedules."


def test_tie_break_selects_same_product_as_top_and_weakest(spark):
    late = datetime(2024, 10, 1, 10)
    early = datetime(2024, 9, 1, 9)
    orders = make_clean_orders(
        spark,
        {"product": "B", "order_date": early},
        {"product": "A", "order_date": late},
    )
    winners = collect_by_key(insights.insight_facts(orders), "fact", "winner")
    assert (winners["top_product"], winners["weakest_product"]) == ("A", "A")
    assert (winners["peak_hour"], winners["best_month"]) == ("09:00", "September")


def test_empty_hour_bins_are_omitted_from_report_and_zero_filled_in_chart(spark):
    orders = make_clean_orders(
        spark, {"order_date": datetime(2024, 1, 1, 3), "revenue": 12345}
    )
    assert values(summaries.hourly_heatmap(orders)) == [("Lamp", "0–8", 12345.0)]
    assert collect_by_key(
        charts.heatmap_hot_cells(orders), "hour_bin", "is_hot", "label"
    ) == {
        "0–8": (True, "₹12.3K"),
        "9–16": (False, "₹0.0K"),
        "17–23": (False, "₹0.0K"),
    }


def test_monthly_stack_includes_every_product_for_each_month_with_sales(spark):
    refund = {"product": "B", "revenue": -4, "order_date": datetime(2024, 3, 1)}
    assert values(
        charts.monthly_stack(make_clean_orders(spark, {"product": "A"}, refund))
    ) == [
        (1, "A", 10.0, 0.0, 10.0),
        (1, "B", 0.0, 10.0, 10.0),
        (3, "A", 0.0, 0.0, 0.0),
        (3, "B", -4.0, 0.0, -4.0),
    ]


def test_transposed_monthly_pivot_uses_requested_products_as_columns(spark):
    orders = make_clean_orders(
        spark, {"product": "A.1"}, {"product": "B", "order_date": datetime(2024, 3, 1)}
    )
    assert collect_records(
        charts.transposed_monthly_pivot(orders, ["A.1", "C"]).orderBy("order_month")
    ) == [
        {"order_month": 1, "A.1": 10.0, "C": 0.0},
        {"order_month": 3, "A.1": 0.0, "C": 0.0},
    ]


@pytest.mark.parametrize(
    ("revenues", "expected"),
    [
        ([1, 2, 3, 4, 100], (2, 3, 4, 1, 4, 1)),
        ([1, 1, 1, 101], (1, 1, 26, 1, 26, 1)),
        ([0.01, 0.1, 0.2, 0.3, 0.6], (0.1, 0.2, 0.3, 0.01, 0.6, 0)),
        ([7], (7, 7, 7, 7, 7, 0)),
    ],
    ids=["outlier", "whisker at the box", "on the fence", "one row"],
)
def test_box_plot_statistics(spark, revenues, expected):
    box_stats = charts.region_box_stats(make_orders_with_revenues(spark, *revenues))
    columns = ("q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")
    assert values(box_stats, *columns) == [expected]


@pytest.mark.parametrize(
    ("totals", "colors"),
    [
        ([1, 2, 3, 4, 100], ["green", "green", "orange", "red", "red"]),
        ([5, 5], ["green", "green"]),
    ],
)
def test_revenue_tier_colors(spark, totals, colors):
    regions = table(spark, "n int, total_revenue double", enumerate(totals))
    assert (
        list(collect_by_key(geo.with_tiers(regions), "n", "color").values()) == colors
    )


def test_markers_for_known_and_unmapped_regions(spark):
    orders = make_clean_orders(
        spark,
        {"revenue": 4_000_000.5, "is_fraud": True},
        {"region": "Far", "product": None},
    )
    markers = geo.region_markers(orders, read_region_coords(spark))
    assert collect_by_key(markers, "region", "lat", "lon", "radius") == {
        "Far": (20.5937, 78.9629, 5.0),
        "North": (28.6139, 77.2090, 8.000001),
    }
    assert values(markers, "label") == [
        "<b>Far</b><br>Total Revenue: ₹10<br>Top Product: <br>Fraud Orders: 0",
        "<b>North</b><br>Total Revenue: ₹4,000,000<br>Top Product: Lamp<br>Fraud Orders: 1",
    ]


def test_pagination_has_no_overlaps_or_gaps(spark, either_plan):
    ids = ["b", None, "a", "a", "c"]
    exported = exports.orders_export(
        make_clean_orders(spark, *[{"order_id": order_id} for order_id in ids])
    )
    pages = [
        values(
            exports.orders_page(exported, 2, offset), "position", "order_id", "total"
        )
        for offset in (0, 2, 4, 6)
    ]
    assert pages == [
        [(1, "a", 5), (2, "a", 5)],
        [(3, "b", 5), (4, "c", 5)],
        [(5, None, 5)],
        [],
    ]
    assert values(exports.page_index(exports.number_pages(exported, 2))) == [
        (1, 2, "a", "a", 20.0),
        (2, 2, "b", "c", 20.0),
        (3, 1, None, None, 10.0),
    ]


def test_zero_limit_or_out_of_range_offset_returns_empty_page(spark):
    exported = exports.orders_export(make_clean_orders(spark, {}))
    assert exports.orders_page(exported, limit=0).isEmpty()
    assert exports.orders_page(exported, offset=10**12).isEmpty()


@pytest.mark.parametrize("arguments", [{"limit": -1}, {"offset": -1}])
def test_rejects_negative_limit_or_offset(spark, arguments):
    with pytest.raises(ValueError, match="negative"):
        exports.orders_page(make_clean_orders(spark, {}), **arguments)


def test_point_in_time_fraud_threshold_uses_only_prior_days(spark):
    revenues_by_day = {
        1: [1e9 + 1],
        2: [1e9 + 2, 1e9 + 4],
        5: [1e9 + 6, 1e9 + 8],
        6: [1e9],
    }
    rows = [
        {"order_date": datetime(2024, 1, day), "revenue": revenue}
        for day, revenues in revenues_by_day.items()
        for revenue in revenues
    ]
    results = collect_records(
        fraud.point_in_time_fraud(make_clean_orders(spark, *rows)).orderBy("check_date")
    )

    def expected_threshold(count):
        prior_revenues = [row["revenue"] for row in rows[:count]]
        return pytest.approx(
            statistics.mean(prior_revenues) + 3 * statistics.stdev(prior_revenues),
            abs=1e-5,
        )

    assert [day["threshold"] for day in results] == [
        None,
        None,
        expected_threshold(3),
        expected_threshold(5),
    ]
    assert [day["flagged"] for day in results] == [0, 0, 1, 0]


def test_iterative_clipping_detects_masked_outliers(spark):
    rounds = fraud.threshold_clipping(
        make_orders_with_revenues(spark, *[10] * 20, 1000, 10**7)
    )
    assert values(rounds, "round_no", "order_rows", "flagged") == [
        (1, 22, 1),
        (2, 21, 1),
        (3, 20, 0),
    ]


def test_review_labels_use_latest_non_null_decision(spark):
    day1 = datetime(2024, 1, 1)
    day2 = datetime(2024, 1, 2)
    reviews = table(
        spark,
        "review_id long, order_id string, reviewed_at timestamp_ntz, confirmed boolean",
        [
            *[(9, "a", day1, False), (2, "a", day2, True)],
            *[(3, "b", day1, True), (4, "b", day1, False), (5, "b", day2, None)],
            (6, "c", day1, None),
        ],
    )
    assert values(fraud.latest_review_labels(reviews)) == [("a", True), ("b", False)]
