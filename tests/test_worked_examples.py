"""Tests against hand-computed results, to catch bugs shared by a query and its reference SQL."""

from datetime import datetime

import pytest

from orderloom.operators import (
    audit,
    charts,
    fraud,
    insights,
    inventory,
    merging,
    summaries,
    trends,
)
from orderloom.operators.cleaning import Cleaning, clean_orders
from orderloom.plans.consolidation import Delivery, consolidate
from orderloom.plans.fraud_scoring import FraudScorer
from orderloom.schema import TYPED_ORDER_SCHEMA
from orderloom.streaming import messages, orders
from orderloom.streaming.feed import read_feed
from orderloom.streaming.net_sales import NetSalesStream
from tests.support import (
    collect_by_key,
    feed,
    make_message,
    raw_orders,
    make_clean_orders,
    table,
    values,
)

MARCH_EVENING = datetime(2024, 3, 1, 20)
REVIEW_SCHEMA = (
    "review_id long, order_id string, reviewed_at timestamp_ntz, confirmed boolean"
)


@pytest.fixture(scope="module")
def few_sales(spark):
    return make_clean_orders(
        spark,
        {"revenue": 10},
        {"revenue": 30, "is_fraud": True, "order_id": None},
        {"product": "Desk", "revenue": 50, "order_date": MARCH_EVENING},
        {"product": "Desk", "revenue": 8, "region": "South"},
        {"product": None, "revenue": 2, "region": None, "order_date": None},
    )


def test_revenue_cube(few_sales):
    assert values(summaries.revenue_cube(few_sales, ["product", "region"])) == [
        ("all", None, None, 100, 4, 1),
        ("product", "Desk", None, 58, 2, 0),
        ("product", "Lamp", None, 40, 1, 1),
        ("product,region", "Desk", "North", 50, 1, 0),
        ("product,region", "Desk", "South", 8, 1, 0),
        ("product,region", "Lamp", "North", 40, 1, 1),
        ("region", None, "North", 90, 2, 1),
        ("region", None, "South", 8, 1, 0),
    ]


def test_regional_insights(few_sales):
    assert values(insights.regional_insights(few_sales)) == [
        ("North", "Desk", "Lamp", 20, 3, 1, 90),
        ("South", "Desk", "Desk", 12, 1, 0, 8),
    ]


def test_regional_restock_priority(few_sales):
    assert values(inventory.regional_restock_priority(few_sales)) == [
        ("North", 1, "Desk", 1 / 50),
        ("North", 2, "Lamp", 2 / 20),
        ("South", 1, "Desk", 1 / 8),
    ]


def test_top_products_by_category(few_sales):
    assert values(summaries.top_products_by_category(few_sales, k=1)) == [
        ("North", "Home", 1, "Desk", 50, 90),
        ("South", "Home", 1, "Desk", 8, 8),
    ]


def test_monthly_product_chart(few_sales):
    assert values(
        charts.monthly_product_chart(
            few_sales, [*charts.get_best_selling_products(few_sales, 1), None]
        )
    ) == [
        (1, "M1", "Desk", None, 8, 0, 40, 48, "₹0.0M"),
        (3, "M3", "Desk", None, 50, 0, 0, 50, "₹0.0M"),
    ]


def test_region_outliers(spark):
    # The quartiles are 11 and 13, so the IQR fences are 8 and 16.
    orders_df = make_clean_orders(
        spark, *[{"revenue": x, "is_fraud": x == 12} for x in (8, 11, 12, 13, 16.01)]
    )
    outliers_df = charts.region_outliers(orders_df, charts.region_box_stats(orders_df))
    assert values(outliers_df, "revenue", "is_outlier", "is_fraud") == [
        (12, False, True),
        (16.01, True, False),
    ]


@pytest.fixture(scope="module")
def one_outlier(spark):
    """Return orders whose revenue has a mean of 20 and a standard deviation of 40."""
    return make_clean_orders(spark, *[{}] * 15, {"revenue": 170})


def test_product_fraud_orders(spark, one_outlier):
    orders_df = one_outlier.union(
        make_clean_orders(spark, *[{"product": "Desk", "revenue": 9000}] * 2)
    )
    flagged_df = fraud.product_fraud_orders(orders_df)
    assert values(flagged_df, "order_id", "threshold") == [("o15", pytest.approx(140))]


def test_fraud_threshold_sweep(spark, one_outlier):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 2, 2)
    reviews = [(1, "o15", early, False), (2, "o15", late, True)]
    reviews += [(3, "o00", early, True), (4, "o01", late, False)]
    sweep_df = fraud.threshold_sweep(
        one_outlier, table(spark, REVIEW_SCHEMA, reviews), [3.0, 4.0]
    )
    metrics = collect_by_key(
        sweep_df, "multiplier", "flagged", "alert_precision", "alert_recall"
    )
    assert metrics == {3: (1, 1, 0.5), 4: (0, None, 0)}


def test_imputation_impact(spark):
    half_off = {"discount": "50"}
    cleaning = Cleaning(
        raw_orders(spark, half_off, half_off | {"unit_price": None}, {"discount": None})
    )
    expected = [
        ("North", imputed_field, 1, 0, 5, 1 / 3)
        for imputed_field in ("discount", "none", "price")
    ]
    assert values(audit.imputation_impact(cleaning)) == expected


def test_report_changes(spark):
    stored_df = raw_orders(
        spark, {}, {"product": "Desk"}, {"product": "Rug", "qty": "2"}
    )
    merged_df = merging.upsert(
        stored_df,
        feed(
            spark,
            make_message(1, "o00", qty="3"),
            make_message(2, "o01", product="Fan"),
        ),
    )
    before_df, after_df = (
        trends.rank_products(clean_orders(raw_df)) for raw_df in (stored_df, merged_df)
    )
    changes_df = trends.compare_rankings(before_df, after_df)
    assert values(changes_df) == [
        ("Desk", "gone", 10, None, 0, None, 1, None),
        ("Fan", "new", None, 10, None, 0, None, 1),
        ("Lamp", "changed", 10, 30, 0, 0, 2, 3),
        ("Rug", "same", 20, 20, 0, 0, 3, 2),
    ]


def test_consolidation_deduplicates_only_within_each_source(spark, tmp_path):
    text_df = raw_orders(spark, *[{"order_id": "a"}] * 2, {"qty": "0"})
    typed_rows = [
        {"order_id": "a", "qty": 1, "unit_price": None, "discount": zero}
        for zero in (0.0, -0.0, 0.0)
    ]
    typed_rows[2]["note"] = "gift"
    typed_df = raw_orders(
        spark, *typed_rows, schema=f"{TYPED_ORDER_SCHEMA}, note string"
    )
    sources = {
        "text": text_df,
        "again": text_df.limit(1),
        "typed": typed_df,
        "none": typed_df.limit(0),
    }
    summary_df = consolidate(
        {name: Delivery.of_table(df) for name, df in sources.items()}, str(tmp_path)
    )
    assert values(summary_df) == [
        ("again", 1, 0, 0, 0, 1, 0, 10),
        ("none", 0, 0, 0, 0, 0, 0, 0),
        ("text", 3, 0, 1, 1, 1, 0, 10),
        ("typed", 3, 0, 1, 0, 2, 0, 20),
    ]


@pytest.fixture(scope="module")
def history(spark):
    """Return raw Lamp orders with a median price of 10 and a fraud threshold of 140."""
    return raw_orders(spark, *[{}] * 15, {"unit_price": "170"})


INPUT_MESSAGES = [
    *[make_message(1, "a", qty="2", unit_price=None)] * 2,
    make_message(
        2, "b", product="Desk", unit_price="150", region="UNKNOWN", discount="150"
    ),
    make_message(3, "o15", qty="0", received_at=datetime(2024, 1, 7)),
    make_message(4, "o15", product="Fan", unit_price="0"),
]


def test_saved_scorer_works_without_history_or_reviews(spark, history, tmp_path):
    cleaning = Cleaning(history)
    reviews_df = table(
        spark,
        REVIEW_SCHEMA,
        [(n, f"o{n:02d}", MARCH_EVENING, n == 15) for n in range(16)],
    )
    scorer = FraudScorer.fit(cleaning, reviews_df)
    scorer.save(spark, str(tmp_path))
    scored_df = FraudScorer.load(spark, str(tmp_path)).score(
        feed(spark, *INPUT_MESSAGES[:3], make_message(9, "c"))
    )
    actual = collect_by_key(scored_df, "order_id", "revenue", "is_fraud", "score")
    assert [row[:2] for row in actual.values()] == [
        (20, False),
        (150, True),
        (10, False),
    ]
    history_scores = collect_by_key(
        scorer.model.score(cleaning.orders), "order_id", "score"
    )
    assert actual["c"][2] == history_scores["o00"] < actual["b"][2]


NOON = datetime(2024, 1, 5, 12)
ONE = datetime(2024, 1, 5, 13)
EXPECTED_STREAM_RESULTS = {
    orders.CleanOrderStream: (
        ("order_id", "region", "unit_price", "discount", "revenue"),
        [
            ("a", "North", 10, 0, 20),
            ("b", "Other", 150, 0, 150),
            ("o15", "North", 0, 0, 0),
        ],
    ),
    orders.FraudAlertStream: (
        ("order_id", "revenue", "threshold"),
        [("b", 150, pytest.approx(140))],
    ),
    orders.HourlyRevenueStream: (
        (),
        [("North", NOON, 2, 20, 0), ("Other", NOON, 1, 150, 1)],
    ),
    orders.RestockStream: (
        (),
        [(1, "Desk", 0.006667, 1, 1), (2, "Lamp", 0.927273, 17, 18)],
    ),
    NetSalesStream: ((), [("Desk", 1, 1, 150, 150), ("Lamp", 16, 17, 170, -150)]),
    messages.LatestOrderStream: (
        ("order_id", "feed_id", "first_received_at", "messages", "active"),
        [("a", 1, ONE, 1, True), ("b", 2, ONE, 1, True), ("o15", 3, ONE, 2, False)],
    ),
    messages.QualityMonitorStream: (
        (),
        [(ONE, 3, 0, 1, 1, 1, 1, 0), (datetime(2024, 1, 7), 1, 1, 0, 0, 0, 0, 1)],
    ),
}


def create_feed_stream(spark, folder, *input_messages):
    feed(spark, *input_messages).write.parquet(str(folder / "feed"))
    return read_feed(spark, str(folder / "feed"))


@pytest.mark.parametrize("job", EXPECTED_STREAM_RESULTS, ids=lambda job: job.__name__)
def test_streams(spark, history, tmp_path, job):
    columns, expected = EXPECTED_STREAM_RESULTS[job]
    stream_job = job(
        spark, str(tmp_path / "job"), *[history] * issubclass(job, orders.CleaningJob)
    )
    assert (
        values(
            stream_job.catch_up(create_feed_stream(spark, tmp_path, *INPUT_MESSAGES)),
            *columns,
        )
        == expected
    )


def test_restock_mean_excludes_null_prices(spark, tmp_path):
    job = orders.RestockStream(
        spark, str(tmp_path / "job"), raw_orders(spark, {"unit_price": None})
    )
    assert values(
        job.catch_up(create_feed_stream(spark, tmp_path, make_message(1, "a")))
    ) == [(1, "Lamp", 0.2, 2, 2)]
