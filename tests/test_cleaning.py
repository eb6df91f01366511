"""Tests for order cleaning and data quality audits against hand-computed results."""

import logging
import math
from datetime import datetime
from unittest.mock import patch

import pytest

from orderloom import (
    Cleaning,
    CleaningRules,
    DataQualityError,
    MissingColumnsError,
    clean_orders,
)
from orderloom.operators import audit
from orderloom.operators.cleaning import valid_unfilled_orders
from orderloom.operators.fills import describe_fills, fill_missing_values
from orderloom.plans.fill_values import load_fill_values, save_fill_values
from orderloom.queries.inputs import raw_orders as stored_orders
from orderloom.schema import RAW_ORDER_SCHEMA, TYPED_ORDER_SCHEMA
from tests.support import (
    collect_by_id,
    collect_by_key,
    raw_orders,
    collect_records,
    values,
)
from tests.work import work_done


def priced(product, *prices):
    return [
        {"product": product, "unit_price": price and str(price)} for price in prices
    ]


def test_cleans_single_order_end_to_end(spark):
    dirty_row = {
        "product": "wi-fi LAMP",
        "qty": " 3 ",
        "unit_price": "₹19.99",
        "region": "UNKNOWN",
    }
    assert collect_records(
        clean_orders(raw_orders(spark, dirty_row | {"discount": "12.5"}))
    ) == [
        {
            "order_id": "o00",
            "product": "Wi-Fi Lamp",
            "category": "Home",
            "qty": 3.0,
            "unit_price": 19.99,
            "discount": 12.5,
            "region": "Other",
            "order_date": datetime(2024, 1, 5, 12),
            "revenue": 52.47,
            "is_fraud": False,
            "order_month": 1,
            "order_hour": 12,
        }
    ]


def test_error_lists_missing_columns(spark):
    incomplete_df = (
        raw_orders(spark, {}).drop("qty").withColumnRenamed("region", "Region")
    )
    with pytest.raises(MissingColumnsError, match="qty, region"):
        clean_orders(incomplete_df)


def test_deduplicates_before_normalization(spark):
    row = {"order_id": None, "category": None}
    raw_df = raw_orders(
        spark, row, row, row | {"product": "LAMP"}, row | {"qty": "1.0"}
    )
    assert (
        values(valid_unfilled_orders(raw_df), "product", "qty") == [("Lamp", 1.0)] * 3
    )


def test_keeps_only_positive_quantities(spark):
    raw_df = raw_orders(
        spark, *[{"qty": qty} for qty in ["0", "-1", "abc", "nan", None, "2.5"]]
    )
    assert values(valid_unfilled_orders(raw_df), "qty") == [2.5]


def test_recodes_placeholder_region_only_on_exact_match(spark):
    raw_df = raw_orders(
        spark, *[{"region": name} for name in ["UNKNOWN", "unknown", "UNKNOWN ", None]]
    )
    assert collect_by_id(valid_unfilled_orders(raw_df), "region") == [
        "Other",
        "unknown",
        "UNKNOWN ",
        None,
    ]


def test_overall_median_is_computed_after_per_product_imputation(spark, either_plan):
    raw_df = raw_orders(
        spark, *priced("A", 10, None, None), *priced("B", 100, 200), *priced("C", None)
    )
    assert collect_by_id(Cleaning(raw_df).priced, "unit_price") == [
        10,
        10,
        10,
        100,
        200,
        10,
    ]


def test_null_products_contribute_only_to_overall_median(spark, either_plan):
    raw_df = raw_orders(spark, *priced("A", 10, 20), *priced(None, 90, None))
    assert collect_by_id(Cleaning(raw_df).priced, "unit_price") == [10, 20, 90, 20]


def test_product_median_is_case_insensitive_and_excludes_dropped_rows(spark):
    cancelled = {"product": "Lamp", "unit_price": "9999", "qty": "0"}
    raw_df = raw_orders(
        spark,
        *priced("LAMP", 10.01),
        *priced("Lamp", 20),
        *priced("lamp", None),
        cancelled,
    )
    assert collect_by_id(Cleaning(raw_df).priced, "unit_price") == [
        10.01,
        20,
        (10.01 + 20) / 2,
    ]


def test_missing_or_over_100_discounts_are_imputed_with_median_or_zero(
    spark, either_plan
):
    discounts = [{"discount": discount} for discount in ["-5", "100", "150"]]
    raw_df = raw_orders(spark, *discounts, {"product": "Other", "discount": None})
    assert collect_by_id(Cleaning(raw_df).priced, "discount") == [-5, 100, 47.5, 0]


@pytest.mark.parametrize(
    ("prices", "flagged"),
    [
        ([10] * 10 + [1000], [1000]),
        ([10] * 9 + [1000], []),
        ([10] * 9 + [30, 110], []),
        ([1000] * 30 + [1], []),
        ([0.07] * 21, []),
    ],
    ids=["outlier", "too few rows", "sample deviation", "low outlier", "all equal"],
)
def test_fraud_rule(spark, prices, flagged):
    orders = clean_orders(raw_orders(spark, *priced("A", *prices)))
    assert values(orders.where("is_fraud"), "revenue") == flagged


def test_extra_columns_are_preserved_and_used_in_deduplication(spark, either_plan):
    schema = f"{RAW_ORDER_SCHEMA}, `gift.note` string, tags array<string>"
    row = {"order_id": "o", "discount": None, "tags": ["a"]}
    raw_df = raw_orders(
        spark, row | {"gift.note": "x"}, row | {"gift.note": "y"}, schema=schema
    )
    orders = clean_orders(raw_df)
    assert orders.columns[-3:] == ["order_hour", "gift.note", "tags"]
    assert values(orders, "`gift.note`", "tags") == [("x", ["a"]), ("y", ["a"])]


def test_deduplication_treats_null_nan_and_infinity_as_equal(spark):
    typed_row = {"order_id": "o", "qty": 2.0, "discount": 0.0}
    rows = [
        typed_row | {"unit_price": price}
        for price in [None, math.nan, math.inf, -math.inf, 5.0]
    ]
    assert values(
        clean_orders(raw_orders(spark, *rows, schema=TYPED_ORDER_SCHEMA)), "revenue"
    ) == [10, 10]


def test_groups_are_cleaned_independently(spark, either_plan):
    cheap = [row | {"shop": "cheap"} for row in priced("A", *[10] * 12, 900, None)]
    expensive = [
        row | {"shop": "dear"}
        for row in [*priced("A", 1000, 3000, None), *priced("B", None)]
    ]
    unpriced = {"shop": "unpriced", "unit_price": None}
    raw_df = raw_orders(
        spark, *cheap, *expensive, unpriced, schema=f"{RAW_ORDER_SCHEMA}, shop string"
    )
    assert collect_by_id(clean_orders(raw_df, by=["shop"]), "revenue", "is_fraud")[
        12:
    ] == [
        *[(900, True), (10, False)],
        *[(1000, False), (3000, False), (2000, False), (2000, False)],
        (None, False),
    ]


def test_applies_custom_cleaning_rules(spark):
    rules = CleaningRules(
        "$", max_discount=50, fallback_discount=10, unknown_region="?", other_region="X"
    )
    raw_df = raw_orders(spark, {"unit_price": "$200", "discount": "60", "region": "?"})
    assert collect_by_id(clean_orders(raw_df, rules=rules), "revenue", "region") == [
        (180, "X")
    ]


def test_result_is_independent_of_row_order_and_duplicates(spark, odd_shop):
    raw_df = stored_orders(spark, odd_shop)
    assert values(clean_orders(raw_df.union(raw_df).repartition(7))) == values(
        clean_orders(raw_df)
    )


def test_logs_metrics_for_each_cleaning_step(spark, caplog):
    duplicate = {"order_id": "o", "product": "LAMP", "unit_price": None}
    raw_df = raw_orders(
        spark,
        duplicate,
        duplicate,
        {"qty": "0"},
        {"discount": "150"},
        {"unit_price": "-1"},
    )
    with caplog.at_level(logging.INFO, "orderloom"):
        Cleaning(raw_df)
    assert {
        "duplicates_removed: 1",
        "qty_rows_removed: 1",
        "final_rows: 3",
        "products_recased: 1",
        "missing_prices: 1",
        "impossible_discounts: 1",
        "prices_not_positive: 1",
    } <= set(caplog.messages)


@pytest.mark.parametrize(
    ("price", "rule"), [("0", "price_positive"), (None, "price_present")]
)
def test_strict_mode_rejects_invalid_prices(spark, price, rule):
    with pytest.raises(DataQualityError, match=rule):
        clean_orders(raw_orders(spark, {"unit_price": price}), strict=True)


def test_strict_mode_ignores_prices_of_dropped_rows(spark):
    raw_df = raw_orders(spark, {}, {"unit_price": "0", "qty": "0"})
    assert Cleaning(raw_df, strict=True).kept.count() == 1


def test_quality_checks_report_every_violated_rule(spark):
    raw_df = raw_orders(
        spark, {"unit_price": "0"}, {"unit_price": None}, {"qty": "0"}, {"qty": "x"}
    )
    checks = audit.quality_checks(Cleaning(raw_df), min_removed=2)
    assert collect_by_key(checks.where("NOT passed"), "rule", "violations") == {
        "price_positive": 2,
        "min_duplicates": 2,
    }
    with pytest.raises(
        DataQualityError, match=r"min_duplicates \(2\), price_positive \(2\)$"
    ):
        audit.enforce_quality_checks(checks)


def test_rejected_rows_include_reason_and_count(spark):
    quantities = [None, "3 pcs", "0", "0", "2", "2", "2", "1"]
    raw_df = raw_orders(spark, *[{"order_id": "o", "qty": qty} for qty in quantities])
    assert collect_by_key(
        audit.rejected_orders(raw_df), "reason", "copies", "dropped"
    ) == {
        "qty_missing": (1, 1),
        "qty_unreadable": (1, 1),
        "qty_not_positive": (2, 2),
        "duplicate": (3, 2),
    }


def test_repair_log_includes_raw_values(spark):
    raw_df = raw_orders(
        spark,
        {"unit_price": "₹ 8", "discount": "5"},
        {"unit_price": "1,299", "discount": "150"},
        {"product": None, "unit_price": None, "discount": "10%"},
    )
    assert values(audit.repaired_values(raw_df).drop("product", "order_date")) == [
        ("o01", "discount", "150", "above_100", 5.0, "product_median"),
        ("o01", "unit_price", "1,299", "unreadable", 8.0, "product_median"),
        ("o02", "discount", "10%", "unreadable", 0.0, "zero"),
        ("o02", "unit_price", None, "missing", 8.0, "overall_median"),
    ]


def test_order_id_conflicts_use_null_safe_comparison(spark):
    raw_df = raw_orders(
        spark,
        *[{"order_id": "a"}, {"order_id": "a", "product": "LAMP"}],
        *[{"order_id": "b"}, {"order_id": "b", "qty": "3", "region": None}],
        *[{"order_id": None}, {"order_id": None, "qty": "2"}],
    )
    assert values(audit.order_id_conflicts(Cleaning(raw_df).priced)) == [
        ("a", 2, "", 20.0, 10.0),
        ("b", 2, "qty,region", 40.0, 10.0),
    ]


def test_saved_fill_values_apply_to_new_orders(spark, tmp_path):
    save_fill_values(Cleaning(raw_orders(spark, *priced("A", 1))).fills, str(tmp_path))
    latest_fills = Cleaning(
        raw_orders(spark, *priced("A", 10, 20), *priced("B", 70))
    ).fills
    save_fill_values(latest_fills, str(tmp_path))

    loaded_fills = load_fill_values(spark, str(tmp_path))
    assert values(describe_fills(loaded_fills)) == values(describe_fills(latest_fills))
    new_orders = valid_unfilled_orders(
        raw_orders(spark, *priced("a", None), *priced("New", None))
    )
    assert collect_by_id(
        fill_missing_values(new_orders, loaded_fills), "unit_price"
    ) == [15, 20]


def test_overall_median_is_computed_lazily(spark, either_plan):
    dropped = {"product": None, "unit_price": None, "qty": "0"}
    cleaning = Cleaning(
        raw_orders(spark, *priced("A", 10, 30, None), *priced(None, 90), dropped)
    )
    with patch(
        "orderloom.operators.fills.overall_quantiles", side_effect=AssertionError
    ):
        assert values(cleaning.orders, "unit_price") == [10, 20, 30, 90]
    assert values(cleaning.fills.overall, "overall_price") == [25]


@pytest.mark.parametrize("product", ["B", None])
def test_order_without_product_median_falls_back_to_overall_median(
    spark, either_plan, product
):
    cleaning = Cleaning(raw_orders(spark, *priced("A", 10, 30), *priced(product, None)))
    assert values(cleaning.priced, "unit_price") == [10, 20, 30]


def test_discount_imputation_avoids_skew_on_null_products(spark, large_data_plans):
    cleaning = Cleaning(
        raw_orders(spark, {}, *[{"product": None, "discount": None}] * 400)
    )
    with work_done(spark) as metrics:
        assert values(cleaning.priced, "discount") == [0] * 401
    assert 0 < metrics.most_shuffled_to_a_task < 250


def test_product_with_only_dropped_orders_has_no_fill_values(spark, either_plan):
    cleaning = Cleaning(
        raw_orders(spark, *priced("A", 10), {"product": "B", "qty": "0"})
    )
    assert values(describe_fills(cleaning.fills), "product") == ["A"]
