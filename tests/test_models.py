"""Test models on held-out data and on synthetic orders with known expected results."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from orderloom import Cleaning
from orderloom.models import anomalies, demand, prices, segments
from orderloom.models import fraud_classifier as classifier
from orderloom.models.discounts import discount_response
from orderloom.queries import inputs, learning
from tests.odd_shop import generate_edge_case_tables, write_shop
from tests.support import (
    collect_by_id,
    collect_by_key,
    expected_table,
    raw_orders,
    make_clean_orders,
    values,
)

pytestmark = pytest.mark.usefixtures("shared_cleaning")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_classifier_meets_auc_threshold_on_temporal_holdout(spark, shop):
    scored = learning.fraud_classifier(spark, shop).toPandas()
    expected = expected_table("labelled_orders", shop).to_pandas()
    assert Counter(zip(scored.order_id, scored.label)) == Counter(
        zip(expected.order_id, expected.label)
    )
    assert scored.score.between(0, 1).all()

    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert train.order_date.max() < datetime(2024, 7, 1) <= test.order_date.min()
    assert len(train) + len(test) == len(scored.dropna(subset=["label", "order_date"]))
    assert compute_roc_auc(test.score, test.label) >= 0.70


def test_held_out_labels_do_not_leak_into_scores(spark, odd_shop, tmp_path):
    original_df = learning.fraud_classifier(spark, odd_shop)
    train_ids = set(values(original_df.where("split = 'train'"), "order_id"))
    tables = generate_edge_case_tables()
    for review in tables["fraud_reviews"]:
        if review["order_id"] not in train_ids and review["confirmed"] is not None:
            review["confirmed"] = not review["confirmed"]
    flipped_df = learning.fraud_classifier(spark, write_shop(tmp_path, tables))
    assert values(flipped_df, "order_id", "label") != values(
        original_df, "order_id", "label"
    )
    assert values(flipped_df, "score") == pytest.approx(
        values(original_df, "score"), abs=1e-9
    )


def test_saved_model_scores_out_of_distribution_orders(spark, tmp_path):
    train_df = make_clean_orders(
        spark, *[{"qty": qty} for qty in [1, 9] * 40]
    ).withColumn("label", col("qty") > 1)
    classifier.train(train_df).save(spark, str(tmp_path))
    null_fields = dict.fromkeys(
        ["product", "category", "region", "order_date", "unit_price", "revenue"]
    )
    unseen_df = make_clean_orders(
        spark,
        null_fields,
        {"qty": 9, "region": "New"},
        {"qty": 1e300, "discount": -1e300},
    )
    low, high, extreme = collect_by_id(
        classifier.FraudModel.load(spark, str(tmp_path)).score(unseen_df), "score"
    )
    assert 0 < low < 0.5 < high <= extreme <= 1


def test_anomaly_scores_rank_rare_values_and_combinations_first(spark, either_plan):
    noon = datetime(2024, 1, 1, 12)
    night = datetime(2024, 1, 1, 3)
    inliers = [
        {"region": "North", "order_date": noon},
        {"region": "South", "order_date": night},
    ] * 100
    outliers = {
        "qty": {"qty": "60"},
        "price": {"unit_price": "100"},
        "discount": {"discount": "95"},
        "hour": {"order_date": night},
        "region": {"region": "Atlantis"},
    }
    run = Cleaning(
        raw_orders(
            spark,
            *inliers,
            *[row | {"order_id": name} for name, row in outliers.items()],
        )
    )
    ranked_df = anomalies.order_anomaly_scores(run.priced, run.fills)
    assert values(ranked_df, "rank") == list(range(1, 206))
    assert collect_by_key(ranked_df.where("rank <= 5"), "order_id", "main_reason") == {
        name: name for name in outliers
    }


def test_anomaly_scores_match_pandas_reference(spark, odd_shop):
    orders = expected_table("cleaned_history", odd_shop).to_pandas()
    price_ratio = orders.unit_price / orders.median_price.fillna(orders.unit_price)
    has_valid_price = (
        (orders.unit_price > 0) & (price_ratio > 0) & np.isfinite(price_ratio)
    )
    bins = pd.DataFrame(
        {
            "qty": np.rint(2 * np.log2(orders.qty)),
            "price": np.rint(2 * np.log2(price_ratio.where(has_valid_price))),
            "discount": np.rint(orders.discount / 5),
            "hour": orders.order_hour,
            "region": orders.region,
            "share": 1 / len(orders),
        }
    )
    feature_groups = (["region", "hour"], ["discount", "qty"], ["price"])
    surprisal = sum(
        -np.log2(bins.groupby(cols, dropna=False).share.transform("sum"))
        for cols in feature_groups
    )
    scores = values(learning.order_anomaly_scores(spark, odd_shop), "anomaly_score")
    assert scores == pytest.approx(sorted(surprisal), abs=1e-5)


def test_unsupervised_anomaly_scores_predict_fraud(spark, shop):
    ranked = learning.order_anomaly_scores(spark, shop).toPandas().sort_values("rank")
    labelled = expected_table("labelled_orders", shop).to_pandas()
    assert len(ranked) == len(labelled) and ranked.anomaly_score.is_monotonic_decreasing
    reviewed = ranked.merge(labelled[["order_id", "label"]].dropna().drop_duplicates())
    assert compute_roc_auc(reviewed.anomaly_score, reviewed.label) >= 0.65


def test_price_model_outperforms_median_baseline_on_held_out_days(spark, shop):
    predictions = learning.price_model_fill(spark, shop).toPandas()
    orders = expected_table("cleaned_history", shop).to_pandas()
    priced = orders[orders.given_price > 0]
    train = priced[priced.order_date.dt.day % 5 != 0]
    split_sizes = {
        "test": len(priced) - len(train),
        "fill": orders.given_price.isna().sum(),
    }
    assert Counter(predictions.split) == split_sizes
    assert (predictions.predicted_price > 0).all()

    test = predictions[predictions.split == "test"]
    medians = test["product"].map(train.groupby("product").given_price.median())
    model_error, baseline_error = (
        (estimate / test.known_price - 1).abs().median()
        for estimate in (
            test.predicted_price,
            medians.fillna(train.given_price.median()),
        )
    )
    assert model_error <= 0.5 * baseline_error


def test_price_model_ignores_held_out_prices_and_outliers(spark, either_plan):
    def make_order(day, price, **overrides):
        return {
            "order_date": day and datetime(2024, 1, day),
            "unit_price": price,
            **overrides,
        }

    to_predict = [
        make_order(5, 999),
        make_order(None, None),
        make_order(1, None, product="Unseen", region=None),
    ]
    orders_df = make_clean_orders(
        spark,
        *to_predict,
        make_order(1, 20),
        make_order(2, 20),
        make_order(None, 20),
        make_order(3, 200),
        make_order(4, 0),
    )
    assert collect_by_id(
        prices.price_model_fill(orders_df), "predicted_price"
    ) == pytest.approx([20, 20, 20])
    assert (
        collect_by_id(
            prices.price_model_fill(make_clean_orders(spark, *to_predict)),
            "predicted_price",
        )
        == [None] * 3
    )


def test_edge_case_orders_get_positive_prices_and_product_segments(spark, odd_shop):
    predictions = np.array(
        values(learning.price_model_fill(spark, odd_shop), "predicted_price")
    )
    assert len(predictions) > 100 and np.isfinite(np.log(predictions)).all()
    segment_by_product = collect_by_key(
        learning.product_segments(spark, odd_shop), "product", "segment"
    )
    assert set(segment_by_product) == set(
        expected_table("restock_scores", odd_shop)["product"].to_pylist()
    )
    assert set(segment_by_product.values()) == {1, 2, 3, 4, 5}


def test_forecast_outperforms_naive_four_week_baseline(spark, shop):
    forecast = learning.demand_forecast(spark, shop).toPandas().set_index("product")
    orders = expected_table("dated_orders", shop).to_pandas()
    day_offset = (orders.order_date - datetime(2024, 12, 4)).dt.days
    assert set(forecast.index) == set(orders[day_offset < 0]["product"])
    for column, day_range in {"recent_qty": (-28, -1), "actual_qty": (0, 27)}.items():
        units = orders[day_offset.between(*day_range)].groupby("product").qty.sum()
        assert (
            forecast[column].tolist()
            == units.reindex(forecast.index, fill_value=0).tolist()
        )

    model_error = (forecast.forecast_qty - forecast.actual_qty).abs().sum()
    baseline_error = (forecast.recent_qty - forecast.actual_qty).abs().sum()
    assert (forecast.forecast_qty >= 0).all() and model_error <= 0.9 * baseline_error


def test_future_orders_do_not_leak_into_forecast(spark, odd_shop):
    orders_df = inputs.history(spark, odd_shop).kept
    cutoff = date(2024, 11, 1)
    with_future, without_future = (
        values(demand.demand_forecast(history_df, cutoff), "product", "forecast_qty")
        for history_df in (
            orders_df,
            orders_df.where("date(order_date) < '2024-11-01'").repartition(3),
        )
    )
    assert with_future == without_future


def test_forecast_extrapolates_daily_rate_from_short_history(spark):
    daily_orders = [
        {"order_date": datetime(2024, 1, 1) + timedelta(days), "qty": 2}
        for days in range(14)
    ]
    forecast_df = demand.demand_forecast(
        make_clean_orders(spark, *daily_orders), date(2024, 1, 15)
    )
    assert values(forecast_df, "forecast_qty") == [pytest.approx(56)]


def test_discount_response_fits_linear_regression_per_product(spark):
    qty_fns = {"Rising": lambda discount: 1 + discount / 10, "Flat": lambda _: 3}
    rows = [
        {"product": name, "discount": d, "qty": qty_fn(d)}
        for name, qty_fn in qty_fns.items()
        for d in range(30)
    ]
    rows += [{"product": "One Discount"}] * 30 + [
        {"product": "Few", "discount": d} for d in range(29)
    ]
    coefficients = collect_by_key(
        discount_response(make_clean_orders(spark, *rows)),
        "product",
        "slope",
        "intercept",
    )
    assert coefficients == {"Flat": (0, 3), "Rising": pytest.approx((0.1, 1))}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_ordered_by_price_and_deterministic(
    spark, data_root, scale
):
    data_dir = str(data_root / scale)
    result_df = learning.product_segments(spark, data_dir)
    products = result_df.toPandas()
    features = np.column_stack(
        [np.log(products[["total_qty", "avg_unit_price"]]), products.avg_discount]
    )
    scaled_features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [
            scaled_features[products.segment == segment].mean(0)
            for segment in range(1, 6)
        ]
    )
    sq_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assigned_sq_distances = sq_distances[np.arange(len(products)), products.segment - 1]

    assert (np.diff(centroids[:, 1]) > 0).all()
    assert (assigned_sq_distances == sq_distances.min(1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.55 * (scaled_features**2).sum()
    rerun_df = segments.product_segments(
        inputs.history(spark, data_dir).priced.repartition(3)
    )
    assert values(rerun_df, "product", "segment") == values(
        result_df, "product", "segment"
    )


@pytest.mark.parametrize(
    ("price_list", "expected"), [([5], [1]), ([5, 5], [1, 1]), ([900, 5, 0], [2, 1])]
)
def test_small_catalogue_produces_fewer_segments(spark, price_list, expected):
    orders_df = make_clean_orders(
        spark,
        *[
            {"product": f"p{n}", "unit_price": price}
            for n, price in enumerate(price_list)
        ],
    )
    assert (
        list(
            collect_by_key(
                segments.product_segments(orders_df), "product", "segment"
            ).values()
        )
        == expected
    )
