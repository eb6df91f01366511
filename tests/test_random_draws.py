"""Test the rates and reproducibility of defect injection, map point jitter and sampling."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import struct

from orderloom.config import MAP_CENTER
from orderloom.operators import audit, defects, geo, sampling
from orderloom.queries import cleaning, estimates, inputs, maps
from orderloom.schema import ORDER_COLUMNS
from tests.support import (
    collect_by_key,
    expected_table,
    raw_orders,
    collect_records,
    values,
)

pytestmark = pytest.mark.usefixtures("shared_cleaning")


def assert_near_expectation(count: int, expected_count: float) -> None:
    assert abs(count - expected_count) <= 2 + 5 * math.sqrt(expected_count)


def compute_ks_statistic(sample, population) -> float:
    sample, population = np.sort(sample), np.sort(population)
    ecdfs = [
        np.searchsorted(data, population, "right") / len(data)
        for data in (sample, population)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_each_defect_changes_only_its_target_column(spark, odd_shop):
    with_original_df = inputs.raw_orders(spark, odd_shop).withColumn(
        "was", struct(*ORDER_COLUMNS)
    )
    dirty_rows = collect_records(
        defects.inject_defects(
            with_original_df, dict.fromkeys(defects.DEFECT_RATES, 0.15)
        )
    )
    assert {row["defect"] for row in dirty_rows} == {None, *defects.DEFECT_RATES}
    for row in dirty_rows:
        original = row["was"]
        expected_change = {
            None: {},
            "missing_price": {"unit_price": None},
            "currency_price": {
                "unit_price": (
                    None
                    if original["unit_price"] is None
                    else "₹" + original["unit_price"]
                )
            },
            "zero_qty": {"qty": "0"},
            "upper_product": {
                "product": original["product"] and original["product"].upper()
            },
            "impossible_discount": {"discount": "150"},
            "unknown_region": {"region": "UNKNOWN"},
        }[row["defect"]]
        assert {name: row[name] for name in ORDER_COLUMNS} == original | expected_change


def test_defects_are_injected_at_configured_rates(spark, shop):
    counts = Counter(values(cleaning.inject_defects(spark, shop), "defect"))
    assert counts.total() == expected_table("drop_duplicate_rows", shop).num_rows
    for name, rate_per_600 in zip(
        defects.DEFECT_RATES, [12, 10, 10, 10, 8, 5], strict=True
    ):
        assert_near_expectation(counts[name], counts.total() * rate_per_600 / 600)


def test_duplicates_are_exact_numbered_and_injected_at_configured_rate(spark, shop):
    copy_numbers_by_row = defaultdict(list)
    for *row, copy_no in values(cleaning.inject_duplicates(spark, shop)):
        copy_numbers_by_row[tuple(row)].append(copy_no)
    assert list(copy_numbers_by_row) == values(
        cleaning.drop_duplicate_rows(spark, shop)
    )
    assert all(
        numbers == list(range(len(numbers))) for numbers in copy_numbers_by_row.values()
    )
    assert max(map(len, copy_numbers_by_row.values())) > 2
    assert_near_expectation(
        sum(len(numbers) - 1 for numbers in copy_numbers_by_row.values()),
        len(copy_numbers_by_row) / 60,
    )


def test_audit_counts_match_injected_defects(spark):
    valid_df = raw_orders(spark, *[{}] * 3000)
    dirty_df = defects.inject_duplicates(defects.inject_defects(valid_df))
    injected_counts = Counter(values(dirty_df.where("copy_no = 0"), "defect"))
    metrics = collect_by_key(
        audit.cleaning_audit(dirty_df.select(*ORDER_COLUMNS)), "metric", "value"
    )
    assert metrics["duplicates_removed"] == dirty_df.count() - 3000 > 0
    assert metrics["qty_rows_removed"] == injected_counts["zero_qty"]
    assert metrics["missing_prices"] == injected_counts["missing_price"]
    assert metrics["impossible_discounts"] == injected_counts["impossible_discount"]
    assert metrics["unknown_regions"] == injected_counts["unknown_region"]
    assert (metrics["products_before"], metrics["products_after"]) == (2, 1)


@pytest.mark.parametrize(
    "rates", [{}, {"zero_qty": 1.1}, {"zero_qty": -0.1}, {"typo": 0.1}]
)
def test_invalid_defect_rates_are_rejected(spark, rates):
    with pytest.raises(ValueError, match="rates"):
        defects.inject_defects(raw_orders(spark, {}), rates)


@pytest.mark.parametrize("name", ["defects", "copies", "points", "sample"])
def test_random_output_depends_on_seed_and_not_row_order(spark, odd_shop, name):
    coords_df = inputs.region_coords(spark, odd_shop)
    transform = {
        "defects": lambda df, seed: defects.inject_defects(df, seed=seed),
        "copies": lambda df, seed: defects.inject_duplicates(df, seed=seed),
        "points": lambda df, seed: geo.order_points(df, coords_df, seed=seed),
        "sample": lambda df, seed: sampling.map_order_sample(df, 10, seed),
    }[name]
    orders_df = inputs.history(spark, odd_shop).orders
    baseline = values(transform(orders_df, 7))
    assert baseline == values(transform(orders_df.repartition(5), 7))
    assert baseline != values(transform(orders_df, 8))


def test_every_order_has_labelled_point_near_its_region(spark, odd_shop, either_plan):
    coords_by_region = collect_by_key(
        inputs.region_coords(spark, odd_shop), "region", "lat", "lon"
    )
    expected = Counter(
        (
            *(order["order_id"], order["region"], order["revenue"]),
            *coords_by_region.get(order["region"], MAP_CENTER),
            "red" if order["is_fraud"] else "blue",
            f"Order: {order['order_id'] or ''} | ₹{round(order['revenue']):,}",
        )
        for order in expected_table("clean_orders", odd_shop).to_pylist()
    )
    assert (
        Counter(values(maps.order_points(spark, odd_shop).drop("lat", "lon")))
        == expected
    )


def test_jitter_offsets_are_uniform_and_independent(spark, shop):
    points = maps.order_points(spark, shop).toPandas()
    lat_offsets = points.lat - points.base_lat
    lon_offsets = points.lon - points.base_lon
    for offsets in (lat_offsets, lon_offsets):
        assert offsets.abs().max() <= 1
        assert compute_ks_statistic(offsets, np.linspace(-1, 1, 2001)) < 0.015
    assert abs(lat_offsets.corr(lon_offsets)) < 0.025
    assert lat_offsets[points.order_id.isna()].is_unique


def test_point_clusters_match_python_reference(spark, odd_shop):
    points_by_cell = defaultdict(list)
    for point in collect_records(maps.order_points(spark, odd_shop)):
        for zoom in range(5, 9):
            cell_size = 90 / 2**zoom
            points_by_cell[
                zoom,
                math.floor(point["lon"] / cell_size),
                math.floor(point["lat"] / cell_size),
            ].append(point)

    clusters = values(maps.order_point_clusters(spark, odd_shop))
    assert [cluster[:3] for cluster in clusters] == sorted(points_by_cell)
    for cluster in clusters:
        members = points_by_cell[cluster[:3]]
        revenue, lat_sum, lon_sum = (
            sum(point[name] for point in members) for name in ("revenue", "lat", "lon")
        )
        fraud_count = sum(point["color"] == "red" for point in members)
        size = len(members)
        assert cluster[3:] == pytest.approx(
            (size, fraud_count, revenue, lat_sum / size, lon_sum / size), abs=1e-6
        )


@pytest.mark.parametrize("data", ["shop", "odd_shop"])
def test_stratified_sample_keeps_all_fraud_and_represents_each_region(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sample = estimates.map_order_sample(spark, data_dir).toArrow()
    population = expected_table("clean_orders", data_dir).select(
        sample.column_names[:-1]
    )

    def count_row_occurrences(arrow_table):
        return Counter(tuple(row.values()) for row in arrow_table.to_pylist())

    assert count_row_occurrences(
        sample.drop_columns("weight")
    ) <= count_row_occurrences(population)
    region_groups = (
        arrow_table.to_pandas().groupby("region", dropna=False)
        for arrow_table in (sample, population)
    )
    for (_, sampled), (_, stratum) in zip(*region_groups, strict=True):
        assert sampled[sampled.is_fraud].weight.tolist() == [1] * stratum.is_fraud.sum()
        sampled = sampled[~sampled.is_fraud]
        stratum = stratum[~stratum.is_fraud]
        sample_size = min(len(stratum), 200)
        assert sampled.weight.tolist() == [len(stratum) / sample_size] * sample_size
        assert compute_ks_statistic(sampled.revenue, stratum.revenue) <= 0.2
