"""Check that sketch estimates match the exact values within their error bounds."""

from collections import Counter

import pytest

from orderloom.queries import estimates
from tests.support import expected_table, collect_records

pytestmark = pytest.mark.usefixtures("shared_cleaning")


@pytest.fixture(params=["shop", "odd_shop"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    return expected_table("cleaned_history", data_dir).to_pandas()


def test_product_medians_are_within_rank_tolerance(spark, data_dir, exact):
    actual = {
        row["product"]: row
        for row in collect_records(estimates.approx_fill_medians(spark, data_dir))
    }
    assert set(actual) == set(exact["product"].dropna())
    for product, orders in exact.groupby("product"):
        for field in ("price", "discount"):
            non_null_values = orders[f"given_{field}"].dropna()
            median = actual[product][f"median_{field}"]
            assert actual[product][f"known_{field}s"] == len(non_null_values)
            if non_null_values.empty:
                assert median is None
            else:
                assert (
                    min(
                        (non_null_values <= median).mean(),
                        (non_null_values >= median).mean(),
                    )
                    >= 0.49
                )


def test_region_quartiles_are_within_rank_tolerance(spark, data_dir, exact):
    actual = {
        row["region"]: row
        for row in collect_records(estimates.approx_region_quartiles(spark, data_dir))
    }
    assert set(actual) == set(exact.region.dropna())
    for region, revenues in exact.groupby("region").revenue:
        row, tolerance = actual[region], 0.005 + 1 / len(revenues)
        assert row["order_rows"] == len(revenues)
        assert (row["min_revenue"], row["max_revenue"]) == (
            revenues.min(),
            revenues.max(),
        )
        for name, probability in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            assert (revenues <= row[name]).mean() >= probability - tolerance
            assert (revenues < row[name]).mean() <= probability + tolerance


def test_distinct_counts_are_within_five_percent_at_every_rollup_level(
    spark, data_dir, exact
):
    orders = exact.dropna(subset=["region", "order_date"])
    month = orders.order_date.dt.to_period("M").dt.start_time.dt.date
    groups = {("all", None, None): orders}
    groups |= {
        ("region", region, None): group for region, group in orders.groupby("region")
    }
    groups |= {
        ("month", *key): group for key, group in orders.groupby(["region", month])
    }

    actual = collect_records(estimates.approx_distinct_overview(spark, data_dir))
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row["level"], row["region"], row["month_start"]]
        assert row["order_rows"] == len(group)
        assert row["distinct_orders"] == pytest.approx(
            group.order_id.nunique(), rel=0.05
        )
        assert row["distinct_products"] == pytest.approx(
            group["product"].nunique(), rel=0.05
        )


def test_top_products_include_all_heavy_hitters_and_exclude_rare_products(
    spark, data_dir
):
    names = (
        expected_table("filter_positive_qty", data_dir)["product"]
        .drop_null()
        .to_pylist()
    )
    counts = Counter(name.title() for name in names)
    total = len(names)
    actual = {
        row["product"]: row
        for row in collect_records(estimates.approx_top_products(spark, data_dir))
    }
    assert (
        set(actual)
        >= {name for name, count in counts.items() if count >= 0.01 * total}
        != set()
    )
    for name, row in actual.items():
        assert counts[name] >= 0.008 * total
        assert abs(row["estimated_rows"] - counts[name]) <= 0.002 * total
        assert row["total_rows"] == total
