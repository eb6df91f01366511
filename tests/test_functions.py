"""Test column expressions against Python and NumPy behaviour using synthetic inputs."""

import math
import random
import sys
from datetime import date, datetime
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderloom.functions import dates, draws, labels, numbers, text, winners
from tests.support import table

X = "x"
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def apply(spark, column_fn, data_type, inputs) -> list:
    df = table(spark, f"n int, x {data_type}", enumerate(inputs))
    return df.orderBy("n").select(column_fn(col(X))).toArrow()[0].to_pylist()


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "3": 3,
        "+3": 3,
        "-2.5": -2.5,
        ".5": 0.5,
        "7.": 7,
        "1E3": 1000,
        "4.4e-1": 0.44,
    }
    padded = {" 3 ": 3, "\t3\n": 3, "\u00a03\u2003": 3}
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "1,200",
        "12d",
        "12f",
        "0x10",
        "1_0",
        "1 2",
        "1.2.3",
    ]
    invalid += ["nan", "NaN", "inf", "Infinity", "1e999", "१२", "10%", "₹5"]
    expected = valid | padded | dict.fromkeys(invalid)
    assert apply(spark, numbers.parse_number, "string", expected) == list(
        expected.values()
    )


def test_parse_money_strips_every_occurrence_of_currency_symbol(spark):
    expected = {
        "₹12.50": 12.5,
        "12\u00a0₹": 12,
        "₹ ₹1₹2": 12,
        "₹": None,
        "Rs. 499": None,
    }
    parsed = apply(
        spark, lambda price: numbers.parse_money(price, "₹"), "string", expected
    )
    assert parsed == list(expected.values())


def test_finite_nulls_only_non_finite_doubles(spark):
    valid = [0.0, -1.5, sys.float_info.max, 5e-324]
    invalid = [math.nan, math.inf, -math.inf, None]
    assert apply(spark, numbers.finite, "double", valid + invalid) == valid + [None] * 4


def test_rounding_matches_numpy_on_half_cents(spark):
    amounts = [0.125, 1.015, 0.545, *[n / 1000 for n in range(-20_005, 20_005, 10)]]
    rounded = apply(spark, numbers.round_half_even, "double", amounts)
    assert rounded[:3] == [0.12, 1.01, 0.55]
    assert rounded == np.round(amounts, 2).tolist()


def test_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    amounts = [Decimal(rng.randrange(-(10**9), 10**11)) / 100 for _ in range(5000)]
    df = table(spark, "x double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        sums_df = df.repartition(num_partitions).agg(
            numbers.sum_money(X), numbers.stable_sum(X)
        )
        assert tuple(sums_df.first()) == (float(sum(amounts)),) * 2


def test_sums_do_not_underflow_or_overflow(spark):
    assert (
        table(spark, "x double", [(1e-12,)] * 2).agg(numbers.stable_sum(X)).first()[0]
        == 2e-12
    )
    assert (
        table(spark, "x double", [(1e40,)] * 2).agg(numbers.sum_money(X)).first()[0]
        == 2e40
    )


def test_stable_mean_is_exact_for_identical_values(spark):
    df = table(spark, "x double", [(n / 100,) for n in range(1, 300) for _ in range(7)])
    means_df = df.groupBy(X).agg(numbers.stable_mean(X).alias("mean"))
    assert means_df.where("mean != x").isEmpty()


def test_title_case_treats_uncased_characters_as_word_boundaries(spark):
    expected = {
        "LAPTOP": "Laptop",
        "WI-FI ROUTER": "Wi-Fi Router",
        "4k TV": "4K Tv",
        "KID'S 2-in-1 éclair": "Kid'S 2-In-1 Éclair",
        "  чАЙНИК\tदीयाlamp\n": "  Чайник\tदीयाLamp\n",
        "Already Fine 27": "Already Fine 27",
        "ßeta straße": "Sseta Straße",
        "ǆem ǄEM ǅEǄ ჩაი": "ǅem ǅem ǅeǆ ჩაი",
        "": "",
        None: None,
    }
    assert apply(spark, text.title_case, "string", expected) == list(expected.values())


@few_examples
@given(
    st.lists(st.text("aAzZéÉжЖωΩ𐐀𐐨ⅫⅻदÅ漢🛒 -'_[`{09\n\u0301", max_size=10), min_size=50)
)
def test_title_case_matches_python(spark, names):
    assert apply(spark, text.title_case, "string", names) == [
        name.title() for name in names
    ]


def test_plural(spark):
    names = ["Phone", "Earbuds", "Watch", "Model S", None]
    assert apply(spark, text.plural, "string", names) == [
        *["Phones", "Earbuds", "Watchs", "Model Ss"],
        None,
    ]


def test_money_labels_round_half_to_even_and_have_no_negative_zero(spark):
    formatted = apply(
        spark, labels.money_label, "double", [1234567.5, 2.5, -0.4, -1500.0]
    )
    assert formatted == ["₹1,234,568", "₹2", "₹0", "₹-1,500"]


def test_compact_labels_round_by_exact_binary_value(spark):
    amounts = [*map(float, range(-1000, 20_000, 50)), -1.0, 1234567.0, 12345678950.0]
    expected = [f"₹{amount / 1000:.1f}K".replace("-0.0K", "0.0K") for amount in amounts]
    assert apply(spark, labels.compact_money_label, "double", amounts) == expected
    assert apply(
        spark, lambda x: labels.compact_money_label(x, "M"), "double", [19.54e6]
    ) == ["₹19.5M"]


def test_hour_bin_bounds_are_inclusive(spark):
    binned = apply(spark, dates.hour_bin, "int", [0, 8, 9, 16, 17, 23, 24, None])
    assert binned == ["0–8", "0–8", "9–16", "9–16", "17–23", "17–23", None, None]


def test_date_expressions_ignore_session_time_zone(spark):
    new_york_dst_gap_times = [datetime(2024, 3, 10, 2, 30, 59, 999999)]
    expected = {
        dates.minute_text: "2024-03-10 02:30",
        dates.hour_start: datetime(2024, 3, 10, 2),
        dates.month_start: date(2024, 3, 1),
        dates.month_text: "2024-03",
    }
    for column_fn, expected_value in expected.items():
        assert apply(spark, column_fn, "timestamp_ntz", new_york_dst_gap_times) == [
            expected_value
        ]


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "2025-1-1 0:00:00",
    ]
    invalid += [
        "2025-01-01",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    parsed = apply(
        spark, dates.parse_timestamp, "string", ["2024-02-29 23:59:59", *invalid]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid)]


def test_row_hash_distinguishes_null_positions(spark):
    df = table(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(draws.row_hash(["a", "b"], 7)).distinct().count() == 2


def test_argmax_and_argmin_break_ties_by_smallest_key_and_ignore_nulls(spark):
    df = table(
        spark, "k string, v int", [("b", 5), ("a", 5), (None, 9), ("A", None), ("c", 1)]
    )
    key, measure = col("k"), col("v")
    result_df = df.agg(
        winners.key_of_most(key, measure), winners.key_of_least(key, measure)
    )
    assert tuple(result_df.first()) == ("a", "c")
