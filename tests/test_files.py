"""Tests for file ingestion and the CSV export. All file contents are synthetic."""

import csv
import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from orderloom import MissingColumnsError, read_orders
from orderloom.plans.loading import CsvLoader, JsonLoader
from orderloom.schema import ORDER_COLUMNS
from orderloom.sources import csv_lines
from orderloom.sources.json_messages import parse_messages
from orderloom.sources.outputs import SUMMARY_CSV, save_summary_csv
from orderloom.sources.report_store import SECTION_SCHEMAS
from tests.support import (
    DEFAULT_ORDER,
    collect_by_key,
    raw_orders,
    settings,
    table,
    values,
)

HEADER = ",".join(ORDER_COLUMNS)
LINE = "o1,Lamp,Home,2,9.50,0,North,2025-01-31 23:59:59"
RECORD = {"order_id": "o1", **DEFAULT_ORDER, "order_date": "2025-01-31T23:59:59"}


def create_lines_df(spark, **lines_by_file):
    rows = [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]
    return table(spark, "file_name string, line_no int, line string", rows)


def create_payloads_df(spark, *payloads):
    return table(spark, "message_id long, payload string", enumerate(payloads))


def test_header_names_must_match_exactly(spark):
    invalid_header = 'Order_ID,"product",category,qty, unit_price,discount,region,order_date,,"x,y",Order_ID'
    checks_df = csv_lines.check_headers(
        create_lines_df(spark, good=[HEADER, "", LINE], wrong=[invalid_header])
    )
    assert values(checks_df) == [
        ("good", True, "", "", 2),
        ("wrong", False, "order_id,unit_price", " unit_price,Order_ID,x,y", 0),
    ]


def test_every_line_is_loaded_skipped_or_quarantined(spark, tmp_path):
    quoted_line = ' o2 ,"27"" Screen, Curved","",,"1,299.00",5,North,'
    invalid_lines = [
        'o3,"cut sho',
        LINE + ",more",
        "o4,Lamp",
        LINE.replace("01-31", "02-31"),
        HEADER,
    ]
    loader = CsvLoader(spark, str(tmp_path))
    loader.load(
        create_lines_df(
            spark, shop=[HEADER, LINE, LINE, "", quoted_line, *invalid_lines]
        )
    )

    expected_row = (
        "o1",
        "Lamp",
        "Home",
        "2",
        "9.50",
        "0",
        "North",
        datetime(2025, 1, 31, 23, 59, 59),
    )
    assert collect_by_key(loader.orders(), "line_no", *ORDER_COLUMNS) == {
        2: expected_row,
        3: expected_row,
        5: (" o2 ", '27" Screen, Curved', None, None, "1,299.00", "5", "North", None),
    }
    reasons = [
        "unbalanced_quotes",
        "field_count",
        "field_count",
        "bad_date",
        "bad_date",
    ]
    assert values(loader.quarantine()) == list(
        zip(["shop"] * 5, range(6, 11), invalid_lines, reasons)
    )


def test_duplicate_column_name_uses_first_occurrence(spark):
    parsed_df = csv_lines.parse_lines(
        create_lines_df(spark, shop=[f"qty,{HEADER}", f"7,{LINE}"])
    )
    assert values(parsed_df, "qty") == ["7"]


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "long", name ' * 20_000
    line = LINE.replace("Lamp", '"' + name.replace('"', '""') + '"')
    assert values(
        csv_lines.parse_lines(create_lines_df(spark, shop=[HEADER, line])), "product"
    ) == [name]


def test_csv_load_is_idempotent_and_rejected_file_can_be_redelivered(spark, tmp_path):
    loader = CsvLoader(spark, str(tmp_path))
    batch = {"a": [HEADER, LINE, "broken"], "b": ["order_id", "o1"]}
    for _ in range(2):
        loader.load(create_lines_df(spark, **batch))
        assert (
            values(loader.orders(), "file_name")
            == values(loader.quarantine(), "file_name")
            == ["a"]
        )
        assert values(loader.files(), "file_name", "accepted") == [
            ("a", True),
            ("b", False),
        ]
    loader.load(create_lines_df(spark, **batch | {"b": [HEADER, LINE]}))
    assert values(loader.orders(), "file_name") == ["a", "b"]


def test_csv_load_ingests_appended_lines_and_rejects_modified_files(spark, tmp_path):
    loader = CsvLoader(spark, str(tmp_path))
    loader.load(
        create_lines_df(
            spark, grown=[HEADER, LINE], changed=[HEADER, LINE], cut=[HEADER, LINE]
        )
    )
    next_batch = {
        "grown": [HEADER, LINE, LINE, "broken"],
        "changed": [HEADER, f"x{LINE}", LINE],
        "cut": [HEADER],
    }
    for _ in range(2):
        loader.load(create_lines_df(spark, **next_batch))
        loaded = values(loader.orders(), "file_name", "line_no")
        assert loaded == [("changed", 2), ("cut", 2), ("grown", 2), ("grown", 3)]
        assert values(loader.quarantine(), "file_name", "line_no") == [("grown", 4)]
        assert values(
            loader.files(), "file_name", "changed", "accepted", "data_lines"
        ) == [
            *[("changed", False, True, 1), ("changed", True, False, 2)],
            *[("cut", False, True, 1), ("cut", True, False, 0)],
            *[("grown", False, True, 1), ("grown", False, True, 3)],
        ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "big.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "small.csv": ["x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = values(csv_lines.read_lines(spark, str(tmp_path)))
    assert [
        (path.rpartition("/")[2], line_no, line) for path, line_no, line in actual
    ] == [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def test_payload_must_be_single_complete_json_object(spark):
    valid = json.dumps(RECORD)
    nested = json.dumps(
        {"sender": {"region": "x"}} | {k: v for k, v in RECORD.items() if k != "region"}
    )
    malformed = [
        None,
        "",
        "null",
        "5",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + "]",
        f"{valid},{valid}",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace('"1"', "NaN"),
        valid + ',{"seal":"1"}]',
    ]
    expected = {
        f" {valid}\n": "ok",
        json.dumps(dict.fromkeys(RECORD)): "ok",
        nested: "missing_columns",
        valid.replace("qty", "Qty"): "missing_columns",
        valid.replace("T23", " 23"): "bad_date",
        json.dumps(RECORD | {"order_date": 20250131}): "bad_date",
        **dict.fromkeys(malformed, "malformed"),
    }
    assert (
        collect_by_key(
            parse_messages(create_payloads_df(spark, *expected)), "payload", "status"
        )
        == expected
    )


def test_json_numeric_fields_accept_numbers_and_strings(spark):
    prices = [12, 0.1 + 0.2, 1e-7, " ₹12.5 ", "1,200", True, [1], {"a": 1}, None]
    payloads = [json.dumps(RECORD | {"unit_price": price}) for price in prices]
    parsed = collect_by_key(
        parse_messages(create_payloads_df(spark, *payloads)), "message_id", "unit_price"
    )
    assert list(parsed.values()) == [12, 0.1 + 0.2, 1e-7, 12.5, *[None] * 5]


def test_json_load_is_idempotent_and_quarantines_invalid_payloads_verbatim(
    spark, tmp_path
):
    loader = JsonLoader(spark, str(tmp_path))
    loader.load(create_payloads_df(spark, json.dumps(RECORD), "{cut"))
    loader.load(
        create_payloads_df(spark, json.dumps(RECORD), "{cut", json.dumps(RECORD))
    )
    assert values(loader.orders(), "message_id", "qty") == [(0, 1.0), (2, 1.0)]
    assert values(loader.quarantine()) == [(1, "malformed", "{cut")]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_raw_orders_round_trip_in_each_file_format(spark, tmp_path, file_format):
    raw_df = raw_orders(
        spark, {"product": '27", curved', "unit_price": "₹5"}, {"order_date": None}
    )
    path = str(tmp_path / "orders")
    raw_df.select(*reversed(raw_df.columns)).write.save(
        path, file_format, header=True, escape='"'
    )
    assert values(read_orders(spark, path, file_format), *ORDER_COLUMNS) == values(
        raw_df
    )


def test_read_orders_raises_on_missing_required_columns(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER.replace(",discount", ""))
    with pytest.raises(MissingColumnsError, match="discount"):
        read_orders(spark, str(tmp_path), "csv")


def create_product_summary_df(spark, names):
    rows = [(name, 19542664.02, 1e15, 0.01, 0, 1) for name in names]
    return table(spark, SECTION_SCHEMAS["product_summary"], rows)


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.sets(st.text("a \t\"',\\#\n\r₹🛒\ufeff", max_size=5), min_size=40))
def test_csv_export_round_trips_arbitrary_product_names(spark, tmp_path_factory, names):
    summary_df = create_product_summary_df(spark, names)
    assert values(
        save_summary_csv(summary_df, str(tmp_path_factory.mktemp("csv")))
    ) == values(summary_df)


def test_csv_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    names = ["", " padded ", 'say "hi", twice', "back\\slash", "two\r\nlines"]
    (tmp_path / "notes.txt").write_text("not ours")
    save_summary_csv(create_product_summary_df(spark, ["old"]), str(tmp_path))
    save_summary_csv(create_product_summary_df(spark, names).coalesce(1), str(tmp_path))

    (part_file,) = (tmp_path / SUMMARY_CSV).glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == create_product_summary_df(spark, []).columns
    assert rows == [
        [name, "19542664.02", "1000000000000000.00", "0.01", "0", "1"]
        for name in sorted(names)
    ]
    assert (tmp_path / "notes.txt").exists()
