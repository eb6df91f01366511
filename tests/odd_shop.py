"""Synthetic shop dataset for edge-case testing.

The data is heavily skewed: a third of the orders share one product and one order ID. Many values
are tied, and every column has nulls and deliberately malformed text.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schema import NUMERIC_COLUMNS, ORDER_COLUMNS

PRODUCTS = [
    *["Hot HDMI cable", "HOT HDMI CABLE"] * 5,
    *[
        "Lamp",
        "LAMP",
        "Lamp ",
        " lamp",
        "Lamps",
        "Lump",
        "Lamp 2",
        "Lamp 3",
        "",
        " ",
        None,
    ],
    *[
        '27" Screen, Curved',
        "two\nlines",
        "back\\slash",
        "éCLAIR",
        "чайник",
        "दीया",
        "🛒 cart",
        "Ｚ",
    ],
    "long " * 300,
]
QUANTITIES = [
    *"1122334459",
    "40",
    "2.5",
    "+3",
    " 2 ",
    "1e1",
    "0",
    "-1",
    "two",
    "3 pcs",
    "nan",
    "",
    None,
]
PRICES = [
    *[
        "10",
        "10.00",
        "19.99",
        "250",
        "0.125",
        "1.015",
        "3200",
        "4473.67",
        ".5",
        "7.",
        "4.474e+03",
    ]
    * 2,
    *["₹12.50", "12 ₹", "\t99.99 ", "0", "-20", "90000"],
    *["1,299.00", "Rs. 499", "12d", "inf", "1e999", "१२", "", None],
]
DISCOUNTS = [
    "0",
    "0",
    "5",
    "10",
    "12.5",
    "33.333",
    "100",
    "-5",
    "150",
    "10%",
    "NaN",
    "",
    None,
]
REGIONS = [
    *["North"] * 5,
    "South",
    "East",
    "Élmu",
    "UNKNOWN",
    "unknown",
    "UNKNOWN ",
    "Other",
    "",
    None,
]
CATEGORIES = ["Home", "Home", "Cables, Parts", "", None]
# In New York time, the first falls in a DST gap and the second in a DST overlap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999999),
    None,
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_RAW_ORDER_TYPES = {
    **dict.fromkeys(ORDER_COLUMNS, pa.string()),
    "order_date": _TIMESTAMP_TYPE,
}
SCHEMAS = {
    "raw_orders": _RAW_ORDER_TYPES,
    "order_feed": {
        "feed_id": pa.int64(),
        "received_at": _TIMESTAMP_TYPE,
        **_RAW_ORDER_TYPES,
    },
    "order_csv_lines": {
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "line": pa.string(),
    },
    "order_json_lines": {"message_id": pa.int64(), "payload": pa.string()},
    "numeric_orders": {
        **_RAW_ORDER_TYPES,
        **dict.fromkeys(NUMERIC_COLUMNS, pa.float64()),
        "channel": pa.string(),
        "note": pa.string(),
    },
    "fraud_reviews": {
        "review_id": pa.int64(),
        "order_id": pa.string(),
        "reviewed_at": _TIMESTAMP_TYPE,
        "confirmed": pa.bool_(),
    },
    "region_coords": {"region": pa.string(), "lat": pa.float64(), "lon": pa.float64()},
}


def write_shop(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet; tables not provided are written empty."""
    for name, fields in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1, size: int = 700) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_orders = [_order(rng, size) for _ in range(size)]
    raw_orders += [
        _order(rng, size) | {"product": "Never Priced", "qty": "1", "unit_price": None},
        _order(rng, size)
        | {"product": "Never Discounted", "qty": "1", "discount": None},
        _order(rng, size) | {"product": "Given Away", "qty": "1", "unit_price": "0.00"},
        _order(rng, size) | {"product": "Refund", "qty": "1", "unit_price": "-30"},
    ]
    raw_orders += rng.choices(raw_orders, k=size // 20) + [raw_orders[0]] * (size // 3)
    rng.shuffle(raw_orders)
    return {
        "raw_orders": raw_orders,
        "order_feed": _feed(rng, raw_orders, size),
        "order_csv_lines": _csv_lines(rng, size),
        "order_json_lines": _json_lines(rng, size),
        "numeric_orders": _numeric_orders(rng, size),
        "fraud_reviews": [
            {
                "review_id": review_id,
                "order_id": rng.choice(raw_orders)["order_id"] or "no such order",
                "reviewed_at": datetime(2025, 1, rng.randint(1, 3)),
                "confirmed": rng.choice([True, False, False, None]),
            }
            for review_id in range(size // 2)
        ],
        "region_coords": [
            {"region": "North", "lat": 28.6, "lon": 77.2},
            {"region": "South", "lat": -0.2, "lon": -0.3},
            {"region": "Nowhere", "lat": 1.0, "lon": 2.0},
        ],
    }


def _order(rng: random.Random, size: int) -> dict:
    regular_timestamp = datetime(2023, 6, 1) + timedelta(
        hours=rng.randrange(24 * 570), seconds=59
    )
    return {
        "order_id": rng.choice(
            ["hot", "hot", "hot", None, *[f"o{rng.randrange(size * 4)}"] * 5]
        ),
        "product": rng.choice(PRODUCTS),
        "category": rng.choice(CATEGORIES),
        "qty": rng.choice(QUANTITIES),
        "unit_price": rng.choice([*PRICES, *[f"{rng.gauss(500, 1):.2f}"] * 25]),
        "discount": rng.choice(DISCOUNTS),
        "region": rng.choice(REGIONS),
        "order_date": rng.choice([*EDGE_CASE_TIMESTAMPS, *[regular_timestamp] * 20]),
    }


def _feed(rng: random.Random, raw_orders: list[dict], size: int) -> list[dict]:
    orders = [_order(rng, size) for _ in range(size // 3)] + rng.choices(
        raw_orders, k=size // 20
    )
    orders += rng.choices(orders, k=size // 20)
    messages = []
    for feed_id, order in zip(rng.sample(range(size * 2), len(orders)), orders):
        next_day = (order["order_date"] or datetime(2024, 3, 9, 2, 15)) + timedelta(
            hours=24
        )
        peak_day = datetime(2025, 1, rng.randint(1, 4), rng.randint(0, 1))
        received_at = rng.choice(
            [next_day, next_day + timedelta(microseconds=1), *[peak_day] * 8]
        )
        messages.append({"feed_id": feed_id, "received_at": received_at, **order})
    return messages + rng.choices(messages, k=size // 20)


def _as_text(rng: random.Random, order: dict, separator: str) -> dict:
    timestamp = order["order_date"] and order["order_date"].isoformat(
        separator, "seconds"
    )
    invalid_timestamps = [
        f"2025-02-30{separator}10:00:00",
        f"2025-01-01{separator}24:00:00",
        "31/01/2025",
    ]
    return order | {
        "order_date": rng.choice([*invalid_timestamps, "2025-01-31", *[timestamp] * 30])
    }


def _csv_lines(rng: random.Random, size: int) -> list[dict]:
    file_specs = {
        "plain.csv": (ORDER_COLUMNS, size // 3),
        "reversed.csv": (ORDER_COLUMNS[::-1], 30),
        "extras.csv": (("a,b", "", *ORDER_COLUMNS, "coupon", "coupon"), 30),
        "one order.csv": (ORDER_COLUMNS, 1),
        "only a header.csv": (ORDER_COLUMNS, 0),
        "wrong names.csv": (("Order_ID", " product", *ORDER_COLUMNS[2:]), 5),
    }
    rows = [{"file_name": "no header.csv", "line_no": 2, "line": "1,2,3"}]
    for name, (header, row_count) in file_specs.items():
        lines = [_csv_line(rng, header)]
        for _ in range(row_count):
            order = _as_text(rng, _order(rng, size), " ")
            line = _csv_line(rng, [order.get(column) for column in header]).replace(
                "\n", " "
            )
            lines.append(
                rng.choice(
                    ["", line[:25], line + ",more", lines[0], lines[-1], *[line] * 30]
                )
            )
        rows += [
            {"file_name": name, "line_no": n, "line": text}
            for n, text in enumerate(lines, 1)
        ]
    unpriced = [",".join(ORDER_COLUMNS), "u1,Lamp,Home,1,,5,North,"]
    rows += [
        {"file_name": "unpriced.csv", "line_no": n, "line": text}
        for n, text in enumerate(unpriced, 1)
    ]
    rng.shuffle(rows)
    return rows


def _csv_line(rng: random.Random, fields) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _json_lines(rng: random.Random, size: int) -> list[dict]:
    payloads = [None, "", "null", "7", '"text"', "[]", "{}", "<p>timed out</p>"]
    for _ in range(size // 3):
        order = _as_text(rng, _order(rng, size), "T")
        order[rng.choice(NUMERIC_COLUMNS)] = rng.choice(
            [3, -2.5, 1e-7, 12345678.91, True, [1], {}]
        )
        if rng.random() < 0.1:
            order["sender"] = {"region": order.pop(rng.choice(["region", "qty"]))}
        text = json.dumps(
            order, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
        )
        malformed = [
            text[:-1],
            text + "x",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            text + "]",
        ]
        payloads.append(rng.choice([*malformed, f" {text}\n", *[text] * 20]))
    return [
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    ]


def _numeric_orders(rng: random.Random, size: int) -> list[dict]:
    missing_values = [None, math.nan, math.inf, -math.inf]
    rows = []
    for _ in range(size // 3):
        row = _order(rng, size) | {
            "qty": rng.choice(
                [1.0, 2.0, 2.5, 30.0, 0.0, -1.0, rng.choice(missing_values)]
            ),
            "unit_price": rng.choice([9.99, 250.0, 9000.0, 0.0, None]),
            "discount": rng.choice(
                [0.0, 10.0, -5.0, 150.0, rng.choice(missing_values)]
            ),
            "channel": rng.choice(["web", None]),
            "note": None,
        }
        overrides = (
            {"unit_price": rng.choice(missing_values)}
            if row["unit_price"] is None
            else {"note": "a\nb"}
        )
        rows += [row, row | overrides]
    return rows
