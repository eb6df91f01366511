"""Test helpers for building small order DataFrames and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.queries.checking import render_reference_sql
from orderloom.scaling.limits import TASK_ROWS_SETTING
from orderloom.schema import CLEAN_ORDER_SCHEMA, FEED_SCHEMA, RAW_ORDER_SCHEMA
from orderloom.sources.commits import Commit, CommitLog

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    TASK_ROWS_SETTING: "4",
}

# Default values for a synthetic order; tests override the columns they exercise.
DEFAULT_ORDER = {
    "product": "Lamp",
    "category": "Home",
    "qty": "1",
    "unit_price": "10",
    "discount": "0",
    "region": "North",
    "order_date": datetime(2024, 1, 5, 12),
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries using a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def raw_orders(
    spark: SparkSession, *overrides: dict, schema: str = RAW_ORDER_SCHEMA
) -> DataFrame:
    """Create one raw order per dict of ``DEFAULT_ORDER`` overrides, with IDs "o00", "o01", etc."""
    rows = [
        {"order_id": f"o{i:02d}", **DEFAULT_ORDER, **override}
        for i, override in enumerate(overrides)
    ]
    return table(spark, schema, rows)


def make_message(feed_id: int, order_id: str | None, **overrides) -> dict:
    received_at = datetime(2024, 1, 5, 13)
    return {
        "feed_id": feed_id,
        "received_at": received_at,
        "order_id": order_id,
        **DEFAULT_ORDER,
        **overrides,
    }


def feed(spark: SparkSession, *messages: dict) -> DataFrame:
    return table(spark, FEED_SCHEMA, messages)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float columns first, so floating-point error cannot reorder rows."""
    exact = [
        (0,) if isinstance(cell, float) or cell is None else (1, cell) for cell in row
    ]
    rounded = [
        float(f"{cell:.9g}") if isinstance(cell, float) else -math.inf for cell in row
    ]
    return exact, rounded


def _sorted_rows(result: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is requested."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by ``order_id``, matching the input order of ``raw_orders``."""
    return list(collect_by_key(df, "order_id", *columns).values())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def expected_table(name: str, data_dir: Path | str) -> pa.Table:
    return run_sql(render_reference_sql(name), data_dir)


def make_clean_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create synthetic clean orders; by default ``qty`` is 1 and ``unit_price`` equals ``revenue``."""
    rows = []
    for i, override in enumerate(overrides):
        row = {
            "order_id": f"o{i:02d}",
            **DEFAULT_ORDER,
            "qty": 1,
            "discount": 0,
            "revenue": 10,
            **override,
        }
        order_date = row["order_date"]
        derived = {
            "order_month": order_date and order_date.month,
            "order_hour": order_date and order_date.hour,
        }
        rows.append(
            row | {"unit_price": row["revenue"], "is_fraud": False} | derived | override
        )
    return table(spark, CLEAN_ORDER_SCHEMA, rows)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_publishing(table_suffix: str = "", name: str | None = None):
    """Fail the job inside the block after it writes a commit but before it publishes it."""
    original_publish = CommitLog.publish

    def publish_or_fail(log: CommitLog, commit: Commit) -> None:
        if log.path.endswith(table_suffix) and name in (None, commit.name):
            raise SimulatedJobFailure("stopped by the test")
        original_publish(log, commit)

    with patch.object(CommitLog, "publish", publish_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped by the test"
        ):
            yield
