"""Tests for jobs that update persisted tables: reruns, mid-run failures and out-of-order batches."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orderloom import clean_orders
from orderloom.operators.summaries import product_summary
from orderloom.plans.incremental_summary import IncrementalSummary
from orderloom.plans.order_tables import CurrentOrders, OrderArchive
from orderloom.plans.per_file import clean_each_file
from orderloom.plans.quality_gate import QualityGate
from orderloom.schema import RAW_ORDER_SCHEMA
from orderloom.sources import files
from orderloom.sources.commits import BatchTable, CommitLog
from orderloom.sources.monthly_orders import MonthlyOrders
from tests.support import (
    collect_by_key,
    feed,
    make_message,
    raw_orders,
    make_clean_orders,
    stopped_before_publishing,
    values,
)


def test_compaction_preserves_aggregated_table_contents(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    totals = BatchTable(
        spark, str(tmp_path), "id long, n long", sum_by_id, max_batches=3
    )
    assert totals.read().isEmpty() and not totals.superseded()
    for size in range(1, 5):
        totals.add(f"batch-{size}", spark.range(size).withColumn("n", lit(1)))
        assert values(totals.read()) == [(key, size - key) for key in range(size)]
    assert [folder[-7:] for folder in totals.superseded()] == [
        "batch-1",
        "batch-2",
        "batch-3",
    ]
    assert totals.log.has("batch-1")


@pytest.mark.parametrize("name", ["../up", "a/b", "", "snapshot"])
def test_unsafe_batch_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="name"):
        BatchTable(spark, str(tmp_path), "id long").add(name, spark.range(1))


def test_archive_never_stores_duplicates(spark, tmp_path, either_plan):
    history_df = raw_orders(spark, *[{"order_id": "a", "category": None}] * 2)
    feed_df = feed(
        spark,
        make_message(1, "a", category=None),
        make_message(2, "a", category=None, product="LAMP"),
        make_message(3, None),
        make_message(4, None, received_at=datetime(2024, 1, 1)),
    )
    archive = OrderArchive(spark, str(tmp_path))
    archive.initialize(history_df)
    with stopped_before_publishing():
        archive.append(feed_df)
    assert archive.read().count() == 1
    for _ in range(2):
        archive.initialize(history_df)
        archive.append(feed_df)
        assert values(archive.read(), "feed_id", "order_id") == [
            (None, "a"),
            (2, "a"),
            (4, None),
        ]


@pytest.mark.parametrize("max_batches", [2, 99], ids=["compacting", "not compacting"])
def test_upsert_keeps_latest_message_regardless_of_merge_order(
    spark, tmp_path, max_batches
):
    order_ids = ["a", "a", "b", None]
    current_orders = CurrentOrders(spark, str(tmp_path), max_batches)
    current_orders.initialize(
        raw_orders(
            spark, *[{"order_id": i, "qty": str(n)} for n, i in enumerate(order_ids)]
        )
    )
    newer_df = feed(
        spark,
        make_message(5, "a", qty="0", region=None),
        make_message(6, "c"),
        make_message(7, None),
    )
    older_df = feed(
        spark,
        make_message(4, "a", qty="8"),
        make_message(9, "c", received_at=datetime(2024, 1, 1)),
    )

    with stopped_before_publishing("orders"):
        current_orders.merge(newer_df)
    assert values(current_orders.read(), "origin") == ["kept"] * 4
    for batch_df in (newer_df, older_df, newer_df):
        current_orders.merge(batch_df)
    assert values(
        current_orders.read(), "order_id", "qty", "region", "origin", "feed_id"
    ) == [
        (None, "3", "North", "kept", None),
        ("a", "0", None, "updated", 5),
        ("b", "2", "North", "kept", None),
        ("c", "1", "North", "inserted", 6),
    ]
    assert values(current_orders.quarantine(), "feed_id") == [7]


def test_incremental_summary_recomputes_imputation_and_fraud_flags_for_existing_rows(
    spark, tmp_path
):
    first_batch = raw_orders(
        spark, *[{}] * 12, {"unit_price": "1000"}, {"unit_price": None}
    )
    second_batch = first_batch.union(raw_orders(spark, *[{"unit_price": "2000"}] * 20))
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.add_batch("first", first_batch)
    initial_summary = [("Lamp", 1130.0, 14.0, 80.71, 1, 14)]
    assert values(summary.summary()) == initial_summary

    with stopped_before_publishing():
        summary.add_batch("second", second_batch)
    restarted = IncrementalSummary(spark, str(tmp_path))
    assert (restarted.finished_batches(), values(restarted.summary())) == (
        ["first"],
        initial_summary,
    )
    for name, batch_df in [
        ("first", first_batch),
        ("second", second_batch),
        ("second", second_batch),
    ]:
        restarted.add_batch(name, batch_df)
    assert restarted.finished_batches() == ["first", "second"]
    assert values(restarted.summary()) == values(
        product_summary(clean_orders(second_batch))
    )
    assert values(restarted.summary(), "total_revenue", "fraud_count") == [(43120.0, 0)]


def test_quality_gate_publishes_batches_atomically_and_idempotently(spark, tmp_path):
    monday, tuesday, wednesday = (datetime(2025, 1, day) for day in (6, 7, 8))
    valid_messages = [
        make_message(1, "a", received_at=monday),
        make_message(2, "b", received_at=tuesday),
    ]
    zero_price_message = make_message(3, "c", received_at=tuesday, unit_price="0")
    null_price_message = make_message(4, "d", received_at=wednesday, unit_price=None)
    feed_df = feed(spark, *valid_messages, zero_price_message, null_price_message)
    gate = QualityGate(spark, str(tmp_path))

    with stopped_before_publishing():
        gate.run(feed_df)
    assert gate.published().isEmpty()
    for _ in range(2):
        gate.run(feed_df)
        assert values(gate.published(), "order_id") == ["a"]
        failed_rules = collect_by_key(gate.held(), "feed_id", "failed_rule")
        assert failed_rules == {
            2: "price_positive",
            3: "price_positive",
            4: "price_present",
        }

    gate.run(feed(spark, *valid_messages))
    assert values(gate.held(), "feed_id") == [4]
    assert values(gate.status(), "batch_date", "published", "published_rows") == [
        (date(2025, 1, 6), True, 1),
        (date(2025, 1, 7), True, 1),
        (date(2025, 1, 8), False, 0),
    ]


def test_late_messages_for_published_day_are_quarantined(spark, tmp_path):
    on_time_message = make_message(1, "a")
    late_messages = [make_message(2, "b"), make_message(3, "c", unit_price="0")]
    gate = QualityGate(spark, str(tmp_path))
    gate.run(feed(spark, on_time_message))
    for _ in range(2):
        gate.run(feed(spark, on_time_message, *late_messages, late_messages[0]))
        assert values(gate.published(), "order_id") == ["a"]
        assert collect_by_key(gate.held(), "feed_id", "failed_rule") == {
            2: "batch_closed",
            3: "batch_closed",
        }
    assert values(gate.status(), "messages", "published_rows", "late_messages") == [
        (3, 1, 2)
    ]


def test_writes_one_summary_per_input_file(spark, tmp_path):
    rows = [
        {"file_name": "a"},
        {"file_name": "b", "unit_price": "30"},
        {"file_name": "c", "qty": "0"},
    ]
    raw_df = raw_orders(spark, *rows, schema=f"file_name string, {RAW_ORDER_SCHEMA}")
    totals_df = clean_each_file(raw_df, str(tmp_path))
    assert collect_by_key(totals_df, "file_name", "clean_rows", "top_product") == {
        "a": (1, "Lamp"),
        "b": (1, "Lamp"),
        "c": (0, None),
    }
    summaries_df = spark.read.parquet(str(tmp_path / "file_product_summaries"))
    assert collect_by_key(summaries_df, "file_name", "total_revenue") == {
        "a": 10,
        "b": 30,
    }


def test_overwriting_month_partition_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_orders(revenue):
        days = [datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1), None]
        return make_clean_orders(
            spark, *[{"order_date": day, "revenue": revenue} for day in days]
        )

    def list_other_partition_files():
        return sorted(
            path for path in tmp_path.rglob("*.parquet") if "2024-02" not in str(path)
        )

    monthly_orders = MonthlyOrders(spark, str(tmp_path))
    monthly_orders.write(make_orders(1))
    original_files = list_other_partition_files()
    monthly_orders.rewrite(make_orders(5), "2024-02")
    assert collect_by_key(monthly_orders.read(), "period", "revenue") == {
        "2024-01": 1,
        "2024-02": 5,
        "undated": 1,
    }
    monthly_orders.rewrite(make_clean_orders(spark), "2024-02")
    assert values(monthly_orders.read(), "period") == ["2024-01", "undated"]
    assert list_other_partition_files() == original_files


def test_summary_writes_two_column_extracts_and_resumes_from_full_row_partitions(
    spark, tmp_path
):
    first_batch = raw_orders(
        spark, *[{}] * 12, {"unit_price": "1000"}, {"unit_price": None}
    )
    second_batch = first_batch.union(raw_orders(spark, {"unit_price": "12"}))
    IncrementalSummary(spark, f"{tmp_path}/new").add_batch("first", first_batch)
    commit = CommitLog(spark, f"{tmp_path}/new").latest()
    assert spark.read.parquet(f"{commit.folder}/extracts/part=2").columns == [
        "product",
        "revenue",
    ]

    log = CommitLog(spark, f"{tmp_path}/split")
    draft = log.draft("first")
    partition_expr = "coalesce(string(ceil(log(4, revenue))), 'gaps') AS part"
    draft.write_split(
        spark.read.parquet(commit.part("rows")).selectExpr("*", partition_expr)
    )
    draft.write("totals", spark.read.parquet(commit.part("totals")))
    moments = files.read_record(spark, f"{commit.folder}/moments.json")
    files.write_record(spark, f"{draft.folder}/moments.json", moments)
    log.publish(draft)
    summary = IncrementalSummary(spark, log.path)
    summary.add_batch("second", second_batch)
    assert values(summary.summary()) == values(
        product_summary(clean_orders(second_batch))
    )
