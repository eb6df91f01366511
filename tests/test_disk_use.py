"""Tests for shuffle volume and intermediate writes in cleaning, merging and reporting on synthetic orders."""

import pytest
from pyspark.sql.functions import col, concat_ws, expr, lit, sha2, struct, to_json, when

from orderloom.operators import audit, merging
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.fills import InitialAggregates
from orderloom.plans.consolidation import Delivery
from orderloom.scaling.limits import TASK_ROWS_SETTING
from orderloom.scaling.staging import stage
from orderloom.schema import ORDER_COLUMNS
from tests.support import collect_by_key, settings, values
from tests.work import work_done


@pytest.fixture(scope="module")
def numbered(spark):
    return spark.range(10_000, numPartitions=1).selectExpr(
        "id",
        "string(id) AS order_id",
        "concat('Lamp ', abs(xxhash64(id))) AS product",
        "'Home' AS category",
        "'1' AS qty",
        "string(pmod(xxhash64(id, 1), 10000000000) / 100) AS unit_price",
        "'0' AS discount",
        "'North' AS region",
        "timestamp_ntz'2024-01-05 10:00:00' AS order_date",
    )


def test_medians_avoid_shuffling_one_row_per_value_for_rare_products(spark):
    product_expr = "if(id < 8000, 'Lamp', string(id div 40)) AS product"
    numeric_exprs = [
        "1d AS qty",
        "double(1 + id % 40) AS unit_price",
        "double(id % 40) AS discount",
    ]
    orders = spark.range(24_000, numPartitions=2).selectExpr(
        product_expr, *numeric_exprs
    )
    with settings(spark, {TASK_ROWS_SETTING: "5000"}), work_done(spark) as metrics:
        medians = InitialAggregates(orders).product_fills().products.frame
    assert values(medians, "median_price", "median_discount") == [(20.5, 19.5)] * 401
    assert metrics.rows_shuffled < 2000


def test_raw_text_of_parseable_records_is_not_staged(spark, numbered):
    csv_line = when(col("id") == 0, ",".join(ORDER_COLUMNS)).otherwise(
        concat_ws(",", *ORDER_COLUMNS)
    )
    line_no = (col("id") + 1).cast("int")
    lines = numbered.select(lit("a.csv"), line_no, csv_line).toDF(
        "file_name", "line_no", "line"
    )
    payload = to_json(
        struct(*ORDER_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}
    )
    messages = (
        numbered.where("id > 0").select("id", payload).toDF("message_id", "payload")
    )
    for parse, source_df in [(Delivery.of_csv, lines), (Delivery.of_json, messages)]:
        with work_done(spark) as metrics:
            valid_df = parse(source_df).usable
        with work_done(spark) as baseline:
            assert stage(valid_df).count() == 9999
        assert metrics.bytes_written < 1.1 * baseline.bytes_written


def test_upsert_shuffles_each_message_once(spark, numbered):
    target_df = numbered.where("id < 10").withColumn("qty", lit("7"))
    feed_columns = {"feed_id": col("id"), "received_at": col("order_date")}
    messages = numbered.where("id >= 5").withColumns(
        {**feed_columns, "category": sha2("order_id", 512)}
    )
    target_df = stage(target_df)
    messages = stage(messages)
    with work_done(spark) as baseline:
        merging.get_latest_messages(messages).toArrow()
    with work_done(spark) as metrics:
        merged = merging.upsert(target_df, messages).toArrow()
    assert sorted(merged["qty"].to_pylist()) == ["1"] * 9995 + ["7"] * 5
    assert metrics.bytes_shuffled < 1.5 * baseline.bytes_shuffled


def test_audit_stages_only_product_names_changed_by_normalization(spark, numbered):
    product_expr = expr(
        "CASE id WHEN 0 THEN 'DESK' WHEN 1 THEN 'Desk' WHEN 2 THEN NULL ELSE product END"
    )
    raw_df = numbered.withColumn("product", product_expr).drop("id")
    with work_done(spark) as baseline:
        Cleaning(raw_df)
    with work_done(spark) as metrics:
        counts = collect_by_key(audit.cleaning_audit(raw_df), "metric", "value")
    assert (counts["products_before"], counts["products_after"]) == (10_000, 9999)
    assert metrics.bytes_written < 1.1 * baseline.bytes_written


def test_repair_log_stages_raw_text_only_for_repaired_values(spark, numbered):
    invalid_exprs = {
        "unit_price": "if(id = 0, 'N/A', unit_price)",
        "discount": "if(id = 1, '150', discount)",
    }
    raw_df = numbered.withColumns(
        {name: expr(sql) for name, sql in invalid_exprs.items()}
    ).drop("id")
    with work_done(spark) as baseline:
        Cleaning(raw_df)
    with work_done(spark) as metrics:
        repairs = values(audit.repaired_values(raw_df), "raw_value", "reason")
    assert repairs == [("150", "above_100"), ("N/A", "unreadable")]
    assert metrics.bytes_written < 1.1 * baseline.bytes_written
