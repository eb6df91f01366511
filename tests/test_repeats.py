"""Duplicate detection in tables that are too large for a full group-by."""

import pytest
from pyspark.sql.functions import count

from orderloom.operators import audit, defects
from orderloom.operators.cleaning import clean_orders
from orderloom.operators.rows import drop_duplicate_rows
from orderloom.operators.trends import rank_products
from orderloom.plans.consolidation import Delivery, consolidate
from orderloom.plans.order_tables import CurrentOrders
from orderloom.scaling.limits import TASK_ROWS_SETTING
from orderloom.scaling.repeats import count_equal_rows
from orderloom.schema import ORDER_COLUMNS
from tests.support import settings, table, values
from tests.work import work_done


def measure_shuffle_ratio(spark, folder, job) -> float:
    """Return a job's shuffle bytes relative to a plain distinct() on the same synthetic raw orders."""
    columns = [
        f"md5(concat('{name}', id % 9900)) AS {name}"
        for name in ("order_id", "category", "region")
    ]
    columns += [
        "'Lamp' AS product",
        "'1' AS qty",
        "'5' AS unit_price",
        "'0' AS discount",
    ]
    orders = spark.range(10_000).selectExpr(
        *columns, "timestamp_ntz'2024-01-05' AS order_date"
    )
    orders.write.parquet(f"{folder}/raw")
    raw_df = spark.read.parquet(f"{folder}/raw")
    with work_done(spark) as baseline_metrics:
        raw_df.distinct().toArrow()
    with settings(spark, {TASK_ROWS_SETTING: "1000"}), work_done(spark) as metrics:
        job(raw_df)
    return metrics.bytes_shuffled / baseline_metrics.bytes_shuffled


def measure_memory_growth(spark, job) -> float:
    """Return the growth factor of peak task memory for 10x the synthetic orders at a fixed partition count."""
    peak_memory = []
    for num_rows in (60_000, 600_000):
        columns = [
            f"string(id % {num_rows - 100}) AS order_id",
            "timestamp_ntz'2024-01-05' AS order_date",
        ]
        columns += [
            f"'1' AS {name}" for name in ORDER_COLUMNS if not name.startswith("order_")
        ]
        raw_df = spark.range(num_rows, numPartitions=2).selectExpr(*columns)
        with settings(spark, {TASK_ROWS_SETTING: "10000"}), work_done(spark) as metrics:
            assert job(raw_df).toArrow().num_rows == num_rows - 100
        peak_memory.append(metrics.most_task_memory)
    return peak_memory[1] / peak_memory[0]


def measure_memory_ratio_with_duplicates(spark, job) -> float:
    """Return a job's peak task memory relative to a distinct() baseline. Each synthetic order appears twice."""
    columns = [
        "string(id % 150000) AS order_id",
        "timestamp_ntz'2024-01-05' AS order_date",
    ]
    string_columns = [name for name in ORDER_COLUMNS if not name.startswith("order_")]
    columns += [f"repeat(string(id % 150000), 8) AS {name}" for name in string_columns]
    raw_df = spark.range(300_000, numPartitions=2).selectExpr(*columns)

    def compute_checksum(deduplicated_df):
        return job(deduplicated_df).selectExpr("count(*)", "sum(hash(*))").first()

    with work_done(spark) as baseline_metrics:
        expected = compute_checksum(raw_df.distinct())
    conf = {TASK_ROWS_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "256k"}
    with settings(spark, conf), work_done(spark) as metrics:
        assert compute_checksum(drop_duplicate_rows(raw_df)) == expected
    return metrics.most_task_memory / baseline_metrics.most_task_memory


def test_prefiltered_duplicate_counts_match_group_by(spark, large_data_plans):
    hash_collisions = [
        ("a", None, 1.0, [1]),
        (None, "a", 1.0, [1]),
        (None, "a", 1.0, [2]),
    ]
    signed_zeros = [
        ("z", "z", 0.0, None),
        ("z", "z", -0.0, None),
        ("lone", "z", -0.0, None),
    ]
    duplicates = [(None, None, None, None), ("n", "n", float("nan"), [])] * 30
    unique = [(str(n), "x", float(n), [n]) for n in range(300)]
    df = table(
        spark,
        "a string, b string, v double, w array<int>",
        hash_collisions + signed_zeros + duplicates + unique,
    )
    expected = df.groupBy(*df.columns).agg(count("*").alias("n"))
    assert sorted(map(repr, count_equal_rows(df, "n").collect())) == sorted(
        map(repr, expected.collect())
    )


def test_rejected_orders_limits_shuffle_size(spark, tmp_path):
    def job(raw_df):
        assert (
            values(audit.rejected_orders(raw_df), "reason", "copies")
            == [("duplicate", 2)] * 100
        )

    assert measure_shuffle_ratio(spark, tmp_path, job) < 0.4


def test_consolidate_limits_shuffle_size(spark, tmp_path):
    def job(raw_df):
        summary_df = consolidate({"shop": Delivery.of_table(raw_df)}, f"{tmp_path}/out")
        assert values(summary_df, "duplicates", "clean_rows") == [(100, 9900)]

    assert measure_shuffle_ratio(spark, tmp_path, job) < 0.4


def test_rank_products_limits_shuffle_size(spark, tmp_path):
    assert (
        measure_shuffle_ratio(
            spark, tmp_path, lambda df: rank_products(clean_orders(df)).toArrow()
        )
        < 0.4
    )


def test_cleaning_audit_limits_shuffle_size(spark, tmp_path):
    assert (
        measure_shuffle_ratio(
            spark, tmp_path, lambda df: audit.cleaning_audit(df).toArrow()
        )
        < 0.4
    )


def test_repaired_values_limits_shuffle_size(spark, tmp_path):
    assert (
        measure_shuffle_ratio(
            spark, tmp_path, lambda df: audit.repaired_values(df).toArrow()
        )
        < 0.4
    )


def test_deduplication_limits_shuffle_size(spark, tmp_path):
    assert (
        measure_shuffle_ratio(
            spark, tmp_path, lambda df: drop_duplicate_rows(df).toArrow()
        )
        < 0.4
    )


def test_inject_defects_after_deduplication_matches_distinct_baseline(spark, tmp_path):
    actual = []

    def job(raw_df):
        actual.extend(values(defects.inject_defects(drop_duplicate_rows(raw_df))))

    assert measure_shuffle_ratio(spark, tmp_path, job) < 0.4
    assert actual == values(
        defects.inject_defects(spark.read.parquet(f"{tmp_path}/raw").distinct())
    )


def test_inject_duplicates_after_deduplication_matches_distinct_baseline(
    spark, tmp_path
):
    actual = []

    def job(raw_df):
        actual.extend(values(defects.inject_duplicates(drop_duplicate_rows(raw_df))))

    assert measure_shuffle_ratio(spark, tmp_path, job) < 0.4
    assert actual == values(
        defects.inject_duplicates(spark.read.parquet(f"{tmp_path}/raw").distinct())
    )


def test_current_orders_initialization_limits_shuffle_size(spark, tmp_path):
    current_orders = CurrentOrders(spark, f"{tmp_path}/current")
    assert measure_shuffle_ratio(spark, tmp_path, current_orders.initialize) < 0.4
    assert current_orders.read().count() == 9900


def test_deduplication_memory_is_bounded_as_input_grows(spark):
    assert measure_memory_growth(spark, drop_duplicate_rows) < 1.5


def test_inject_defects_memory_is_bounded_as_input_grows(spark):
    assert (
        measure_memory_growth(
            spark, lambda df: defects.inject_defects(drop_duplicate_rows(df))
        )
        < 1.5
    )


def test_inject_duplicates_memory_is_bounded_as_input_grows(spark):
    def get_original_rows(raw_df):
        return defects.inject_duplicates(drop_duplicate_rows(raw_df)).where(
            "copy_no = 0"
        )

    assert measure_memory_growth(spark, get_original_rows) < 1.5


def test_inject_defects_memory_is_bounded_on_fully_duplicated_input(spark):
    assert measure_memory_ratio_with_duplicates(spark, defects.inject_defects) < 0.25


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_hot_key_among_many_duplicates_does_not_skew_tasks(spark, broadcast):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id < 30000 THEN id % 7000 ELSE id END"
    )
    value_expr = "double(CASE WHEN id % 2 = 0 THEN 'NaN' WHEN id % 3 = 0 THEN '-0.0' ELSE '0.0' END)"
    df = spark.range(40_000, numPartitions=4).selectExpr(
        f"{key_expr} AS count", f"{value_expr} AS v"
    )
    expected = df.groupBy(*df.columns).agg(count("*").alias("n")).collect()
    conf = {
        TASK_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
    }
    with settings(spark, conf), work_done(spark) as metrics:
        actual = count_equal_rows(df, "n").collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert metrics.most_shuffled_to_a_task < 3000


def test_inject_duplicates_memory_is_bounded_on_fully_duplicated_input(spark):
    assert measure_memory_ratio_with_duplicates(spark, defects.inject_duplicates) < 0.25


def test_inject_duplicates_memory_is_bounded_when_duplicates_span_hundreds_of_tasks(
    spark,
):
    def compute_checksum(deduplicated_df):
        return (
            defects.inject_duplicates(deduplicated_df)
            .selectExpr("count(*)", "sum(hash(*))")
            .first()
        )

    # Each synthetic order appears twice.
    columns = [
        f"repeat(string(id % 110000), 8) AS {name}"
        for name in ORDER_COLUMNS
        if name != "order_date"
    ]
    columns += ["timestamp_ntz'2024-01-05' AS order_date"]
    raw_df = spark.range(220_000, numPartitions=2).selectExpr(*columns)
    expected = compute_checksum(raw_df.distinct())
    peak_memory = []
    for num_tasks in (22, 220):
        conf = {
            TASK_ROWS_SETTING: str(220_000 // num_tasks),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with settings(spark, conf), work_done(spark) as metrics:
            assert compute_checksum(drop_duplicate_rows(raw_df)) == expected
        peak_memory.append(metrics.most_task_memory)
    assert peak_memory[1] < 1.5 * peak_memory[0]


@pytest.mark.parametrize(("partitions", "most_scans"), [(2, 6), (128, 5)])
def test_duplicate_counts_across_hundreds_of_tasks_are_exact_with_bounded_scans(
    spark, partitions, most_scans
):
    key_expr = (
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN -id ELSE id % 1000 END"
    )
    value_expr = "double(CASE WHEN id % 2 = 0 THEN 'NaN' WHEN id % 3 = 0 THEN '-0.0' ELSE '0.0' END)"
    df = spark.range(2560, numPartitions=partitions).selectExpr(
        f"{key_expr} AS count", f"{value_expr} AS v"
    )
    expected = df.groupBy(*df.columns).agg(count("*").alias("n")).collect()
    with settings(spark, {TASK_ROWS_SETTING: "10"}), work_done(spark) as metrics:
        actual = count_equal_rows(df, "n").collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert 0 < metrics.scans_of(2560) <= most_scans
