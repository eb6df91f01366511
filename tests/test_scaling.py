"""Check the distributed primitives against brute-force reference results."""

import math
import random
import sys
from collections import Counter
from itertools import accumulate
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from orderloom.operators.cleaning import clean_orders
from orderloom.scaling import joins, limits, quantiles, ranking, staging
from orderloom.scaling.components import connected_components
from orderloom.scaling.parallel import run_concurrently
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_by_key,
    physical_plan,
    raw_orders,
    settings,
    table,
    values,
)
from tests.work import work_done

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]


def make_edge_case_groups() -> dict[str, list[tuple[float, int]]]:
    """Return (value, weight) pairs covering wide ranges, adjacent doubles, ties, extremes and tiny groups."""
    rng = random.Random(5)
    return {
        "spread": [(rng.lognormvariate(5, 3), rng.randint(1, 4)) for _ in range(1500)],
        "packed": [(1 + step * sys.float_info.epsilon, 1) for step in range(1000)],
        "tied": [(float(rng.choice([0, 5, 5, 10])), 1) for _ in range(500)],
        "signed": [(rng.gauss(0, 1e-200), 1) for _ in range(300)]
        + [(0.0, 1), (-1e300, 1)],
        "heavy": [(1.0, 1), (1.0001, 1000), (1.0002, 1), (7.0, 0)],
        "pair": [(100.0, 1), (100.01, 1)],
        "single": [(-3.0, 1)],
    }


def compute_numpy_quantiles(weighted_values) -> list[float]:
    samples, weights = zip(*weighted_values)
    return np.quantile(np.repeat(samples, weights), PROBABILITIES).tolist()


def strict_approx(expected):
    return pytest.approx(expected, rel=4e-16, abs=0)


@pytest.mark.parametrize(
    ("task_rows", "group_rows"),
    [(4, math.inf), (60_000, math.inf), (60_000, 4000)],
    ids=["all groups narrowed", "large groups narrowed", "none narrowed"],
)
def test_group_quantiles_are_exact(spark, either_plan, task_rows, group_rows):
    groups = make_edge_case_groups()
    rows = [(key, *entry) for key, entries in groups.items() for entry in entries]
    df = table(
        spark, "k string, v double, w long", [*rows, (None, 1.0, 1), ("pair", None, 5)]
    )
    with settings(spark, {limits.TASK_ROWS_SETTING: str(task_rows)}):
        actual = quantiles.group_quantiles(
            df,
            ["k"],
            {"v": col("v")},
            PROBABILITIES,
            weight=col("w"),
            group_rows=group_rows,
        ).collect()
    assert {row.k for row in actual} == set(groups)
    for row in actual:
        assert row.v == strict_approx(compute_numpy_quantiles(groups[row.k]))
        assert row.v_count == sum(weight for _, weight in groups[row.k])


@pytest.mark.parametrize("name", make_edge_case_groups())
def test_overall_quantiles_are_exact(spark, either_plan, name):
    weighted_values = make_edge_case_groups()[name]
    df = table(spark, "v double, w long", [*weighted_values, (None, 3)])
    actual = quantiles.overall_quantiles(df, col("v"), PROBABILITIES, col("w"))
    assert actual == strict_approx(compute_numpy_quantiles(weighted_values))


def test_all_null_column_has_null_quantiles(spark):
    assert quantiles.overall_quantiles(
        table(spark, "v double", [(None,)]), col("v"), [0.5]
    ) == [None]


def skewed_rows(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 500)
    return spark.range(30_000).withColumn("k", join_key)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = skewed_rows(spark)
    lookup = spark.range(0, 600, 2).selectExpr("int(id) AS k", "id * 7 AS v")
    joined_df = joins.lookup_join(df, staging.checkpoint(lookup), ["k"], how)
    assert values(joined_df) == values(df.join(lookup, "k", how))


def test_shuffle_join_spreads_hot_key_across_partitions(spark, large_data_plans):
    lookup = staging.checkpoint(spark.range(500).selectExpr("id AS k", "id AS v"))
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = joins.lookup_join(skewed_rows(spark), lookup, ["k"])
        partition_sizes = Counter(
            values(joined_df.withColumn("task", spark_partition_id()), "task")
        )
    assert max(partition_sizes.values()) < 2 * 30_000 / 20


def test_thousands_of_frequent_keys_do_not_skew_partitions(spark, large_data_plans):
    join_key = when(col("id") % 3 > 0, col("id") % 12_001).otherwise(-1)
    df = spark.range(360_000).withColumn("k", join_key)
    lookup = spark.range(-1, 12_001).toDF("k")
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = joins.lookup_join(df, staging.checkpoint(lookup), ["k"])
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 1.5 * 360_000 / 20


def test_hot_key_detection_does_not_cap_key_count(spark):
    df = spark.range(120_000, numPartitions=1).select((col("id") % 12_000).alias("k"))
    with settings(
        spark, {"spark.sql.shuffle.partitions": "4000", limits.TASK_ROWS_SETTING: "4"}
    ):
        assert joins._find_hot_keys(df, ["k"]).num_rows == 12_000


def test_join_on_unique_key_skips_full_key_count(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup = staging.checkpoint(spark.range(10))
        with work_done(spark) as metrics:
            joins.lookup_join(spark.range(1_000_000), lookup, ["id"])
    assert 0 < metrics.rows_shuffled < 2000


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, large_data_plans):
    duplicates_df = spark.range(9000, numPartitions=30).select(lit(0).alias("id"))
    joined_df = joins.lookup_join(
        duplicates_df, staging.checkpoint(spark.range(5)), ["id"], "semi"
    )
    partition_sizes = Counter(
        values(joined_df.withColumn("task", spark_partition_id()), "task")
    )
    assert max(partition_sizes.values()) <= 9000 / 2


def test_chained_lookup_joins_scan_input_once(spark, large_data_plans):
    df = skewed_rows(spark)
    lookup = staging.checkpoint(spark.range(9).toDF("k"))
    for _ in range(4):
        df = joins.lookup_join(df, lookup, ["k"])
    assert physical_plan(df).count("Range (0, 30000") == 1


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert limits.broadcast_threshold_bytes(spark) == 102_400
        assert staging.checkpoint(
            spark.range(100).withColumn("t", lit("x"))
        ).broadcastable
        assert not staging.checkpoint(
            spark.range(100).withColumn("t", lit("x" * 2000))
        ).broadcastable


def test_positions_and_running_totals_span_partitions(spark, large_data_plans):
    keys = random.Random(2).sample(range(10_000), 2000)
    df = table(spark, "k int, v double", [(key, key % 13 - 4.0) for key in keys])
    sorted_keys = sorted(keys, reverse=True)

    positions = collect_by_key(ranking.with_position(df, [desc("k")], "n"), "k", "n")
    assert [positions[key] for key in sorted_keys] == list(range(1, 2001))
    running_totals = collect_by_key(
        ranking.with_running_totals(df, [desc("k")], {"s": col("v")}), "k", "s"
    )
    assert [running_totals[key] for key in sorted_keys] == list(
        accumulate(key % 13 - 4 for key in sorted_keys)
    )


def test_duplicate_rows_get_unique_positions(spark, large_data_plans):
    numbered_df = ranking.with_position(
        spark.range(900).selectExpr("id % 3 AS k"), ["k"], "n"
    )
    assert values(numbered_df, "n", "k") == [(n + 1, n // 300) for n in range(900)]


def test_top_k_rows(spark, either_plan):
    top_df = ranking.top_k_rows(spark.range(100), [desc("id")], 3, "n")
    assert values(top_df, "n", "id") == [(1, 99), (2, 98), (3, 97)]


def test_top_k_over_many_partitions_uses_tree_reduction_without_staging(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}), patch.object(
        ranking, "stage"
    ) as mock_stage:
        top_df = ranking.top_k_rows(
            spark.range(100_000, numPartitions=8), [desc("id")], 50, "n"
        )
        with work_done(spark) as metrics:
            assert values(top_df, "n", "id") == [(n, 100_000 - n) for n in range(1, 51)]
    mock_stage.assert_not_called()
    assert 8 * 50 <= metrics.rows_shuffled <= (8 + 2) * 50


def test_checkpointed_join_task_estimate_reflects_checkpoint_size(spark):
    ids = spark.range(1_000_000)
    assert (
        limits.estimate_task_count(
            staging.checkpoint(ids.join(ids, "id").where("id < 5")).frame
        )
        <= 8
    )


@pytest.mark.parametrize("k", [700, 5000])
def test_top_per_group_does_not_shuffle_entire_group_to_one_task(spark, k):
    df = spark.range(200_000, numPartitions=16).withColumn("g", col("id") < 10)
    conf = {**LARGE_DATA_SETTINGS, limits.TASK_ROWS_SETTING: str(4 * k)}
    with settings(spark, {**conf, "spark.sql.shuffle.partitions": "64"}), work_done(
        spark
    ) as metrics:
        top_rows = values(ranking.top_per_group(df, ["g"], ["id"], k), "id", "rank")
    assert top_rows == [(n, n + 1) for n in range(10)] + [
        (n + 10, n + 1) for n in range(k)
    ]
    assert metrics.most_shuffled_to_a_task <= 200_000 / 4


def test_spark_ml_models_work_after_cleaning(spark):
    orders = clean_orders(
        raw_orders(spark, *[{"qty": str(qty)} for qty in range(1, 9)])
    )
    labelled_df = orders.withColumn("label", (col("qty") > 4).cast("double"))
    training_df = VectorAssembler(
        inputCols=["revenue"], outputCol="features"
    ).transform(labelled_df)
    predictions_df = (
        LogisticRegression(maxIter=5).fit(training_df).transform(training_df)
    )
    assert values(predictions_df, "label", "prediction") == [(0, 0)] * 4 + [(1, 1)] * 4


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(4).sample(range(5000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    actual = collect_by_key(
        connected_components(table(spark, "a long, b long", edges)), "node", "root"
    )
    components = (chain, star, ring)
    assert actual == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


def test_checkpoint_can_be_joined_to_its_source_without_aqe(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        components_df = connected_components(
            table(spark, "a long, b long", [(1, 2), (2, 3), (3, 4)])
        )
        assert values(components_df) == [(2, 1), (3, 1), (4, 1)]


def test_intermediate_tables_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": f"{tmp_path}/"}
    ):
        staging.stage(spark.range(3))
        staging.checkpoint(spark.range(3))
    (app_dir,) = tmp_path.iterdir()
    assert sorted(path.name.split("-")[0] for path in app_dir.iterdir()) == [
        "rdd",
        "stage",
    ]


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])


def test_concurrent_actions_inherit_job_properties_but_do_not_share_them(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def relabel(label: str) -> tuple[str, str]:
        inherited_label = context.getLocalProperty("label")
        context.setLocalProperty("label", label)
        barrier.wait()
        return inherited_label, context.getLocalProperty("label")

    context.setLocalProperty("label", "caller")
    actual = run_concurrently(spark, [lambda: relabel("a"), lambda: relabel("b")])
    context.setLocalProperty("label", None)
    assert actual == [("caller", "a"), ("caller", "b")]


@pytest.mark.parametrize(
    ("threshold", "most_shuffled"), [("8k", 12_000), ("-1", 35_000)]
)
def test_partial_broadcast_join_shuffles_only_infrequent_keys(
    spark, threshold, most_shuffled
):
    join_key = when(col("id") % 5 > 0, col("id") % 7).when(
        col("id") % 100 > 0, col("id") % 1201
    )
    df = spark.range(30_000).withColumn("k", join_key)
    lookup = staging.checkpoint(
        df.where("k < 1000").groupBy("k").count().withColumn("v", col("k") * 7)
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), work_done(spark) as metrics:
        actual = values(joins.partial_broadcast_join(df, lookup, ["k"]))
    assert actual == values(df.join(lookup.frame.drop("count"), "k", "left"))
    assert metrics.rows_shuffled < most_shuffled
