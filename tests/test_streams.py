"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from orderloom.queries.inputs import raw_orders
from orderloom.scaling.staging import checkpoint_folder
from orderloom.sources import commits
from orderloom.sources.commits import BatchTable
from orderloom.sources.files import list_names
from orderloom.streaming import messages, orders
from orderloom.streaming.feed import FeedJob, read_feed
from orderloom.streaming.net_sales import NetSalesStream
from tests.support import (
    assert_same_table,
    expected_table,
    feed,
    make_message,
    run_sql,
    settings,
    stopped_before_publishing,
    values,
)

JOBS = {
    "stream_clean_orders": orders.CleanOrderStream,
    "stream_fraud_alerts": orders.FraudAlertStream,
    "stream_hourly_revenue": orders.HourlyRevenueStream,
    "stream_restock_priority": orders.RestockStream,
    "stream_net_sales": NetSalesStream,
    "stream_latest_orders": messages.LatestOrderStream,
    "stream_quality_monitor": messages.QualityMonitorStream,
}


@pytest.fixture(scope="module")
def odd_history(spark, odd_shop):
    return raw_orders(spark, odd_shop)


@pytest.fixture
def deliver(spark, odd_shop, tmp_path):
    """Return a function that writes selected thirds of the shuffled feed to a directory and streams from it."""
    feed_table = pq.read_table(f"{odd_shop}/order_feed.parquet")
    shuffled_indices = random.Random(8).sample(
        range(feed_table.num_rows), feed_table.num_rows
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_stream_parts(*parts):
        for part in parts:
            pq.write_table(
                feed_table.take(shuffled_indices[part::3]),
                input_dir / f"{part}.parquet",
            )
        return read_feed(spark, str(input_dir), files_per_batch=1)

    return write_and_stream_parts


@pytest.mark.parametrize("name", JOBS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_shop, odd_history, deliver, tmp_path, name
):
    def create_job(history_df):
        extra_args = [history_df] if issubclass(JOBS[name], orders.CleaningJob) else []
        return JOBS[name](spark, str(tmp_path / "job"), *extra_args)

    with stopped_before_publishing(name="batch-1"):
        create_job(odd_history).catch_up(deliver(0, 1))
    changed_history_df = odd_history.where("region = 'East'")
    result = create_job(changed_history_df).catch_up(deliver(2))
    assert_same_table(result.toArrow(), expected_table(name, odd_shop))


def test_batch_committed_to_one_of_two_sinks_is_not_duplicated_on_retry(
    spark, odd_shop, odd_history, deliver, tmp_path
):
    job = orders.CleanOrderStream(spark, str(tmp_path / "job"), odd_history)
    with stopped_before_publishing("quarantine", "batch-1"):
        job.catch_up(deliver(0, 1, 2))
    clean_rows = job.catch_up(deliver()).toArrow()
    assert_same_table(clean_rows, expected_table("stream_clean_orders", odd_shop))
    distinct_rows = run_sql(
        "SELECT DISTINCT * EXCLUDE (feed_id, received_at) FROM order_feed", odd_shop
    )
    assert clean_rows.num_rows + job.quarantine.read().count() == distinct_rows.num_rows


def test_state_store_uses_rocksdb_without_changing_session_config(
    spark, deliver, tmp_path
):
    query = messages.QualityMonitorStream(spark, str(tmp_path / "job")).start(
        deliver(0), availableNow=True
    )
    query.awaitTermination()
    assert any(
        "rocksdb" in name
        for name in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_stores_only_keys_and_runs_per_partition_first(
    spark, deliver, tmp_path
):
    messages.LatestOrderStream(spark, str(tmp_path / "job")).catch_up(deliver(0))
    reader = spark.read.format("statestore").option(
        "path", str(tmp_path / "job" / "checkpoint")
    )
    state_dfs = [
        reader.option("operatorId", operator_id).load().select("key.*", "value.*")
        for operator_id in (1, 0)
    ]
    state_columns = [
        [name for name, dtype in state_df.dtypes if dtype != "void"]
        for state_df in state_dfs
    ]
    assert list(map(sorted, state_columns)) == [["_key", "_partition"], ["_key"]]


def test_micro_batch_leaves_no_files_in_checkpoint_dir(
    spark, odd_history, deliver, tmp_path
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job = orders.CleanOrderStream(spark, str(tmp_path / "job"), odd_history)
        initial_entries = set(list_names(spark, checkpoint_folder(spark)))
        job.catch_up(deliver(0))
    assert set(list_names(spark, checkpoint_folder(spark))) <= initial_entries


class MessageLog(FeedJob):
    """Streaming job that appends the ID of each new message to a table."""

    identity = ("feed_id",)

    def __init__(self, spark, output):
        super().__init__(spark, output)
        self.ids = BatchTable(spark, f"{output}/ids", "feed_id bigint", max_batches=3)

    def route(self, messages):
        return {self.ids: messages}

    def result(self):
        return self.ids.read()


def test_many_batches_are_compacted_across_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_MARKERS_PER_FOLDER", 7)
    feed_table = feed(
        spark, *[make_message(feed_id, "a") for feed_id in range(41)]
    ).toArrow()
    (tmp_path / "inbox").mkdir()
    for file_index in range(40):
        pq.write_table(
            feed_table.slice(file_index, 2),
            tmp_path / "inbox" / f"{file_index:02d}.parquet",
        )
    stream_df = read_feed(spark, str(tmp_path / "inbox"), files_per_batch=1)

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        with stopped_before_publishing(name="merged.2.1"):
            MessageLog(spark, str(tmp_path / "job")).catch_up(stream_df)
        ids_df = MessageLog(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert values(ids_df, "feed_id") == list(range(41))
    assert len({path.rpartition("/")[0] for path in ids_df.inputFiles()}) <= 8
