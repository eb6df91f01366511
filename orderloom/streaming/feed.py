"""The streaming source for the order feed, and the base class for jobs that consume it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.draws import row_hash
from orderloom.scaling.limits import shuffle_partitions
from orderloom.scaling.staging import released_afterwards, scratch_path
from orderloom.schema import FEED_SCHEMA
from orderloom.sources import files
from orderloom.sources.commits import BatchTable

FILES_PER_BATCH = 1000
_BATCH_PREFIX = "batch-"

# Duplicates must be detected however late they arrive, so state cannot be expired by a watermark.
# RocksDB keeps state on disk rather than on the heap, changelog checkpointing uploads only each
# batch's changes, and disabling row count tracking speeds up writes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream of messages.

    Each micro-batch processes at most ``files_per_batch`` files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so pass a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def replay_feed(feed: DataFrame, batches: int) -> DataFrame:
    """Replay a stored feed as a stream of at least ``batches`` micro-batches, for backfills and testing."""
    spark = feed.sparkSession
    replay_dir = scratch_path(spark, "replay")
    file_count = max(batches, shuffle_partitions(spark))
    feed.repartition(file_count).write.parquet(replay_dir)
    return read_feed(spark, replay_dir, min(file_count // batches, FILES_PER_BATCH))


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns``, keeping the first row. The state key is at most 16 bytes.

    Duplicates are dropped per input partition first, so a hot key cannot overload a single task.
    """
    digest = struct(*[row_hash(key_columns, seed) for seed in (1, 2)])
    key = col(key_columns[0]) if len(key_columns) == 1 else digest
    keyed = stream.withColumns({"_key": key, "_partition": spark_partition_id()})
    return (
        keyed.dropDuplicates(["_key", "_partition"])
        .dropDuplicates(["_key"])
        .drop("_key", "_partition")
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FeedJob(ABC):
    """A streaming job that deduplicates messages and writes each micro-batch to its tables exactly once.

    Each table tracks its last committed batch, so a batch replayed after a restart is written only to
    tables that have not committed it. The tables and the stream checkpoint are stored under ``output``.
    """

    identity: Sequence[str]
    """The columns that form the deduplication key."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def route(self, messages: DataFrame) -> dict[BatchTable, DataFrame]:
        """Return the rows to write to each table for a batch of new messages."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            deduplicate_stream(feed, self.identity)
            .writeStream.foreachBatch(self._add_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
        )
        with _state_store_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/{name}", schema, merge_fn)

    def _add_batch(self, messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        try:
            # Consume the whole batch even if every table already has it, because this commits the state.
            messages.count()
            with released_afterwards(self.spark):
                for table, df in self.route(messages).items():
                    last_batch = table.last_batch() or ""
                    if (
                        not last_batch.startswith(_BATCH_PREFIX)
                        or int(last_batch.removeprefix(_BATCH_PREFIX)) < batch_id
                    ):
                        table.add(f"{_BATCH_PREFIX}{batch_id}", df)
        finally:
            messages.unpersist()
