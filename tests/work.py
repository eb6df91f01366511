"""Collect Spark task metrics, such as rows read and shuffled, from the event log of jobs run in a ``with`` block."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read_by_stage: Counter = field(default_factory=Counter)
    rows_shuffled: int = 0
    most_shuffled_to_a_task: int = 0
    bytes_shuffled: int = 0
    bytes_written: int = 0
    most_task_memory: int = 0

    def scans_of(self, row_count: int) -> int:
        """Estimate the number of full scans of a table with ``row_count`` rows from per-stage input counts."""
        return sum(
            round(rows_read / row_count)
            for rows_read in self.rows_read_by_stage.values()
        )

    def add(self, task_event: dict) -> None:
        metrics = task_event["Task Metrics"]
        self.rows_read_by_stage[task_event["Stage ID"]] += metrics["Input Metrics"][
            "Records Read"
        ]
        self.rows_shuffled += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.bytes_shuffled += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        self.bytes_written += metrics["Output Metrics"]["Bytes Written"]
        self.most_task_memory = max(
            self.most_task_memory, metrics["Peak Execution Memory"]
        )
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        self.most_shuffled_to_a_task = max(
            self.most_shuffled_to_a_task, shuffle_rows_read
        )


@contextmanager
def work_done(spark: SparkSession):
    """Yield a ``JobMetrics`` that is populated when the ``with`` block exits."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as events:
            for line in events:
                if (
                    line.startswith('{"Event":"SparkListenerTaskEnd"')
                    and '"Task Metrics"' in line
                ):
                    metrics.add(json.loads(line))
