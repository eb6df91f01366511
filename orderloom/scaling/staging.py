"""Materialization of intermediate results in the cluster's shared checkpoint directory.

The results are stored outside the executors, so losing an executor never triggers recomputation.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from orderloom.scaling.limits import broadcast_threshold_bytes
from orderloom.schema import all_columns
from orderloom.sources import files

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_cleanup_paths: ContextVar[list[str]] = ContextVar("to_release")


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with measured upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def broadcastable(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= broadcast_threshold_bytes(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> "SizedTable":
        """Select columns, keeping the existing size bounds."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column | str) -> "SizedTable":
        """Filter rows, keeping the existing size bounds."""
        return replace(self, frame=self.frame.where(condition))


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if shared_dir:
        if current_dir is None or current_dir.rpartition("/")[0] != files.qualify_path(
            spark, shared_dir
        ).rstrip("/"):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``stage`` and ``checkpoint`` created inside the block.

    Intended for jobs that write out all their results, so that long-running sessions and streams do not leak files.
    """
    created_paths: list[str] = []
    token = _cleanup_paths.set(created_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in created_paths:
            file_system, hadoop_path = files.resolve(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def stage(
    frame: DataFrame, label: str = "stage", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a large result as Parquet, so that later passes read only the columns they need.

    The directory must be new, or the write fails. It is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.mode("errorifexists").partitionBy(*partition_by).parquet(
        path, compression="zstd"
    )
    file_system, hadoop_path = files.resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _cleanup_paths.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame, **measures: Column) -> SizedTable:
    """Checkpoint an auxiliary table, collecting its size and any extra ``measures`` in the same pass.

    At worst a retried task is counted twice, so the sizes are safe to use as upper bounds.
    """
    checkpoint_folder(frame.sparkSession)
    observation_name = f"size-{uuid.uuid4().hex}"
    # Renaming gives the columns new expression IDs. Otherwise, column references can be ambiguous
    # when a checkpoint is joined with its source.
    renamed = frame.toDF(*frame.columns)
    # Observe the metrics by name. An ``Observation`` object would make the session unserializable,
    # along with every Spark ML model fitted afterwards.
    observed = renamed.observe(
        observation_name, count("*"), F.sum(_row_bytes(frame)), *measures.values()
    )
    checkpointed = observed.checkpoint()
    _cleanup_paths.get([]).append(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    metrics = observed._jdf.queryExecution().observedMetrics().apply(observation_name)
    row_count, size_bytes, *measure_values = (
        metrics.get(index) for index in range(metrics.length())
    )
    return SizedTable(
        checkpointed, row_count, size_bytes or 0, dict(zip(measures, measure_values))
    )


def collect_as_constant(aggregate_df: DataFrame) -> DataFrame:
    """Collect a single-row global aggregate into a local relation, so that rereading it triggers no Spark job."""
    return aggregate_df.sparkSession.createDataFrame(aggregate_df.toArrow())


def prevent_filter_pushdown(frame: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into ``frame``, without materializing it.

    Pushing a filter through a projection evaluates the projected columns twice, which costs more than it
    saves for parsed and title-cased strings. Spark never pushes filters past an observation.
    """
    return frame.observe(f"rows-{uuid.uuid4().hex}", count("*"))


def _row_bytes(frame: DataFrame) -> Column:
    size_bytes = lit(8 * (1 + len(frame.columns))).cast("long")
    for column, schema_field in zip(all_columns(frame), frame.schema):
        if isinstance(schema_field.dataType, _VARIABLE_WIDTH_TYPES):
            size_bytes += coalesce(octet_length(column.cast("string")) + 8, lit(0))
    return size_bytes
