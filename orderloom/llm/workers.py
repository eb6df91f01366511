"""Run NumPy and Arrow code in Spark's Python workers, on size-limited batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from orderloom.scaling.staging import scratch_path
from orderloom.sources import files

Value = TypeVar("Value")

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "orderloom-code.zip"
SLICE_BYTES = 4 * 2**20


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors via the shared checkpoint directory.

    If the library was itself imported from an archive, assume it was distributed with ``--py-files``.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_path(spark, 'code')}/{_ARCHIVE}"
    file_system, hadoop_path = files.resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    stream.write(buffer.getvalue())
    stream.close()
    sc.addPyFile(path)


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model of bounded size. Each worker reuses its copy, including caches, across tasks."""
    distribute_library(spark)
    return spark.sparkContext.broadcast(value)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into roughly equal slices of at most ``slice_bytes`` plus one text.

    After the last slice, unused Arrow memory is released to the OS to keep idle workers' memory use low.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    total_bytes = max(1, sizes.sum())
    slice_ids = (
        (np.cumsum(sizes) - sizes) * -(-total_bytes // slice_bytes) // total_bytes
    )
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It is broadcast, so it must be picklable."""
    broadcast_func = share(spark, func)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[rows])
                for rows in text_slices(texts, slice_bytes)
            ]
        )

    return text_udf(sanitized_text())
