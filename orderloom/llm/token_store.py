"""Distributed reads and writes of a tokenized corpus, stored as binary files of compressed planes.

``<path>/files`` holds the data files, in the ``plane_files`` format. ``<path>/manifest`` is a Parquet
table that lists each file and its token offset in the corpus. Every task attempt writes its own files,
and only files from attempts that Spark commits are listed, so a lost executor leaves at worst an
orphan file that is never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from orderloom.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from orderloom.llm.tokenizing import Encoder
from orderloom.llm.words import binary_array
from orderloom.llm.workers import share, distribute_library, text_slices, sanitized_text
from orderloom.scaling.limits import shuffle_partitions
from orderloom.scaling.ranking import with_running_totals
from orderloom.scaling.staging import stage
from orderloom.sources import files

_READ_BATCH_SIZE = 2**21


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    layout: PlaneLayout = PlaneLayout(),
    *,
    file_ids: int = 2**28,
) -> None:
    """Tokenize every ``text`` and write the token ids in ascending order of ``doc_id``.

    A null or empty text is stored as just the end id. Null ids sort first, rows with the same id are
    ordered by a hash of their text, and duplicate rows are kept. A task rolls over to a new file at a
    document boundary once it has written ``file_ids`` tokens. ``path`` must be on a file system that
    both Spark and PyArrow can access, and must not contain a completed store.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{path}/_COMPLETE"):
        raise FileExistsError(f"{path} already holds a token store")
    broadcast_encoder = share(spark, encoder)
    folder = _arrow_uri(spark, f"{path}/files")

    # The input partition id is the final tiebreaker, so even duplicate rows can be split across partitions.
    tiebreakers = {"digest": xxhash64("text"), "origin": spark_partition_id()}
    texts = documents.select(col("doc_id").cast("long"), sanitized_text()).withColumns(
        tiebreakers
    )
    sorted_texts = texts.repartitionByRange(
        "doc_id", *tiebreakers
    ).sortWithinPartitions("doc_id", *tiebreakers)
    file_stats = sorted_texts.mapInArrow(
        lambda batches: _write_files(
            batches, folder, broadcast_encoder.value, layout, file_ids
        ),
        "file string, n_documents long, n_tokens long",
    )
    file_offsets = with_running_totals(
        stage(file_stats, "token-files"), ["file"], {"end": col("n_tokens")}
    )
    manifest = file_offsets.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    )
    manifest.write.mode("overwrite").parquet(f"{path}/manifest")
    files.create_marker(spark, f"{path}/_COMPLETE")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every stored document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers.
    """
    if not files.exists(spark, f"{path}/_COMPLETE"):
        raise FileNotFoundError(f"no finished token store in {path}")
    distribute_library(spark)
    manifest = spark.read.parquet(f"{path}/manifest").select("file", "start")
    return manifest.repartition(shuffle_partitions(spark), "file").mapInArrow(
        partial(_read_files, folder=_arrow_uri(spark, f"{path}/files")),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, rest = files.qualify_path(spark, path).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    layout: PlaneLayout,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition. File names sort in the same order as their contents."""
    file_system, folder = FileSystem.from_uri(folder)
    chunks = (batch[rows] for batch in batches for rows in text_slices(batch["text"]))
    for file_index, first_chunk in enumerate(chunks):
        file_name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.ids"
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for chunk in chain([first_chunk], chunks):
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
                if writer.n_tokens >= file_ids:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [writer.n_documents],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
            reader = PlaneReader(file)
            split_points = (
                np.flatnonzero(np.diff(reader.bounds[:-1] // _READ_BATCH_SIZE)) + 1
            )
            for start, stop in pairwise(
                [0, *split_points.tolist(), len(reader.doc_ids)]
            ):
                offsets = reader.bounds[start : stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:stop],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(
                            reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
