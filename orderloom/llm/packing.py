"""Pack tokenized documents into training sequences with as little padding as possible.

Only documents longer than a sequence are split. A single bin-packing plan is built for the whole corpus
from the histogram of piece lengths (see ``complements``), so pieces can be packed together across
partitions. Pieces are then numbered using range partitioning, which avoids skew even when most of them
have the same length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from orderloom.llm.complements import PackingPattern, plan_bins
from orderloom.llm.runs import locate_in_runs, unpack_row_struct
from orderloom.llm.tokenizing import Encoder
from orderloom.llm.words import binary_array
from orderloom.llm.workers import share, text_slices, sanitized_text
from orderloom.scaling.ranking import with_position
from orderloom.scaling.staging import stage


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id, piece, start, length, ids``. ``start`` is the piece's token offset in the document,
    and ``ids`` holds its token ids as little-endian unsigned 32-bit integers. A null or empty text yields
    one piece containing only the end token. Duplicate rows and rows with a null id each yield their own
    pieces.
    """
    broadcast_encoder = share(documents.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _build_piece_batch(
                    batch["doc_id"][rows],
                    *broadcast_encoder.value.encode(batch["text"][rows]),
                    capacity
                )

    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-np.diff(bounds) // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    piece_bounds = np.append(
        bounds[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_bounds),
            "ids": binary_array(token_ids, piece_bounds),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal length
    are assigned in ``doc_id, piece`` order, so the result does not depend on partitioning. Duplicate rows
    are assigned separately. Rows whose length is null or outside 1 to ``capacity`` are kept, with nulls in
    both new columns. Other columns pass through, unless their name collides with a new column.
    """
    length = when(col("length").between(1, capacity), col("length"))
    keyed = pieces.select(
        length.alias("length"), "doc_id", "piece", struct("*").alias("row")
    )
    keyed = stage(keyed, "pieces")
    histogram = dict(
        keyed.where("length IS NOT NULL").groupBy("length").count().collect()
    )

    order = [asc_nulls_last("length"), "doc_id", "piece"]
    numbered = with_position(keyed, order, "position")
    placement = locate_in_runs(
        pieces.sparkSession,
        _build_placement_runs(plan_bins(histogram, capacity)),
        col("position") - 1,
    )
    assigned = numbered.withColumn("place", placement)
    return unpack_row_struct(
        assigned, sequence_id=col("place.number"), offset=col("place.label")
    )


def _build_placement_runs(patterns: list[PackingPattern]) -> list[tuple[int, int, int]]:
    """Return ``(piece count, offset, first sequence id)`` runs, sorted by piece length."""
    runs, sequence_id = [], 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length in lengths:
            runs.append((length, n_sequences, offset, sequence_id))
            offset += length
        sequence_id += n_sequences
    return [run[1:] for run in sorted(runs)]


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id, n_tokens, doc_ids, offsets, ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    by_sequence = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("members")
    ).select(
        "sequence_id",
        "n_tokens",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        aggregate(
            "members.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ).alias("ids"),
    )
