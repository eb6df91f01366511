"""Test that token IDs match the tokenizers library and round-trip through the token store."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from orderloom.llm.recipe import WORD_TOKENIZER
from orderloom.llm.token_store import read_token_store, write_token_store
from orderloom.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support import settings, values


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = np.random.default_rng(4)
    characters = [*map(chr, range(1, 0x180)), *"Σσ́̈ 　Å가ᅡ", *"  ..,,'stAB" * 30]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choice(characters, 30)) for _ in range(3000)
    ]
    ids, offsets = Encoder(tokenizer_path(name), end_id=5).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        [*e.ids, 5] for e in expected
    ]


def serialize_token_ids(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    writer.add(pa.array([None, 7]), ids[:10], np.array([0, 3, 10]))
    writer.add(pa.array([2**63 - 1]), ids[10:], np.array([0, len(ids) - 10]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("block_ids", [1, 13, 64, 1000])
def test_range_reads_return_written_ids(plane_bits, block_ids):
    ids = np.random.default_rng(0).integers(
        2**32, size=192 + plane_bits % 8, dtype=TOKEN_ID_DTYPE
    )
    reader = PlaneReader(
        pa.BufferReader(serialize_token_ids(ids, PlaneLayout(block_ids, plane_bits)))
    )
    assert reader.doc_ids.to_pylist() == [None, 7, 2**63 - 1]
    assert reader.bounds.tolist() == [0, 3, 10, len(ids)]
    for start, stop in [(0, len(ids)), (0, 0), (63, 65), (64, 128), (190, len(ids))]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_planes_add_negligible_storage(plane_bits):
    ids = np.random.default_rng(0).integers(2**16, size=200_000, dtype=TOKEN_ID_DTYPE)
    assert (
        len(serialize_token_ids(ids, PlaneLayout(plane_bits=plane_bits)))
        < 0.51 * ids.nbytes
    )


def test_corruption_is_detected_and_other_blocks_stay_readable():
    content = bytearray(
        serialize_token_ids(
            np.arange(100, dtype=TOKEN_ID_DTYPE), PlaneLayout(block_ids=50)
        )
    )
    with pytest.raises(ValueError, match="not a complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    content[20] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(50, 52).tolist() == [50, 51]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)


def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, library_ids, large_data_plans
):
    path = tmp_path / "token store"
    encoder = Encoder(tokenizer_path(WORD_TOKENIZER), end_id=1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_token_store(
            documents(spark, edge_case_rows()),
            str(path),
            encoder,
            PlaneLayout(100, 1),
            file_ids=50,
        )
    (path / "files" / "00000000-000000-left-by-a-lost-task.ids").write_bytes(b"half")
    _, doc_ids, lengths, ids = columns = list(
        zip(
            *values(
                read_token_store(spark, str(path)), "start", "doc_id", "n_tokens", "ids"
            )
        )
    )
    expected = [
        (row[0], np.array([*library_ids(row[1]), 1], TOKEN_ID_DTYPE).tobytes())
        for row in edge_case_rows()
    ]
    assert Counter(zip(doc_ids, ids)) == Counter(expected)
    assert list(columns[0]) == [0, *accumulate(lengths)][:-1]
    assert list(doc_ids) == [None, *sorted(doc_ids[1:])]
    assert len(list(path.glob("files/*.ids"))) > 5
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(path), encoder)


def test_missing_store_raises_and_empty_store_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        documents(spark, []),
        str(tmp_path),
        Encoder(tokenizer_path(WORD_TOKENIZER), end_id=1),
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()


def test_invalid_utf8_is_decoded_as_replacement_characters(
    spark, tmp_path, library_ids
):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff").cast("string").alias("text")
    )
    write_token_store(
        invalid_df, str(tmp_path), Encoder(tokenizer_path(WORD_TOKENIZER), end_id=1)
    )
    (ids,) = values(read_token_store(spark, str(tmp_path)), "ids")
    assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [*library_ids("a �"), 1]


def test_stored_corpus_matches_reference_tokenizer(spark, shop, library_ids):
    expected, start = [], 0
    for row in pq.read_table(f"{shop}/documents.parquet").sort_by("doc_id").to_pylist():
        ids = np.array([*library_ids(row["text"]), 1], TOKEN_ID_DTYPE)
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.stored_token_ids(spark, shop)) == expected
