"""The standard recipe: models and settings shared by the queries and the corpus pipeline."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, isnotnull, lit

from orderloom.llm import packing, quality, toxicity
from orderloom.llm.mixing import Source
from orderloom.llm.selection import join_lookup
from orderloom.llm.tokenizing import Encoder, tokenizer_path
from orderloom.scaling.staging import checkpoint

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_COSINE = 0.93
SEQUENCE_TOKENS = 2048
SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
STORED_EOS_ID = 1
PACKED_EOS_ID = 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given holdout fold. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    """Flag the fifth of the documents held out from language model training."""
    return in_fold(0, 5)


def is_toxicity_holdout() -> Column:
    """Flag the third of the labels held out from toxicity model training."""
    return in_fold(1, 3)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    return toxicity.fit_toxicity_model(documents, labels.where(~is_toxicity_holdout()))


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Train with all documents as the raw corpus and those labelled ``quality`` 1 as the trusted set."""
    trusted_ids = checkpoint(
        labels.where(col("quality") == 1).select("doc_id").distinct()
    )
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("_trusted"))
    return quality.fit_quality_model(
        join_lookup(documents, trusted_flags, ["doc_id"]), isnotnull("_trusted")
    )


def source_weights(sources: list[Source]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return list(islice(cycle((1, 2, 3)), len(sources)))


def packed_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's position in the training sequences, with its token ids replaced by a checksum."""
    encoder = Encoder(tokenizer_path(WORD_TOKENIZER), PACKED_EOS_ID)
    pieces = packing.split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return packing.pack_pieces(with_checksum(pieces), SEQUENCE_TOKENS)


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with its CRC32 checksum, ``ids_crc32``."""
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
