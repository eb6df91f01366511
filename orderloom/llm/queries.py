"""Queries that run each corpus operator on a full table in a data directory, using the standard recipe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, lit, octet_length

from orderloom.llm import recipe
from orderloom.llm.embeddings import embedding_groups
from orderloom.llm.language import fit_language_model, identify_languages
from orderloom.llm.mixing import Mix
from orderloom.llm.quality import assess_quality
from orderloom.llm.sharding import HashRing, assign_shards
from orderloom.llm.simhash import simhash_groups
from orderloom.llm.token_counts import UnigramModel, count_tokens
from orderloom.llm.token_store import read_token_store, write_token_store
from orderloom.llm.tokenizing import Encoder, tokenizer_path
from orderloom.llm.toxicity import score_toxicity
from orderloom.scaling.staging import scratch_path
from orderloom.sources.tables import read_table

# DuckDB reference query for the base metrics of ``quality_verdicts``, used for comparison in tests.
BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(5) shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = recipe.is_language_holdout()
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_HAMMING_DISTANCE,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is similar enough to trusted text to keep."""
    documents = read_table(spark, data_dir, "documents")
    return assess_quality(
        documents,
        recipe.train_quality_model(documents, read_table(spark, data_dir, "labels")),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    model = UnigramModel.from_sentencepiece(tokenizer_path(recipe.PIECE_VOCABULARY))
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to binary token files, then read each document back and checksum its token ids."""
    path = scratch_path(spark, "token-store")
    encoder = Encoder(tokenizer_path(recipe.WORD_TOKENIZER), recipe.STORED_EOS_ID)
    write_token_store(read_table(spark, data_dir, "documents"), path, encoder)
    return recipe.with_checksum(read_token_store(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the two thirds of labels not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    )
    is_holdout = recipe.is_toxicity_holdout().alias("held_out")
    return score_toxicity(documents, model).select(
        "doc_id", is_holdout, "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.packed_layout(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return embedding_groups(
        read_table(spark, data_dir, "embeddings"), recipe.MIN_COSINE
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return Mix(read_table(spark, data_dir, "documents"), recipe.source_weights).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. ``law`` is "rows": shard row counts differ by at most one."""
    text = coalesce("text", lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(digests, HashRing(recipe.SHARDS)).withColumn(
        "grown_shard", lit(None).cast("int")
    )
