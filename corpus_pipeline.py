"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA OUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output of
the previous stage and is materialized to the shared checkpoint directory before the next one starts.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import recipe
from orderloom.llm.mixing import Mix, MixSettings
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.toxicity import drop_toxic
from orderloom.scaling.staging import stage
from orderloom.session import cluster_session
from orderloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(
        docs, recipe.train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts fail the minimum word count."""
    return drop_low_quality(
        docs, recipe.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate group, deduplicating identical rows too."""
    return drop_near_duplicates(
        docs,
        shingle_words=recipe.SHINGLE_WORDS,
        max_distance=recipe.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Null is treated as its own source."""
    return Mix(docs, recipe.source_weights, MixSettings(cut_last=False)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences. Upsampled documents are packed once per copy."""
    return recipe.packed_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(cluster_session(), arguments.data).write.parquet(arguments.out)
