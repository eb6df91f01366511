"""Key filters that find the few stored rows a batch may affect, without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import SizedTable, stage

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**22


def with_bloom_filter_flag(
    df: DataFrame, batch: SizedTable, keys: Sequence[str]
) -> DataFrame:
    """Add a ``_suspect`` flag for rows whose keys are in ``batch``, with a false positive rate of about 1 in 60.

    The keys are added to a broadcast Bloom filter of at most ``_MAX_WORDS`` 64-bit words. Beyond
    16 million keys the false positive rate increases, but there are never false negatives.
    """
    num_words = min(_MAX_WORDS, 1 + batch.rows // _KEYS_PER_WORD)
    key_hash = xxhash64(*[col(key).cast(dict(df.dtypes)[key]) for key in keys])

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    probes = {
        "_word": pmod(shiftright(key_hash, 12), lit(num_words)),
        "_mask": bit_mask(0).bitwiseOR(bit_mask(6)),
    }
    bloom_filter = (
        batch.frame.withColumns(probes)
        .groupBy("_word")
        .agg(bit_or("_mask").alias("_bits"))
    )
    probed = df.withColumns(probes).join(broadcast(bloom_filter), "_word", "left")
    might_contain = expr("(_bits & _mask) <=> _mask")
    return probed.withColumn("_suspect", might_contain).drop("_bits", *probes)


def split_by_keys(
    df: DataFrame, lookup_keys: SizedTable
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``lookup_keys`` and rows that do not. The keys must be distinct.

    If the keys are too large to broadcast, Bloom filter candidates are shuffled once for an exact match and staged.
    """
    join_keys = lookup_keys.frame.columns
    if lookup_keys.broadcastable:
        return lookup_join(df, lookup_keys, join_keys, "semi"), lookup_join(
            df, lookup_keys, join_keys, "anti"
        )
    flagged = with_bloom_filter_flag(df, lookup_keys, join_keys)
    match_flags = lookup_keys.select(*join_keys, lit(True).alias("_wanted"))
    candidates = stage(
        lookup_join(flagged.where("_suspect").drop("_suspect"), match_flags, join_keys),
        "suspects",
    )
    false_positives = candidates.where("_wanted IS NULL").drop("_wanted")
    unmatched = (
        flagged.where("NOT _suspect").drop("_suspect").unionByName(false_positives)
    )
    return candidates.where("_wanted").drop("_wanted"), unmatched
