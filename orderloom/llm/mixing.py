"""Mix sources to target weights and shard the result with a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in hash order, once per epoch, until the source's target is
reached, and that stream is split into blocks with a fixed word count. The tree recursively bisects the
output shards and divides the blocks between the halves with a hypergeometric draw. The shards therefore
sum exactly to the quotas, in the proportions a global shuffle would produce. Each shard then takes a
contiguous range of every source's permuted blocks and shuffles its documents locally.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.runs import locate_in_runs, unpack_row_struct
from orderloom.llm.selection import deduplicate_by_key
from orderloom.llm.words import WORD_PATTERN
from orderloom.scaling.ranking import with_running_totals
from orderloom.scaling.staging import stage

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# NumPy's hypergeometric sampler requires a population of less than one billion.
_MAX_BLOCKS = 9 * 10**8
_MAX_PLAN_CELLS = 2**22
_MIN_SHARDS = 8
_WORD_END = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    The mix targets ``share`` times the corpus word count and uses each source at most ``max_epochs``
    times. With ``cut_last``, the last document sampled from a source is truncated to meet the target
    exactly; otherwise it is included in full if at least half of it fits. Unless ``shards`` is set, there
    is about one shard per ``shard_words`` words. The plan has one row per source, up to ``max_sources``.
    """

    share: float = 1.0
    max_epochs: int = 3
    cut_last: bool = True
    block_words: int = 1024
    shard_words: int = 2**22
    shards: int | None = None
    max_sources: int = 2**18
    seed: int = 7


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, capped at ``max_epochs`` times each size, redistributing any excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    words_left = Fraction(total)
    weight_left = sum(nonzero_weights.values())
    targets = [0.0] * len(sizes)
    for index in sorted(nonzero_weights, key=lambda i: sizes[i] / nonzero_weights[i]):
        target = min(
            words_left * nonzero_weights[index] / weight_left, max_epochs * sizes[index]
        )
        targets[index] = float(target)
        words_left -= target
        weight_left -= nonzero_weights[index]
    return targets


def split_quotas(
    quotas: np.ndarray, n_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Return source-by-shard block counts. Rows sum to the quotas; shard sizes differ by at most one block."""
    if n_shards == 1:
        return quotas[:, None]
    half = n_shards // 2
    blocks_per_shard, remainder = divmod(int(quotas.sum()), n_shards)
    left = rng.multivariate_hypergeometric(
        quotas, blocks_per_shard * half + min(remainder, half)
    )
    return np.hstack(
        [
            split_quotas(left, half, rng),
            split_quotas(quotas - left, n_shards - half, rng),
        ]
    )


class Mix:
    """A weighted mix of documents by ``source``. Planning shuffles only ids and sizes.

    ``weights`` maps sources to weights, defaulting to 0. It can also be a function that takes the list of
    all sources, sorted by code point, and returns their weights. Null is a separate source, sorted last.

    A document's size is its word count, and documents with no words are never sampled. Every row counts as
    a document, including duplicates and rows with a null id. Duplicates are distinguished by their start
    offset in the stream. The result depends on the seed, but not on row order or partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        settings: MixSettings = MixSettings(),
    ):
        self._documents = documents
        self._settings = settings
        self._spark = documents.sparkSession
        size = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
        self._sizes = stage(documents.select(_key(), size.alias("size")), "sizes")
        doc_sizes = self._sizes.withColumn("source", col("key.source"))

        plan = self._plan_sources(doc_sizes, weights)
        order = [asc_nulls_last("source"), xxhash64(lit(settings.seed), "key"), "key"]
        streams = with_running_totals(doc_sizes, order, {"end": col("size")})
        planned = streams.join(
            broadcast(plan), col("source").eqNullSafe(col("planned_source"))
        )
        self._planned = planned.withColumn(
            "start", col("end") - col("size") - col("words_before")
        )

    def _plan_sources(self, doc_sizes: DataFrame, weights: Weights) -> DataFrame:
        """Build the plan with one row per source. Also sets ``quotas``, the source-by-shard block counts."""
        settings = self._settings
        totals = (
            doc_sizes.groupBy("source")
            .agg(F.sum("size"))
            .limit(settings.max_sources + 1)
            .collect()
        )
        if len(totals) > settings.max_sources:
            raise ValueError(
                f"more than {settings.max_sources} sources; group them or raise max_sources"
            )
        totals.sort(key=lambda row: (row.source is None, row.source))
        sources = [row[0] for row in totals]
        sizes = np.array([row[1] for row in totals], np.int64)
        source_weights = (
            weights(sources)
            if callable(weights)
            else [weights.get(source, 0) for source in sources]
        )
        total = settings.share * int(sizes.sum())
        targets = allocate_capped_targets(
            sizes.tolist(), source_weights, total, settings.max_epochs
        )

        words = np.rint(targets).astype(np.int64)
        self._block_words = max(
            settings.block_words, math.ceil(words.sum() / _MAX_BLOCKS)
        )
        blocks = -(-words // self._block_words)
        auto_shards = min(
            math.ceil(words.sum() / settings.shard_words),
            _MAX_PLAN_CELLS // max(1, len(sources)),
        )
        self.shards = settings.shards or max(_MIN_SHARDS, auto_shards)
        rng = np.random.default_rng(settings.seed)
        self.quotas = split_quotas(blocks, self.shards, rng)
        plan = {
            "planned_source": pa.array(sources, pa.string()),
            "source_size": sizes,
            "words_before": np.cumsum(sizes) - sizes,
            "target": np.array(targets, float),
            "target_words": words,
            "blocks": blocks,
            "blocks_before": np.cumsum(blocks) - blocks,
            "stride": np.array(
                [_random_coprime_stride(count, rng) for count in blocks.tolist()],
                np.int64,
            ),
        }
        return self._spark.createDataFrame(pa.table(plan))

    @cached_property
    def draws(self) -> DataFrame:
        """One row per sampled document and epoch: ``key, start, size, epoch, words, shard, rank``."""
        size, epoch = col("size"), col("epoch")
        epochs = explode(
            sequence(lit(0), expr("target_words div source_size").cast("int"))
        )
        position = epoch * col("source_size") + col("start")
        words_left = col("target_words") - position
        words = (
            least(words_left, size)
            if self._settings.cut_last
            else when(2 * words_left >= size, size)
        )
        sampled = (
            self._planned.where(size > 0)
            .withColumn("epoch", epochs)
            .withColumn("words", words)
        )

        block = floor(position / self._block_words)
        permuted_block = col("blocks_before") + pmod(
            (block + 1) * col("stride"), col("blocks")
        )
        lengths = self.quotas.ravel()
        runs = np.column_stack(
            [lengths, np.arange(len(lengths)) % self.shards, np.zeros_like(lengths)]
        )
        shard = locate_in_runs(self._spark, runs, permuted_block)["label"].cast("int")
        rank = xxhash64(lit(self._settings.seed), epoch, "key", "start")
        placement_cols = [shard.alias("shard"), rank.alias("rank")]
        return sampled.where("words > 0").select(
            "key", "start", "size", "epoch", "words", *placement_cols
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, shards`` for every document.

        ``taken`` is the number of words sampled across all epochs, and ``shards`` lists their output shards.
        """
        doc_usage = self.draws.groupBy("key", "start").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self._planned.join(doc_usage, ["key", "start"], "left").select(
            *("key.doc_id", "size", "source_size", "target"),
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns: one row per draw, one randomly ordered partition per shard."""
        keyed = self._documents.select(_key(), struct("*").alias("row"))
        deduplicated = deduplicate_by_key(keyed, self._sizes.select("key"))
        sharded = deduplicated.join(self.draws, "key").repartitionById(
            self.shards, "shard"
        )
        text = col("row.text")
        truncated_text = array_join(
            F.slice(split(text, _WORD_END), 1, col("words").cast("int")), ""
        )
        sampled_text = when(col("words") < col("size"), truncated_text).otherwise(text)
        return unpack_row_struct(
            sharded.sortWithinPartitions("rank"), text=sampled_text
        )


def _key() -> Column:
    source = col("source").cast("string").alias("source")
    return struct("doc_id", source, xxhash64("text").alias("digest")).alias("key")


def _random_coprime_stride(n_blocks: int, rng: np.random.Generator) -> int:
    """Return a random stride coprime to ``n_blocks``, so that it visits each block exactly once."""
    stride = int(rng.integers(1, max(2, n_blocks)))
    while n_blocks and math.gcd(stride, n_blocks) > 1:
        stride += 1
    return stride
