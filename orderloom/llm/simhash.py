"""Near-duplicate document detection using SimHash fingerprints and vantage-point trees.

A routing tree built from a sample partitions the distinct fingerprints into shards. Each fingerprint is
indexed in its home shard and sent as a query to shards whose boundary is within the maximum distance.
A task builds the subtree for a shard and queries it with local and remote fingerprints, which finds
every close pair. Tasks emit only a spanning forest of the pairs, so a large group costs one row per member.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderloom.llm.groups import UnionFind, with_component_ids, with_roots
from orderloom.llm.selection import filter_by_keys, deduplicate_by_key
from orderloom.llm.vantage import VantageTree, bit_counts
from orderloom.llm.workers import apply_text_udf, share
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint, stage

_HASH_SEED = 42
_MIN_SHARDS = 16
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE = 2**23
_SEARCH_BATCH_SIZE = 2**20
# A fingerprint routed to a shard, with its remaining Hamming distance budget in that shard.
_ROUTED_POINT_DTYPE = np.dtype([("point", "<u8"), ("budget", "i1")])


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = 2**19
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every input row.

    Fingerprints are formatted as 16 hex digits and are linked if at most ``max_distance`` bits differ.
    ``component_id`` is the smallest id in the connected component. Null texts and texts with no words
    have fingerprint zero and are linked normally. Duplicate rows are preserved. Rows with a null id are
    linked too, but never supply the component id. Each task indexes about ``shard_points`` fingerprints.
    """
    components = _group_by_fingerprint(
        documents, col("doc_id"), shingle_words, max_distance, shard_points
    )
    hex_digits = lower(lpad(F.hex("node"), 16, "0"))
    return with_component_ids(components, "doc_id").select(
        "doc_id", hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_points: int = 2**19
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    components = _group_by_fingerprint(
        documents, key.alias("key"), shingle_words, max_distance, shard_points
    )
    groups = components.groupBy("root").agg(
        F.min("key").alias("keeper"), count("*").alias("members")
    )
    duplicates = lookup_join(
        components, checkpoint(groups.where("members > 1")), ["root"], "inner"
    )
    keys_to_drop = checkpoint(
        duplicates.where(col("key") != col("keeper")).select("key").distinct()
    )
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    return deduplicate_by_key(
        filter_by_keys(keyed, keys_to_drop, "anti"), components.select("key")
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its XXH64 shingle hashes, counting duplicates.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    majority = bit_counts(hashes) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = [
        fingerprint(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.array(fingerprints, np.uint64).view(np.int64))


def _group_by_fingerprint(
    documents: DataFrame,
    key: Column,
    shingle_words: int,
    max_distance: int,
    shard_points: int,
) -> DataFrame:
    """Return each row's key, its fingerprint as ``node``, and the ``root`` of its connected component."""
    node = apply_text_udf(
        documents.sparkSession,
        partial(_fingerprints, shingle_words=shingle_words),
        "long",
    )
    fingerprints = stage(documents.select(key, node.alias("node")), "fingerprints")
    return with_roots(
        fingerprints,
        hamming_links(fingerprints.select("node"), max_distance, shard_points),
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Return ``node, other`` edges for a single column of fingerprints.

    The edges form the same connected components as linking every pair within ``max_distance``.
    """
    fingerprints = fingerprints.toDF("node")
    routing_tree = share(
        fingerprints.sparkSession, _build_routing_tree(fingerprints, shard_points)
    )
    routed = fingerprints.distinct().mapInArrow(
        lambda batches: _route_to_shards(batches, routing_tree.value, max_distance),
        "shard int, visiting boolean, travellers binary",
    )
    by_shard = routed.repartitionById(len(routing_tree.value.leaves), "shard")
    return by_shard.sortWithinPartitions("shard", "visiting").mapInArrow(
        lambda batches: _search_shards(batches, routing_tree.value, max_distance),
        "node long, other long",
    )


def _build_routing_tree(fingerprints: DataFrame, shard_points: int) -> VantageTree:
    """Build a tree with one leaf per shard from a sample of at most ``_MAX_SAMPLE`` fingerprints.

    The sample affects only load balancing, never which pairs are found.
    """
    num_distinct = max(1, fingerprints.agg(approx_count_distinct("node")).first()[0])
    num_shards = max(_MIN_SHARDS, math.ceil(num_distinct / shard_points))
    sample_weight = math.ceil(
        num_distinct / min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE // 2)
    )
    sample_df = fingerprints.where(
        pmod(xxhash64("node"), lit(sample_weight)) == 0
    ).distinct()
    sample = np.sort(sample_df.limit(_MAX_SAMPLE).toArrow()["node"].to_numpy()).view(
        np.uint64
    )
    return VantageTree(
        sample,
        max(1, math.sqrt(2) * len(sample) / num_shards),
        stands_for=sample_weight,
    )


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], routing_tree: VantageTree, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its home shard and the other shards it must query, packing many per row."""
    for points in _coalesce_arrays(
        batch["node"].to_numpy().view(np.uint64) for batch in batches
    ):
        home_shards = np.empty(len(points), np.int64)
        for shard, indices, _ in routing_tree.reach(
            points, np.zeros(len(points), np.int8)
        ):
            home_shards[indices] = shard
        for shard, indices, budgets in routing_tree.reach(
            points, np.full(len(points), max_distance, np.int8)
        ):
            routed_points = np.rec.fromarrays(
                [points[indices], budgets], _ROUTED_POINT_DTYPE
            )
            home_shard = home_shards[indices]
            # Each pair of shards needs searching in only one direction; choose it by parity to balance the load.
            is_remote_query = np.where(
                (home_shard + shard) % 2, home_shard < shard, home_shard > shard
            )
            yield pa.record_batch(
                {
                    "shard": pa.array([shard, shard], pa.int32()),
                    "visiting": [False, True],
                    "travellers": [
                        routed_points[home_shard == shard].tobytes(),
                        routed_points[is_remote_query].tobytes(),
                    ],
                }
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], routing_tree: VantageTree, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard for close pairs and yield their spanning forest edges.

    A shard's local fingerprints must arrive first to build its tree; remote queries are then streamed.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (shard, is_remote_query), group in groupby(rows, key=lambda row: row[:2]):
        chunks = (
            np.frombuffer(payload, _ROUTED_POINT_DTYPE) for _, _, payload in group
        )
        if not is_remote_query:
            chunks = [np.concatenate(list(chunks))]
            tree = VantageTree(
                np.sort(chunks[0]["point"]),
                free_bits=routing_tree.leaves[shard].free_bits,
            )
        for routed_points in _coalesce_arrays(chunks):
            queries = np.ascontiguousarray(routed_points["point"])
            forest = UnionFind(np.concatenate([tree.points, queries]).view(np.int64))
            for query_indices, neighbour_indices in tree.neighbours(
                queries, routed_points["budget"], max_distance
            ):
                forest.join(query_indices + len(tree.points), neighbour_indices)
            yield forest.links()


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches to amortize each tree traversal over many queries."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _SEARCH_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
