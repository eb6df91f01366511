"""Near-duplicate detection for embeddings using spherical k-means and blocked cosine similarity.

Based on Abbas et al., "SemDeDup" (2023). Identical vectors are deduplicated before comparison. Each
distinct vector is assigned to several nearest cells to catch pairs that straddle a cell boundary. Cells
of any size are split into blocks, and each pair of blocks forms a tile compared by matrix multiplication.
A tile emits only a link count and a spanning-forest link per vector, never the full list of pairs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from orderloom.llm.cells import Cells, normalize_rows
from orderloom.llm.groups import UnionFind, with_component_ids, with_roots
from orderloom.llm.workers import share
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint, stage

_MIN_CELLS = 16
_SAMPLE_PER_CELL = 64
_MIN_SAMPLE_PER_CELL = 8
_BATCH_ROWS = 256
_LINK_SCHEMA = "node long, other long, n_links long"


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    probes: int = 4,
    block_rows: int = 2048,
    max_sample_values: int = 2**24,
    seed: int = 7,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding, label`` input row.

    Two rows are linked if they have the same label and dimension, share one of their ``probes`` nearest
    cells, and have a double-precision cosine similarity of at least ``min_cosine``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id in the connected component, and
    the row with that id is marked ``kept``.

    A row has no links if its label or vector is null, or the vector is empty, all zeros, or has a null
    or non-finite element. Duplicate rows link to each other. Rows with a null id can link but are never
    kept. Centroids are fitted on a sample of at most ``max_sample_values`` scalar values. All rows are
    then assigned and compared, with each task holding about two blocks of ``block_rows`` rows.
    """
    rows = _with_space_and_digest(vectors)
    by_vector = rows.where("digest IS NOT NULL").groupBy("digest", "space", "embedding")
    vector_counts = by_vector.agg(count("*").alias("copies"))
    distinct_vectors = stage(
        vector_counts.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    cells = _fit_cells(
        distinct_vectors, min_cosine, 2 * probes / block_rows, max_sample_values, seed
    )
    if cells is None:
        links = vectors.sparkSession.createDataFrame([], _LINK_SCHEMA)
    else:
        tiles = _assign_tiles(distinct_vectors, cells, probes, block_rows).groupBy(
            "space", "cell", "low", "high"
        )
        links = stage(
            tiles.applyInArrow(
                lambda tile: _find_tile_links(tile, min_cosine), _LINK_SCHEMA
            ),
            "findings",
        )

    duplicate_counts = distinct_vectors.select(
        "node", "digest", (col("copies") - 1).alias("n_links")
    )
    by_node = duplicate_counts.unionByName(
        links.drop("other"), allowMissingColumns=True
    ).groupBy("node")
    link_counts = by_node.agg(
        F.max("digest").alias("digest"), F.sum("n_links").alias("n_links")
    ).where("n_links > 0")
    members = lookup_join(
        rows.select("vec_id", "digest"), checkpoint(link_counts), ["digest"]
    )
    components = with_component_ids(
        with_roots(members, links.select("node", "other")), "vec_id"
    )
    return components.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        "component_id",
        coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
    )


def _with_space_and_digest(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and the content hash ``digest``, which is null for invalid rows."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    digest = struct(
        *[
            xxhash64(lit(half), "label", embedding).alias(half)
            for half in ("high", "low")
        ]
    )
    return vectors.select(
        "vec_id",
        "embedding",
        struct("label", size(embedding).alias("length")).alias("space"),
        when(is_valid, digest).alias("digest"),
    )


def _fit_cells(
    distinct_vectors: DataFrame,
    min_cosine: float,
    cells_per_row: float,
    max_sample_values: int,
    seed: int,
) -> Cells | None:
    """Fit cells targeting half a block each for the largest ``space``. Return None for empty input."""
    space_counts = distinct_vectors.groupBy("space").count()
    dominant_dim = F.max(struct("count", "space.length"))["length"]
    total_rows, max_space_rows, dim = space_counts.agg(
        F.sum("count"), F.max("count"), dominant_dim
    ).first()
    if not total_rows:
        return None
    sample_limit = max(1, max_sample_values // dim)
    n_cells = max(
        _MIN_CELLS,
        min(
            math.ceil(max_space_rows * cells_per_row),
            sample_limit // _MIN_SAMPLE_PER_CELL,
        ),
    )
    sample_modulus = math.ceil(
        total_rows / min(n_cells * _SAMPLE_PER_CELL, sample_limit)
    )
    sampled_rows = distinct_vectors.select(
        xxhash64(lit(seed), "embedding").alias("draw"),
        F.slice("embedding", 1, dim).alias("embedding"),
    ).where(pmod("draw", lit(sample_modulus)) == 0)
    sample = (
        sampled_rows.orderBy("draw")
        .limit(sample_limit)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    return Cells.fit(_to_normalized_matrix(sample, dim), n_cells, min_cosine**2, seed)


def _to_normalized_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Build a matrix of unit vectors for cell assignment, truncating or zero-padding each to ``dim``."""
    embeddings = pc.list_slice(embeddings, 0, dim) if len(embeddings) else embeddings
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten()
    )
    return normalize_rows(matrix)


def _assign_tiles(
    distinct_vectors: DataFrame, cells: Cells, probes: int, block_rows: int
) -> DataFrame:
    """Explode to one row per vector and tile. A tile is a block pair ``low, high`` in a space and cell."""
    broadcast_cells = share(distinct_vectors.sparkSession, cells)

    @arrow_udf("array<int>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        cell_ids = broadcast_cells.value.nearest(
            _to_normalized_matrix(embeddings, broadcast_cells.value.centroids.shape[1]),
            probes,
        )
        return pa.FixedSizeListArray.from_arrays(
            cell_ids.ravel(), cell_ids.shape[1]
        ).cast(pa.list_(pa.int32()))

    assigned = stage(
        distinct_vectors.drop("digest").withColumn("cells", nearest_cells("embedding")),
        "cells",
    )
    members = assigned.withColumn("cell", explode("cells"))
    block_counts = members.groupBy("space", "cell").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    with_block_counts = lookup_join(
        members, checkpoint(block_counts.where("blocks > 1")), ["space", "cell"]
    )
    n_blocks = coalesce("blocks", lit(1))
    block_pairs = with_block_counts.withColumn(
        "block", pmod(xxhash64("node"), n_blocks)
    ).withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return block_pairs.withColumns(tile_keys).drop("blocks", "partner")


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Find near-duplicate links in one tile. Each pair is counted only in the first cell it shares."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    vectors, cells = (
        pc.list_flatten(tile[name]).to_numpy().reshape(len(tile), -1)
        for name in ("embedding", "cells")
    )
    vectors = normalize_rows(vectors)
    left_indices = np.flatnonzero(blocks == low)
    right_indices = np.flatnonzero(blocks == high)
    right_vectors = vectors[right_indices].T

    union_find = UnionFind(nodes)
    n_links = np.zeros(len(tile), np.int64)
    for start in range(0, len(left_indices), _BATCH_ROWS):
        batch_indices = left_indices[start : start + _BATCH_ROWS]
        src, dst = np.nonzero(vectors[batch_indices] @ right_vectors >= min_cosine)
        src, dst = batch_indices[src], right_indices[dst]
        pair_mask = (src < dst) | (low != high)
        for src_cells in cells[src].T:
            pair_mask &= (src_cells >= cell) | (cells[dst] != src_cells[:, None]).all(
                axis=1
            )
        src, dst = src[pair_mask], dst[pair_mask]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        union_find.join(src, dst)
    return pa.table(
        {"node": nodes, "other": union_find.roots(), "n_links": n_links}
    ).filter(n_links > 0)
