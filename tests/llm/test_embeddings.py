"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq

from orderloom.llm import queries
from orderloom.llm.cells import Cells, normalize_rows
from orderloom.llm.embeddings import embedding_groups
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import reference_components
from tests.support import table, values

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(ids: list[int], vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return sorted(
        (vec_id, n - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    )


def vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_edges_and_groups_match_brute_force_when_skewed_group_is_tiled(
    spark, large_data_plans
):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(60, 24)))
    neighbours = vectors_at_cosine(base[:20], 0.9301, rng)
    dense_cluster = vectors_at_cosine(np.repeat(base[-1:], 90, axis=0), 0.97, rng)
    variants = [
        neighbours,
        vectors_at_cosine(neighbours, 0.95, rng),
        vectors_at_cosine(base[20:40], 0.9299, rng),
        3 * base[:5],
    ]
    vectors = np.vstack(
        [base, *variants, dense_cluster, np.repeat(dense_cluster[:2], 40, axis=0)]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    df = table(spark, SCHEMA, zip(ids, vectors.tolist(), labels.tolist()))
    assert values(
        embedding_groups(with_conflicting_columns(df), block_rows=32)
    ) == brute_force(ids, vectors, labels)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(n, [1.0, 2.0], None) for n in (12, 13)]
    near_duplicates = [
        (20, [1e300, 2e300], 1),
        (21, [1e-300, 2e-300], 1),
        (None, [2.0, 4.1], 1),
    ]
    near_duplicates += [(22, [1.0, 2.0], 1)] * 2
    other_dimensions = [
        (30, [1.0, 2.0, 0.0], 1),
        (31, [1.0, 2.0, 0.1], 1),
        (32, [1.0], 1),
    ]
    assert values(
        embedding_groups(
            table(spark, SCHEMA, rows + near_duplicates + other_dimensions)
        )
    ) == [
        (None, 4, 20, False),
        *[(n, 0, n, True) for n in range(14)],
        *[(n, 4, 20, n == 20) for n in (20, 21, 22, 22)],
        *[(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)],
    ]


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(table(spark, SCHEMA, [])).isEmpty()


def test_multi_probe_recall_is_high_at_similarity_threshold():
    rng = np.random.default_rng(2)
    cells = Cells.fit(
        normalize_rows(rng.normal(size=(16_000, 64))), 2000, max_cosine=0.86, seed=1
    )
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    query_cells = cells.nearest(vectors, 4)
    neighbour_cells = cells.nearest(vectors_at_cosine(vectors, 0.93, rng), 4)
    assert (query_cells[:, :, None] == neighbour_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95


def test_near_duplicate_embeddings_query_matches_brute_force(spark, shop):
    columns = pq.read_table(f"{shop}/embeddings.parquet").to_pydict()
    expected = brute_force(
        columns["vec_id"], np.array(columns["embedding"]), np.array(columns["label"])
    )
    assert values(queries.near_duplicate_embeddings(spark, shop)) == expected
