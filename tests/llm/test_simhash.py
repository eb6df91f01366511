"""Test SimHash fingerprints, vantage-point tree search and near-duplicate groups against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm.groups import UnionFind
from orderloom.llm.simhash import drop_near_duplicates, hamming_links, simhash_groups
from orderloom.llm.vantage import VantageTree
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.llm.graphs import reference_components
from tests.support import table, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def generate_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, chains of near duplicates derived from them, and one dense cluster."""
    rng = random.Random(3)

    def flip_bits(point: int, num_bits: int, bit_width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 2))]
    for _ in range(count // 3):
        points.append(flip_bits(rng.choice(points), rng.randint(1, 6)))
    points += [
        flip_bits(points[2], rng.randint(1, 7), bit_width=18) for _ in range(count // 6)
    ]
    return np.unique(np.array(points, np.uint64))


def close_pairs(points: np.ndarray, max_distance: int) -> list[list[int]]:
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_vantage_tree_finds_each_close_pair_once(max_distance):
    points = generate_fingerprints(3000)
    radii = np.full(len(points), max_distance, np.int8)
    blocks = VantageTree(points, leaf_points=4).neighbours(points, radii, max_distance)
    assert sorted(np.hstack(list(blocks)).T.tolist()) == close_pairs(
        points, max_distance
    )


def test_triangle_inequality_prunes_most_of_large_tree():
    points = np.random.default_rng(1).integers(2**64, size=200_000, dtype=np.uint64)
    tree = VantageTree(points)
    visited_leaves = tree.reach(points[:100], np.full(100, 4, np.int8))
    num_comparisons = sum(
        len(tree.leaves[leaf].members) * len(rows) for leaf, rows, _ in visited_leaves
    )
    assert num_comparisons < 0.15 * 100 * len(points)


def test_union_find_merges_shuffled_chain():
    chain = np.random.default_rng(2).permutation(500)
    union_find = UnionFind(np.arange(501) + 7)
    union_find.join(chain[:-1], chain[1:])
    assert union_find.roots().tolist() == [7] * 500 + [507]


def test_sharded_search_preserves_components_with_few_edges(spark):
    points = generate_fingerprints(3000)
    signed = points.view(np.int64).tolist()
    edges = values(
        hamming_links(
            table(spark, "f long", zip(signed * 2)), max_distance=4, shard_points=100
        )
    )
    pairs = [(signed[i], signed[j]) for i, j in close_pairs(points, 4)]
    assert reference_components(signed, edges) == reference_components(signed, pairs)
    assert len(edges) < len(pairs) / 4


def corpus_with_duplicates() -> list[tuple]:
    long_text = generate_text(9, 3000)
    near_duplicates = [
        (100 + n, f"{long_text} {generate_text(n, n * 3)}") for n in range(12)
    ]
    return [
        *edge_case_rows(),
        *near_duplicates,
        (99, long_text.upper()),
        *[(200 + n, "the same again") for n in range(30)],
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_components(
        range(len(rows)), close_pairs(np.array(fingerprints, np.uint64), 4)
    )
    member_ids = [
        [rows[j][0] for j in components if components[j] == components[i]]
        for i in components
    ]
    return [
        (row[0], f"{fingerprint:016x}", min(set(members) - {None}))
        for row, fingerprint, members in zip(rows, fingerprints, member_ids)
    ]


def test_groups_match_brute_force(spark, large_data_plans):
    rows = corpus_with_duplicates()
    actual = values(simhash_groups(documents(spark, rows)))
    assert Counter(actual) == Counter(expected_groups(rows))
    assert (
        len({fingerprint for _, fingerprint, component in actual if component == 99})
        > 1
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = corpus_with_duplicates()
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    # ID 50 appears twice because two unrelated texts share it.
    assert values(deduplicated_df, "doc_id") == sorted(
        [50, *{component for *_, component in expected_groups(rows)}]
    )
    assert deduplicated_df.columns == corpus_df.columns


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).isEmpty()
