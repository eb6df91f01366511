"""Test that data mixes meet their source targets, produce balanced shards and are deterministic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.llm.mixing import Mix, MixSettings, allocate_capped_targets, split_quotas
from orderloom.llm.recipe import source_weights
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_by_key, collect_records, values

SETTINGS = MixSettings(block_words=16, shards=5)


def skewed_rows() -> list[tuple]:
    sources = ["b"] * 150 + ["a"] * 40 + ["Z"] * 8 + [None] * 20
    return [
        (n, generate_text(n, 1 + n % 30), "xx", source)
        for n, source in enumerate(sources)
    ]


def test_excess_is_redistributed_until_targets_are_within_caps():
    assert allocate_capped_targets([1, 10, 89], [1, 2, 3], 100, 3) == [3, 30, 67]
    assert allocate_capped_targets([50, 50, 0], [1, 3, 2], 100, 3) == [25, 75, 0]
    assert allocate_capped_targets([5, 95], [1, 0], 100, 3) == [15, 0]


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance():
    rng = np.random.default_rng(1)
    quotas = np.array([60_000, 0, 30_001, 10_000])
    allocations = split_quotas(quotas, 1000, rng)
    assert allocations.sum(axis=1).tolist() == quotas.tolist()
    assert set(allocations.sum(axis=0)) == {100, 101}
    assert allocations[0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


@pytest.fixture(scope="module")
def mix(spark):
    return Mix(documents(spark, skewed_rows()), source_weights, SETTINGS)


def test_sources_meet_targets_with_evenly_sampled_documents(mix):
    by_source = defaultdict(list)
    for row in collect_records(mix.usage()):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["Z"]
    targets = {
        "Z": 3 * sizes["Z"],
        "a": remaining * 2 / 6,
        "b": remaining * 3 / 6,
        None: remaining / 6,
    }
    for source, rows in by_source.items():
        assert {(row["source_size"], row["target"]) for row in rows} == {
            (sizes[source], targets[source])
        }
        assert sum(row["taken"] for row in rows) == round(targets[source])
        epochs = [row["taken"] / row["size"] for row in rows]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_output_matches_usage_and_shards_are_balanced_and_shuffled(mix):
    originals = {row[0]: row[1] for row in skewed_rows()}
    word_counts = Counter()
    shards = defaultdict(list)
    for row in collect_records(
        mix.documents().select("doc_id", "text", spark_partition_id().alias("shard"))
    ):
        assert f"{originals[row['doc_id']]} ".startswith(f"{row['text']} ")
        word_counts[row["doc_id"]] += len(row["text"].split())
        shards[row["shard"]].append((row["doc_id"], len(row["text"].split())))
    assert word_counts == Counter(collect_by_key(mix.usage(), "doc_id", "taken"))
    for shard_rows in shards.values():
        assert sum(size for _, size in shard_rows) == pytest.approx(
            word_counts.total() / 5, rel=0.3
        )
        assert shard_rows != sorted(shard_rows)


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, large_data_plans):
    reordered_mix = Mix(
        documents(spark, skewed_rows()[::-1], partitions=2), source_weights, SETTINGS
    )
    assert values(reordered_mix.usage()) == values(mix.usage())


def test_edge_case_rows_are_mixed_without_truncation(spark):
    corpus_df = documents(spark, edge_case_rows())
    edge_case_mix = Mix(corpus_df, {None: 1, "web": 1}, MixSettings(cut_last=False))
    mixed_df = edge_case_mix.documents()
    eligible_rows = [
        row for row in edge_case_rows() if row[3] in (None, "web") and row[1]
    ]
    assert Counter(values(mixed_df, "doc_id", "text", "lang", "source")) == Counter(
        eligible_rows * 3
    )
    assert mixed_df.columns == corpus_df.columns
    assert edge_case_mix.usage().count() == len(edge_case_rows())


def test_duplicates_count_towards_source_size_and_get_separate_usage_rows(
    spark, either_plan
):
    rows = (
        [(1, generate_text(1, 10), "xx", "a")] * 4
        + [(2, generate_text(2, 10), "xx", "b")]
        + [(3, "", "xx", "b")] * 2
    )
    duplicates_mix = Mix(documents(spark, rows), {"a": 1, "b": 1})
    expected = (
        [(1, 40, 25, taken) for taken in (0, 5, 10, 10)]
        + [(2, 10, 25, 25)]
        + [(3, 10, 25, 0)] * 2
    )
    assert Counter(
        values(duplicates_mix.usage(), "doc_id", "source_size", "target", "taken")
    ) == Counter(expected)
    sampled = [
        (doc_id, len(text.split()))
        for doc_id, text in values(duplicates_mix.documents(), "doc_id", "text")
    ]
    assert sorted(sampled) == [
        (doc_id, num_words) for doc_id in (1, 2) for num_words in (5, 10, 10)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert Mix(documents(spark, []), source_weights).usage().isEmpty()


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 3 sources"):
        Mix(documents(spark, skewed_rows()), source_weights, MixSettings(max_sources=3))
