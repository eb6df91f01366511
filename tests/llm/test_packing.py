"""Test that sequence packing assigns each token exactly once, respects capacity and needs little padding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import complements
from orderloom.llm.complements import plan_bins
from orderloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from orderloom.llm.recipe import WORD_TOKENIZER
from orderloom.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, tokenizer_path
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, table, values

histograms = st.dictionaries(st.integers(1, 30), st.integers(1, 12))


def expand_bin_patterns(patterns) -> list[tuple[int, ...]]:
    return sorted(
        tuple(sorted(lengths)) for lengths, count in patterns for _ in range(count)
    )


@settings(max_examples=300, deadline=None)
@given(histograms)
def test_plan_assigns_each_item_once_within_bin_capacity(histogram):
    bins = expand_bin_patterns(plan_bins(histogram, 30))
    assert Counter(length for lengths in bins for length in lengths) == histogram
    assert all(0 < sum(lengths) <= 30 for lengths in bins)


@settings(max_examples=200, deadline=None)
@given(histograms)
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        loads = [load for load in loads if load] + [0]
        loads[loads.index(max(load for load in loads if load + length <= 30))] += length
    assert sorted(
        map(sum, expand_bin_patterns(complements._best_fit_decreasing(histogram, 30)))
    ) == sorted(filter(None, loads))


def test_single_pair_and_triple_complements_respect_available_counts():
    plan = plan_bins({70: 3, 30: 1, 15: 3, 10: 1, 5: 1}, 100)
    assert expand_bin_patterns(plan) == [(5, 10, 15, 70), (15, 15, 70), (30, 70)]
    assert expand_bin_patterns(plan_bins({70: 1, 15: 1}, 100)) == [(15, 70)]


def test_complement_packing_uses_fewer_bins_than_best_fit():
    histogram = {4: 200, 3: 400}
    assert len(expand_bin_patterns(plan_bins(histogram, 10))) == 200
    assert (
        len(expand_bin_patterns(complements._best_fit_decreasing(histogram, 10))) == 234
    )


def test_plan_for_billions_of_items_is_compact_with_little_padding():
    rng = random.Random(1)
    length_counts = Counter(
        int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(100_000)
    )
    histogram = {length: count * 100_003 for length, count in length_counts.items()}
    patterns = plan_bins(histogram, 2048)
    min_bins = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        sum(count for _, count in patterns) < 1.001 * min_bins
        and len(patterns) < 3 * 2048
    )


def test_documents_round_trip_through_packed_sequences(
    spark, library_ids, large_data_plans
):
    rows = (
        edge_case_rows()
        + [(100 + n, generate_text(n, n)) for n in range(70)]
        + [(200, "a " * 63), (201, "a " * 64)]
    )
    pieces_df = split_into_pieces(
        documents(spark, rows), Encoder(tokenizer_path(WORD_TOKENIZER), end_id=0), 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    assembled = collect_records(assemble_sequences(packed_df))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
        for row in assembled
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    placements = values(
        packed_df, "sequence_id", "offset", "length", "doc_id", "piece", "start"
    )
    for sequence_id, offset, length, *piece_key in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
        actual[
            *piece_key, *sequences[sequence_id][offset : offset + length].tolist()
        ] += 1
    encoded = [(row[0], [*library_ids(row[1]), 0]) for row in rows]
    assert actual == Counter(
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    assert max(sequence_lengths.values()) == 64 and sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 64) + 3


def test_handles_ties_invalid_lengths_and_extra_columns(spark):
    rows = [(n, 0, 5) for n in range(6)] + [(6, 0, None), (7, 0, 0), (8, 0, 11)]
    pieces_df = with_conflicting_columns(
        table(spark, "doc_id long, piece int, length long, offset string", rows[::-1])
    )
    packed_df = pack_pieces(pieces_df.repartition(3), 10)
    assert values(packed_df, "doc_id", "sequence_id", "offset", "row") == [
        *[(n, n % 3, n // 3 * 5, "extra") for n in range(6)],
        *[(n, None, None, "extra") for n in (6, 7, 8)],
    ]
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert pack_pieces(pieces_df.limit(0), 10).isEmpty()
