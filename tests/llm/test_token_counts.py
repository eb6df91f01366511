"""Test trie-based token counting against a per-word Viterbi reference implementation."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderloom.llm import queries
from orderloom.llm.recipe import PIECE_VOCABULARY
from orderloom.llm.token_counts import UnigramModel, count_tokens, trie_levels
from orderloom.llm.tokenizing import tokenizer_path
from orderloom.llm.words import WordCache
from tests.llm.corpus import documents, edge_case_rows
from tests.support import values


def reference_token_counts(
    text: str | None, model: UnigramModel
) -> tuple[int, int, float]:
    word_counts = Counter(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    num_tokens = 0
    score = 0.0
    for word, count in word_counts.items():
        word, best = f"▁{word}", [(0.0, 0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (
                    best[start][0] + model.log_probabilities[word[start:end]],
                    best[start][1] + 1,
                )
                for start in range(max(0, end - 16), end)
                if word[start:end] in model.log_probabilities
            ]
            if word[end - 1] not in model.log_probabilities:
                fallback_tokens = (
                    len(word[end - 1].encode()) if model.byte_fallback else 1
                )
                candidates.append(
                    (best[-1][0] + model.unknown_score, best[-1][1] + fallback_tokens)
                )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        score = score + count * best[-1][0]
        num_tokens = num_tokens + count * best[-1][1]
    return word_counts.total(), num_tokens, score


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        max_size=25,
    ),
    st.lists(st.text("aab é漢🛒\n", max_size=20), max_size=8),
    st.booleans(),
)
def test_counts_and_tie_breaking_match_brute_force(vocabulary, texts, byte_fallback):
    model = UnigramModel(vocabulary, byte_fallback)
    actual = model.count(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_token_counts(text, model) for text in texts
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(
        st.text("▁abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        max_size=25,
    ),
    st.text("aabé漢🛒", min_size=55, max_size=90),
    st.lists(st.text("aab é漢", max_size=20), max_size=8),
    st.booleans(),
)
def test_long_words_with_shared_prefix_match_brute_force(
    vocabulary, prefix, suffixes, byte_fallback
):
    model = UnigramModel(vocabulary, byte_fallback)
    texts = [prefix + suffix for suffix in suffixes]
    actual = model.count(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_token_counts(text, model) for text in texts
    ]


def test_trie_depth_is_bounded_for_text_without_whitespace():
    model = UnigramModel.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    texts = ["tokenization漢字" * 5_000, *("x" * length for length in range(60, 160))]
    with patch.object(
        model, "_walk_levels", wraps=model._walk_levels
    ) as walk_levels_spy:
        actual = model.count(pa.array(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_token_counts(text, model) for text in texts
    ]
    assert max(map(len, walk_levels_spy.call_args.args[0])) < 100


def test_common_prefixes_share_trie_nodes():
    assert [
        len(level.parents) for level in trie_levels(["tea", "team", "ten", "to"])
    ] == [1, 2, 2, 1]


def test_each_word_is_computed_once_until_cache_is_full():
    computed = []

    def compute_lengths(words):
        computed.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=40)
    results = [
        cache(pa.array(words)).to_pylist()
        for words in (["a", "bb"], ["ccc", "a"], ["a"])
    ]
    assert (results, computed) == ([[1, 2], [3, 1], [1]], ["a", "bb", "ccc", "a"])


def test_handles_edge_case_rows(spark):
    model = UnigramModel.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    actual = values(
        count_tokens(documents(spark, edge_case_rows()), model),
        "doc_id",
        "n_words",
        "n_tokens",
    )
    assert Counter(actual) == Counter(
        (row[0], *reference_token_counts(row[1], model)[:2]) for row in edge_case_rows()
    )
    assert count_tokens(documents(spark, []), model).isEmpty()


def test_total_token_count_is_close_to_sentencepiece(spark, shop):
    texts = pq.read_table(f"{shop}/documents.parquet")["text"].to_pylist()
    encoded = SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_VOCABULARY)
    ).encode(texts)
    token_counts = values(queries.token_counts(spark, shop), "n_tokens")
    assert len(token_counts) == len(texts) and sum(token_counts) == pytest.approx(
        sum(map(len, encoded)), rel=0.06
    )
