"""Test language identification against a reference naive Bayes classifier and on held-out documents."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if

from orderloom.llm import queries
from orderloom.llm.language import (
    CharacterNgrams,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_by_key, values


def ngrams(text: str) -> list[str]:
    padded = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        padded[i : i + order]
        for order in (1, 2)
        for i in range(len(padded) - order + 1)
    ]


def test_posteriors_match_naive_bayes(spark):
    training = [
        ("Abba, baba", "aa"),
        ("cab 12 ab", "aa"),
        ("cäc cab", "cc"),
        (None, "cc"),
        ("zz", None),
    ]
    rows = [(n, text, lang) for n, (text, lang) in enumerate(training)]
    model = fit_language_model(
        documents(spark, rows), CharacterNgrams(2, 20), smoothing=1
    )
    counts = {
        lang: Counter(
            gram
            for text, label in training
            if label == lang
            for gram in ngrams(text or "")
        )
        for lang in ("aa", "cc")
    }
    vocabulary = counts["aa"] + counts["cc"]

    texts = ["cab", "ÄC!", "b q"]
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    actual = collect_by_key(predictions_df, "doc_id", "lang_pred", "score")
    for doc_id, text in enumerate(texts):
        known_ngrams = [gram for gram in ngrams(text) if gram in vocabulary]
        joint = {
            lang: math.prod(
                (lang_counts[gram] + 1) / (lang_counts.total() + len(vocabulary))
                for gram in known_ngrams
            )
            for lang, lang_counts in counts.items()
        }
        best_lang = max(joint, key=joint.get)
        assert actual[doc_id] == (
            best_lang,
            pytest.approx(joint[best_lang] / sum(joint.values()), rel=1e-5),
        )


def test_prediction_uses_full_text(spark):
    north_syllables = ["kk", "ää", "ts"]
    south_syllables = ["ll", "ño", "que"]
    training = [
        (0, generate_text(0, 99, north_syllables), "n"),
        (1, generate_text(1, 99, south_syllables), "s"),
    ]
    model = fit_language_model(documents(spark, training))
    mixed_text = f"{generate_text(2, 90_000, north_syllables)} {generate_text(3, 150_000, south_syllables)}"
    assert values(
        identify_languages(documents(spark, [(0, mixed_text)]), model), "lang_pred"
    ) == ["s"]


def test_handles_edge_case_rows_and_ties(spark):
    model = fit_language_model(documents(spark, [(0, "same", "b"), (1, "same", "a")]))
    actual = values(identify_languages(documents(spark, edge_case_rows()), model))
    expected = [
        (doc_id, *(("und", 0) if doc_id in range(4) else ("a", 0.5)))
        for doc_id, *_ in edge_case_rows()
    ]
    assert Counter(actual) == Counter(expected)


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    assert values(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_rejects_oversized_broadcast_matrix(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(3)]), max_cells=2**19
        )


def test_held_out_accuracy(spark, shop):
    labelled_df = spark.read.parquet(f"{shop}/documents.parquet")
    held_out_df = (
        queries.document_languages(spark, shop)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    total, correct = held_out_df.agg(
        count("*"), count_if(col("lang") == col("lang_pred"))
    ).first()
    assert total > 100 and correct >= 0.98 * total
