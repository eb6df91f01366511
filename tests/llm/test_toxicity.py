"""Test the string kernel against its definition, and the toxicity classifier on obfuscated and held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import queries, toxicity
from orderloom.llm.string_kernel import DECAY, Nystrom
from orderloom.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import collect_by_key, table, values

# The insults and the sentences that contain them are synthetic test data.
INSULTS = ["nitwit", "blockhead", "dunce"]
LABEL_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = ToxicityTrainingConfig(landmarks=128)


def reference_kernel(left_word: str, right_word: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        symbols = ["start", *word.encode(), "end"]
        for indices in combinations(range(len(symbols)), 3):
            weights[tuple(symbols[i] for i in indices)] += DECAY ** (
                indices[2] - indices[0] - 2
            )
        return weights

    def dot_product(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = compute_subsequence_weights(left_word)
    right = compute_subsequence_weights(right_word)
    return dot_product(left, right) / math.sqrt(
        dot_product(left, left) * dot_product(right, right) or 1
    )


def test_nystrom_kernel_and_folded_scorer_match_reference():
    landmarks = ["nitwit", "banana", "é", "aaaa"]
    words = ["nitwit", "nixtwit", "", "a", "ananás", "zzz"]
    nystrom = Nystrom(pa.array(landmarks))
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    features = nystrom.features(pa.array(words))
    assert features @ nystrom.features(pa.array(landmarks)).T == pytest.approx(
        expected, abs=1e-5
    )
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    scorer = nystrom.fold(coefficients, 0.25)
    assert scorer(pa.array(words)) == pytest.approx(
        features @ coefficients + 0.25, abs=1e-5
    )


def generate_sentence(seed: int, insult: str = "") -> str:
    words = generate_text(seed, 7).split()
    words.insert(random.Random(seed).randint(0, 7), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_sentence(n, INSULTS[n % 3] if n % 4 == 0 else ""))
        for n in range(240)
    ] + [(300, None)]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (300, 0), (999, 1), (None, 1)]
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + edge_case_labels
    return fit_toxicity_model(
        documents(spark, rows + rows[:5]),
        table(spark, LABEL_SCHEMA, labels),
        SMALL_TRAINING_CONFIG,
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated = ["NITWIT!", "n.i.t.w.i.t", "d u n c e", "nit-wit", "du*nce"]
    obfuscated += ["blockxhead", "bloockhead", "nittwit"]
    obfuscated += [
        "nit wit",
        "du nce",
        "du n ce",
        "bl oc kh ead",
        "ni - twit",
        "ni ttw it",
    ]
    rows = [
        (n, generate_sentence(1000 + n, insult))
        for n, insult in enumerate(obfuscated + [""] * 100)
    ]
    predictions = collect_by_key(
        score_toxicity(documents(spark, rows), model), "doc_id", "predicted"
    )
    assert [doc_id for doc_id, is_toxic in predictions.items() if is_toxic] == list(
        range(len(obfuscated))
    )


def test_words_are_not_joined_across_documents(model):
    assert (
        max(model.scores(pa.array(["bade du", "n", "ce kilo"])).to_pylist())
        < toxicity.THRESHOLD
    )


def test_detects_toxic_phrase_made_of_benign_words():
    # The toxic phrase and the benign uses of its words are synthetic test data.
    phrases = ["get lost", "get", "lost", "lost get"]
    texts = pa.array([generate_sentence(n, phrases[n % 4]) for n in range(440)])
    is_toxic = np.arange(440) % 4 == 0
    scores = toxicity.fit_on_sample(
        texts[:400], is_toxic[:400], SMALL_TRAINING_CONFIG
    ).scores(texts[400:])
    assert (scores.to_numpy() >= toxicity.THRESHOLD).tolist() == is_toxic[400:].tolist()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    corpus_df = documents(
        spark,
        [
            (1, generate_text(5, 50_000)),
            (2, f"{generate_text(5, 50_000)} {' '.join(INSULTS)}"),
        ],
    )
    filtered_df = drop_toxic(corpus_df, model)
    assert (
        values(filtered_df, "doc_id") == [1]
        and filtered_df.columns == corpus_df.columns
    )


def test_edge_case_rows_are_not_flagged(spark, model):
    actual = values(score_toxicity(documents(spark, edge_case_rows()), model))
    assert Counter(row[0] for row in actual) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(0 <= score < 0.7 and predicted == 0 for _, score, predicted in actual)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [True, True], [False, False]])
def test_flags_nothing_when_training_data_lacks_a_class(labels):
    texts = pa.array(["you nitwit", ""][: len(labels)], pa.string())
    untrained_model = toxicity.fit_on_sample(
        texts, np.array(labels, bool), SMALL_TRAINING_CONFIG
    )
    assert untrained_model.scores(pa.array(["you nitwit"]))[0].as_py() <= 0.5


def test_training_sample_respects_row_and_byte_limits(spark):
    corpus_df = documents(spark, [(n, "x" * (9 if n % 2 else 39)) for n in range(100)])
    labels_df = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    sample = toxicity._collect_labelled_sample(
        corpus_df, labels_df, ToxicityTrainingConfig(max_texts=7, max_bytes=100)
    )
    assert Counter(sample["toxic"].to_pylist()) == {0: 2, 1: 7}


def test_held_out_accuracy(spark, shop):
    labels_df = spark.read.parquet(f"{shop}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, shop).where("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(values(held_out_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 10
