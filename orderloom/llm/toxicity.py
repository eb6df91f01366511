"""Toxicity scores from a string-kernel support vector machine (SVM).

The SVMs (see ``sentence_svm``) compute a margin for every word of a text and for joined runs of adjacent
words. A logistic regression, fitted on the same labels, converts the largest margins and the text length
into a probability.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from orderloom.llm.sentence_svm import (
    LabelledSentences,
    count_suspect_runs,
    fit_sentence_svm,
    iter_joined_runs,
    extract_normalized_words,
    merge_spaced_letters,
)
from orderloom.llm.string_kernel import KernelSum
from orderloom.llm.words import WordCache, Words
from orderloom.llm.workers import apply_text_udf, text_slices, sanitized_text
from orderloom.scaling.ranking import top_k_rows
from orderloom.scaling.staging import checkpoint

THRESHOLD = 0.7

_TOP_TOXIC_WORDS = 3
_RIDGE = 0.1
_FIT_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """SVM hyperparameters and size limits for the training sample.

    Each of the two classes contributes at most ``max_texts`` whole texts and ``max_bytes`` of text, and
    no single text may exceed half of ``max_bytes``. These limits do not apply to scoring.
    """

    max_texts: int = 4000
    max_bytes: int = 8 * 2**20
    landmarks: int = 512
    penalty: float = 4.0
    seed: int = 7


@dataclass(frozen=True)
class ToxicityModel:
    """SVMs for single words and joined runs, plus a logistic regression over per-text features."""

    svm: KernelSum
    run_svm: KernelSum
    coefficients: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _sigmoid(
                _extract_features(texts, self._margins, self.run_svm)
                @ self.coefficients
            )
        )

    @cached_property
    def _margins(self) -> WordCache:
        return _build_margin_cache(self.svm)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the sentences or documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Other label values and labels for unknown ids are ignored, and an id with both labels counts as toxic.
    Unless both classes are present, the model predicts every text as non-toxic.
    """
    sample = _collect_labelled_sample(documents, labels, config)
    model = fit_on_sample(
        sample["text"].combine_chunks(), np.asarray(sample["toxic"], bool), config
    )
    pa.default_memory_pool().release_unused()
    return model


def fit_on_sample(
    texts: pa.Array, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Fit the SVMs and the logistic regression on an in-memory sample."""

    def fit_svm(labelled: LabelledSentences) -> KernelSum:
        return fit_sentence_svm(labelled, config.landmarks, config.penalty, config.seed)

    sentences = LabelledSentences.of(texts, is_toxic)
    svm = fit_svm(sentences)
    initial_svm = fit_svm(sentences.with_runs(Counter())) if sentences.phrases else svm
    clean = texts.filter(~is_toxic).unique()
    clean_runs = (
        count_suspect_runs(clean[rows], initial_svm)
        for rows in text_slices(clean, _FIT_SLICE_BYTES)
    )
    sentences = sentences.with_runs(sum(clean_runs, Counter()))
    run_svm = fit_svm(sentences)
    margins = _build_margin_cache(svm)
    features = [
        _extract_features(texts[rows], margins, run_svm)
        for rows in text_slices(texts, _FIT_SLICE_BYTES)
    ]
    coefficients = _fit_logistic(
        np.concatenate(features), is_toxic & (len(sentences.toxic_words) > 0)
    )
    return ToxicityModel(svm, run_svm, coefficients)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, using only its full text and without a shuffle.

    ``predicted`` is 1 if the score is at least the threshold, else 0. A null or empty text scores the same
    as a text with no toxic signal. Duplicate rows and null ids are scored like any others.
    """
    scored = documents.select(
        "doc_id", _toxicity_score(documents, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, keeping all columns."""
    return documents.where(_toxicity_score(documents, model) < threshold)


def _toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    uncached_model = replace(model)
    return apply_text_udf(documents.sparkSession, uncached_model.scores, "double")


def _collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> pa.Table:
    """Sample ids by hash and text size first, so no text is shuffled and only the sample is collected."""
    texts = documents.select("doc_id", sanitized_text())
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text") + 1).alias("size"))
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    labelled = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(sizes, "doc_id")
    )
    labelled = checkpoint(
        labelled.withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
    ).frame

    def sample_ids(label: int) -> pa.Table:
        eligible = labelled.where(
            (col("toxic") == label) & (col("size") <= config.max_bytes // 2)
        )
        ranked = (
            top_k_rows(eligible, ["draw"], config.max_texts, "rank")
            .toArrow()
            .sort_by("rank")
        )
        return ranked.filter(np.cumsum(ranked["size"].to_numpy()) <= config.max_bytes)

    selected_ids = documents.sparkSession.createDataFrame(
        pa.concat_tables([sample_ids(0), sample_ids(1)])
    )
    sample = (
        texts.join(broadcast(selected_ids), "doc_id")
        .select("toxic", "rank", "text")
        .toArrow()
    )
    return sample.sort_by([(name, "ascending") for name in sample.column_names])


def _build_margin_cache(svm: KernelSum) -> WordCache:
    return WordCache(lambda words: pa.array(svm(words)))


def _margin_to_strength(margins: np.ndarray) -> np.ndarray:
    """Map SVM margins to strengths, from 0 (clean, margin <= -1) to 1 (toxic, margin >= 1)."""
    return np.clip((1 + margins) / 2, 0, 1) ** 2


def _word_strengths(words: Words, margins: WordCache, run_svm: KernelSum) -> np.ndarray:
    """Return the strength per position. A toxic run boosts only its strongest word, to avoid double counting."""
    merged = merge_spaced_letters(words)
    strengths = _margin_to_strength(margins(merged.distinct).to_numpy())[merged.codes]
    for starts, ends, runs in iter_joined_runs(words):
        scores = run_svm(runs.dictionary, floor=0)[runs.indices.to_numpy()]
        for start, end, strength in zip(
            starts[scores > 0],
            ends[scores > 0],
            _margin_to_strength(scores[scores > 0]),
        ):
            strongest = start + strengths[start : end + 1].argmax()
            strengths[strongest] = max(strengths[strongest], strength)
    return strengths


def _extract_features(
    texts: pa.Array, margins: WordCache, run_svm: KernelSum
) -> np.ndarray:
    """Build per-text features: intercept, top word strengths, and log1p of squared strength per 100 words."""
    words, _ = extract_normalized_words(texts)
    strengths = _word_strengths(words, margins, run_svm)
    positions = np.flatnonzero(strengths)
    text_ids = words.text_at(positions)
    values = strengths[positions]
    values = values[np.lexsort((-values, text_ids))]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_k = np.zeros((len(texts), _TOP_TOXIC_WORDS))
    top_k[text_ids[ranks < _TOP_TOXIC_WORDS], ranks[ranks < _TOP_TOXIC_WORDS]] = values[
        ranks < _TOP_TOXIC_WORDS
    ]
    sum_squares = np.bincount(text_ids, values**2, len(texts))
    per_hundred_words = 100 * sum_squares / np.maximum(words.counts, 100)
    return np.column_stack([np.ones(len(texts)), top_k, np.log1p(per_hundred_words)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method, with balanced class weights."""
    weights = len(is_toxic) / 2 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - is_toxic)) + _RIDGE * coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        coefficients -= np.linalg.solve(
            hessian + _RIDGE * np.eye(len(coefficients)), gradient
        )
    return coefficients
