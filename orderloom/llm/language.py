"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.llm.workers import (
    apply_text_udf,
    distribute_library,
    text_slices,
    sanitized_text,
)

UNDETERMINED = "und"

_SLICE_BYTES = 2**19
_SPACE_CODE_POINT = ord(" ")
# 2**32 divided by the golden ratio, the standard multiplicative hashing constant.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterNgrams:
    """Hashes all n-grams of 1 to ``max_order`` characters into ``2 ** bucket_bits`` buckets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """

    max_order: int = 4
    bucket_bits: int = 18

    @property
    def buckets(self) -> int:
        return 2**self.bucket_bits

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse text-by-bucket matrix for each n-gram order, as column indices and row offsets.

        N-grams that would extend past the end of their text go to the sentinel column ``buckets``.
        """
        code_points, starts = _to_code_points(texts)
        ends = np.append(starts[1:], len(code_points))
        padded = np.pad(code_points, (0, self.max_order))
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(self.max_order):
            hashes = (hashes + padded[shift : shift + len(code_points)]) * _HASH_FACTOR
            columns = (hashes >> (32 - self.bucket_bits)).astype(np.intp)
            for offset_from_end in range(1, shift + 1):
                columns[np.maximum(ends - offset_from_end, starts)] = self.buckets
            yield columns, starts


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the normalized, space-padded texts and the start offset of each text."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, padded[:-1])])
    in_word = (codes > 127) | ((codes >= ord("a")) & (codes <= ord("z")))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[starts] = True
    keep_indices = np.flatnonzero(keep_mask)
    return np.where(in_word, codes, _SPACE_CODE_POINT)[keep_indices], np.searchsorted(
        keep_indices, starts
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with per-language log-priors and a language-by-bucket log-probability matrix."""

    ngrams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows_with_letters = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self.languages and len(rows_with_letters):
            log_joint = self._log_joint(texts.take(rows_with_letters))
            best_indices[rows_with_letters] = log_joint.argmax(axis=0)
            scores[rows_with_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for columns, starts in self.ngrams.sparse_rows(texts):
            for totals, weights in zip(log_joint, self.log_probabilities):
                totals += np.add.reduceat(
                    weights.take(columns), starts, dtype=np.float64
                )
        return log_joint


def fit_language_model(
    labelled: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    *,
    smoothing: float = 0.5,
    max_cells: int = 2**25,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    Each task pre-aggregates its counts, so no text is shuffled and a dominant language causes no skew.
    Only the language-by-bucket matrix is collected to the driver. It is limited to ``max_cells`` cells
    (128 languages and 128 MB by default); for more languages, use fewer buckets.
    """
    labelled = labelled.select(col("lang").cast("string"), sanitized_text()).where(
        "lang IS NOT NULL"
    )
    max_languages = max_cells // ngrams.buckets
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; raise max_cells or use fewer buckets"
        )
    languages = sorted(row.lang for row in language_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, counts in _ngram_counts(batches, ngrams).items():
            nonzero_buckets = np.flatnonzero(counts)
            cells = languages.index(language) * len(counts) + nonzero_buckets
            yield pa.record_batch({"cell": cells, "count": counts[nonzero_buckets]})

    distribute_library(labelled.sparkSession)
    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), ngrams.buckets + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    doc_counts, counts = counts[:, -1], counts[:, :-1]
    nonzero_buckets = np.flatnonzero(counts.any(axis=0))
    smoothed = counts[:, nonzero_buckets] + smoothing
    # N-grams never seen in training carry no signal, so their weight is 0 for every language.
    log_probabilities = np.zeros((len(languages), ngrams.buckets + 1), np.float32)
    log_probabilities[:, nonzero_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _ngram_counts(
    batches: Iterator[pa.RecordBatch], ngrams: CharacterNgrams
) -> dict[str, np.ndarray]:
    """Return the bucket counts for each language, with its document count as the last element."""
    counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts[language][-1] += len(texts)
            for row_slice in text_slices(texts, _SLICE_BYTES):
                for columns, _ in ngrams.sparse_rows(texts[row_slice]):
                    counts[language][:-1] += np.bincount(
                        columns, minlength=ngrams.buckets + 1
                    )[:-1]
    return counts


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based only on its full text and without a shuffle.

    ``score`` is the posterior probability of ``lang_pred``, and ties go to the first language by code
    point. Null texts and texts without letters get "und" and 0, as does every text if the model has no
    languages. Duplicate rows and null ids are scored like any other row.
    """
    prediction = apply_text_udf(
        documents.sparkSession,
        model.predict,
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return documents.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )
