"""Quality filtering by a likelihood ratio of hashed n-grams, using only built-in Spark functions.

Two multinomials over hashed n-grams are fitted, one on trusted texts and one on the raw corpus, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The n-grams are
unigrams, bigrams and two-character token prefixes. A document's score is their mean log-ratio: about 0
or higher for text resembling the trusted corpus, and well below 0 for text typical only of the raw corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.selection import join_lookup
from orderloom.llm.words import WORD_PATTERN
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint, prevent_filter_pushdown, stage
from orderloom.schema import all_columns

# A token is a run of code points from "A" upwards, or of the digits and punctuation below it, so
# "word###" yields "###" as its own token. Plain ranges match much faster than named character classes.
_TOKEN_PATTERN = r"[^\x00-@]+|[!-@]+"
# Sentinel that precedes the first token of a text.
_START_TOKEN = ""
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 5
# MinHash sketch size: near-duplicate detection uses this many of a text's smallest window hashes.
_SKETCH_WINDOWS = 9
# The threshold is this quantile of the held-out trusted scores, minus the margin.
_HELD_OUT_TAIL = 0.01
_THRESHOLD_MARGIN = 0.05


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. ``min_log_ratio`` defaults to the model's threshold."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float | None = None


@dataclass(frozen=True)
class QualityModel:
    """Log-ratio of each hash bucket's probability in trusted text to its probability in the raw corpus.

    ``threshold`` is the minimum mean log-ratio at which a document counts as similar to trusted text.
    """

    log_ratios: tuple[float, ...]
    threshold: float = -0.1

    def scored(self, texts: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols`` and ``log_ratio``, the mean over the n-grams of ``text`` (0 if none)."""
        # Use a scalar subquery: a literal would be inlined in every query plan string that Spark retains.
        ratios_table = pa.table(
            {"ratios": pa.array([self.log_ratios], pa.list_(pa.float64()))}
        )
        with_ratios = texts.withColumn(
            "_ratios", texts.sparkSession.createDataFrame(ratios_table).scalar()
        )
        # Reference the array only once, so it is read in place instead of being copied into each row.
        mean = _let(
            col("_ratios"),
            lambda ratios: _mean_log_ratio(col("text"), ratios, len(self.log_ratios)),
        )
        return with_ratios.select(*passthrough_cols, mean.alias("log_ratio"))


def _mean_log_ratio(text: Column, log_ratios: Column, n_buckets: int) -> Column:
    def score_pair(previous: Column, current: Column) -> Column:
        unigram, bigram = _ngram_buckets(current, previous, n_buckets)
        return coalesce(log_ratios[unigram] + log_ratios[bigram], lit(0.0))

    def sum_pair_scores(hashes: Column) -> Column:
        return _array_sum(
            zip_with(_prepend(hashes, F.hash(lit(_START_TOKEN))), hashes, score_pair),
            lit(0.0),
        )

    def add_prefix_score(acc: Column, token: Column) -> Column:
        return acc + log_ratios[_onset_bucket(token, n_buckets)]

    def mean_score(tokens: Column) -> Column:
        total = _let(transform(tokens, lambda token: F.hash(token)), sum_pair_scores)
        return aggregate(tokens, total, add_prefix_score) / greatest(
            3 * size(tokens), lit(1)
        )

    return _let(_tokens(text), mean_score)


def fit_quality_model(
    raw: DataFrame,
    trusted: DataFrame | Column,
    *,
    bucket_bits: int = 18,
    smoothing: float = 1.0,
) -> QualityModel:
    """Fit n-gram log-ratios on the ``text`` of both corpora and calibrate the threshold on held-out trusted texts.

    If the trusted texts are a subset of ``raw``, ``trusted`` can be a predicate that selects them. The model
    is the same, but those rows are sketched and counted once instead of twice.

    Exact and near-duplicates of a text share a total weight of 1, so a heavily duplicated good document does
    not look specific to the raw corpus. As a result, heavily duplicated junk also scores like a single copy.
    ``smoothing`` is added to every bucket count, so its effect shrinks as counts grow. If either corpus has
    no n-grams, all ratios are 1. Texts are shuffled only if there are too many duplicate digests to broadcast.
    """
    n_buckets = 2**bucket_bits
    texts = _combine_corpora(raw, trusted)
    sketches = _materialize_sketches(texts)
    weighted = _with_duplicate_weights(texts, sketches.where("is_trusted"))
    fold_filters = [
        col("is_trusted") & (pmod(F.hash("text"), lit(2)) == fold) for fold in (0, 1)
    ]
    folds = [weighted.where(in_fold) for in_fold in fold_filters]
    with_raw_weight = _with_duplicate_weights(
        weighted, sketches.where("is_raw"), "raw_weight"
    )
    fold_weights = [when(in_fold, col("weight")) for in_fold in fold_filters]
    raw_counts, *fold_counts = _count_ngrams(
        with_raw_weight,
        [when(col("is_raw"), col("raw_weight")), *fold_weights],
        n_buckets,
    )
    if not raw_counts.any():
        return QualityModel((0.0,) * n_buckets)
    trusted_counts = sum(fold_counts)
    expected = raw_counts * trusted_counts.sum() / raw_counts.sum()

    def build_model(counts: np.ndarray) -> QualityModel:
        return QualityModel(
            tuple(
                np.log((counts + smoothing) / (expected + smoothing)).round(6).tolist()
            )
        )

    if not all(counts.any() for counts in fold_counts):
        return build_model(trusted_counts)
    # Scale each fold's counts up to the full trusted total, so smoothing has the same effect on its model.
    out_of_fold_models = [
        build_model(counts * trusted_counts.sum() / counts.sum())
        for counts in fold_counts[::-1]
    ]
    return replace(
        build_model(trusted_counts),
        threshold=_held_out_threshold(folds, out_of_fold_models),
    )


def _held_out_threshold(
    folds: Sequence[DataFrame], models: Sequence[QualityModel]
) -> float:
    """Compute the threshold from out-of-fold scores of the trusted texts. Only a histogram is collected."""
    histogram = []
    for fold, model in zip(folds, models):
        scored = model.scored(fold, "weight").withColumn(
            "score", F.round("log_ratio", 3)
        )
        histogram += scored.groupBy("score").sum("weight").collect()
    scores, weights = np.array(
        sorted(row for row in histogram if row.score is not None)
    ).T
    quantile = scores[
        np.searchsorted(np.cumsum(weights), _HELD_OUT_TAIL * weights.sum())
    ]
    return float(quantile - _THRESHOLD_MARGIN)


def _combine_corpora(raw: DataFrame, trusted: DataFrame | Column) -> DataFrame:
    """Return ``text, is_raw, is_trusted`` for the rows of both corpora."""

    def label_corpus(
        corpus: DataFrame, is_raw: bool, is_trusted: Column | bool
    ) -> DataFrame:
        return corpus.select(
            "text", lit(is_raw).alias("is_raw"), lit(is_trusted).alias("is_trusted")
        )

    if isinstance(trusted, Column):
        return label_corpus(raw, True, trusted)
    return label_corpus(raw, True, False).union(label_corpus(trusted, False, True))


def _count_ngrams(
    corpus: DataFrame, weights: Sequence[Column], n_buckets: int
) -> np.ndarray:
    """Count n-grams by weight column and bucket in one pass. Tasks pre-aggregate; one row per bucket is collected."""
    weight_cols = {
        f"weight_{index}": coalesce(weight, lit(0.0))
        for index, weight in enumerate(weights)
    }
    tokenized = corpus.withColumns(weight_cols).select(
        *weight_cols, _tokens(col("text")).alias("tokens")
    )
    zipped = arrays_zip(_prepend(col("tokens"), lit(_START_TOKEN)), "tokens")
    pairs = tokenized.select(*weight_cols, inline(zipped).alias("previous", "current"))
    hashed = pairs.where(isnotnull("current")).withColumn("hashed", F.hash("current"))
    unigram, bigram = _ngram_buckets(col("hashed"), F.hash("previous"), n_buckets)
    bucket_cols = {
        "unigram": unigram,
        "bigram": bigram,
        "onset": _onset_bucket(col("current"), n_buckets),
    }
    ngrams = hashed.withColumns(bucket_cols).unpivot(
        list(weight_cols), list(bucket_cols), "kind", "bucket"
    )
    totals = (
        ngrams.groupBy("bucket")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .toArrow()
    )
    counts = np.zeros((len(weights), n_buckets))
    counts[:, totals["bucket"].to_numpy()] = [
        totals[name].to_numpy() for name in weight_cols
    ]
    return counts


def _materialize_sketches(corpus: DataFrame) -> DataFrame:
    """Materialize the corpus with ``text`` replaced by its ``digest`` and MinHash ``sketch``."""
    sketched = corpus.withColumns(
        {"digest": xxhash64("text"), "sketch": _minhash_sketch(col("text"))}
    )
    return stage(sketched.drop("text"), "sketches")


def _with_duplicate_weights(
    corpus: DataFrame, sketches: DataFrame | None = None, output_col: str = "weight"
) -> DataFrame:
    """Add a weight of 1 / the number of exact and near-duplicates of each text in ``sketches``.

    ``sketches`` defaults to those of ``corpus``. The duplicate count is the median, over the window hashes
    in a text's sketch, of the number of sketches containing that hash. It is therefore independent of
    unrelated documents, and a few shared lines do not make two texts near-duplicates.
    """
    texts = corpus.withColumn("digest", xxhash64("text"))
    sketches = (
        _materialize_sketches(corpus.select("text")) if sketches is None else sketches
    )
    windows = sketches.select(
        "digest", size("sketch").alias("size"), explode("sketch").alias("window")
    )
    shared_windows = checkpoint(windows.groupBy("window").count().where("count > 1"))
    matches = lookup_join(windows, shared_windows, ["window"], "inner").distinct()
    median = get(sort_array(collect_list("count"), asc=False), shiftright("size", 1))
    duplicate_counts = matches.groupBy("digest", "size").agg(median.alias("copies"))
    duplicates = checkpoint(duplicate_counts.where("copies > 1").drop("size"))
    weight = 1 / coalesce("copies", lit(1))
    return (
        join_lookup(texts, duplicates, ["digest"])
        .withColumn(output_col, weight)
        .drop("digest", "copies")
    )


def _minhash_sketch(text: Column) -> Column:
    """Return a text's smallest distinct window hashes. A text shorter than a window counts as one window."""
    hashes = _window_hashes(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    return F.slice(array_distinct(sort_array(hashes)), 1, _SKETCH_WINDOWS)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words (shingle), in order. An input shorter than a window yields one hash.

    Spark interprets lambdas, allocating an object for every number in them and for every word read from a
    row. To limit that overhead, the words are read once and repeatedly lagged, which aligns all words of a
    window at the same index.
    """

    def lag_and_hash(*lagged: Column) -> Column:
        if len(lagged) < _WINDOW_WORDS:
            return _let(
                _prepend(lagged[0]), lambda next_lag: lag_and_hash(next_lag, *lagged)
            )
        *preceding, last_words = lagged
        hashes = transform(
            last_words,
            lambda word, i: xxhash64(*[get(lag, i) for lag in preceding], word),
        )
        n_words = size(last_words) - 1
        return F.slice(
            hashes,
            1 + greatest(least(n_words, lit(_WINDOW_WORDS)), lit(1)),
            size(last_words),
        )

    return _let(_prepend(words), lag_and_hash)


def assess_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and filter flags for each row from its full text, without a shuffle.

    - ``n_words`` and ``word_chars``: the word count and the total number of code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by five-word windows that occur more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is greater than or equal to the threshold.

    All metrics are 0 for a null or empty text. Duplicate rows and null ids are scored like any other row.
    """
    return _apply_quality_rules(documents, col("doc_id"), model, rules)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their original columns."""
    row_struct = struct(*all_columns(documents)).alias("row")
    assessed = _apply_quality_rules(documents, row_struct, model, rules).select(
        "row", "kept"
    )
    return prevent_filter_pushdown(assessed).where("kept").select("row.*")


def _apply_quality_rules(
    documents: DataFrame,
    passthrough_col: Column,
    model: QualityModel,
    rules: QualityRules,
) -> DataFrame:
    text = col("text")
    scored = model.scored(documents, passthrough_col, "text").fillna(
        {"text": "", "log_ratio": 0.0}
    )
    tokenized = scored.withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    ).withColumn("hashes", _window_hashes(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), col("hashes")),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    with_metrics = tokenized.withColumns(metrics)
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    threshold = model.threshold if rules.min_log_ratio is None else rules.min_log_ratio
    passes_filter = ~base_failed & (col("log_ratio") >= threshold)
    result_cols = [
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    ]
    return with_metrics.select(scored.columns[0], *counts, *result_cols)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column, zero: Column) -> Column:
    return aggregate(values, zero, lambda acc, x: acc + x)


def _adjacent_slices(values: Column) -> list[Column]:
    """Return ``values[:-1]`` and ``values[1:]`` as array columns."""
    return [
        F.slice(values, start, greatest(size(values) - 1, lit(0))) for start in (1, 2)
    ]


def _prepend(values: Column, element: Column | None = None) -> Column:
    """Prepend ``element`` (null by default) to an array. ``array_prepend`` is much slower around a lambda."""
    return concat(array(lit(element)), values)


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(
    current: Column, previous: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets, given the hashes of the current and previous tokens.

    All bigrams of two identical tokens share a bucket, so token repetition is a single feature for all words.
    """
    return current.bitwiseAND(n_buckets - 1), F.hash(
        current.bitwiseXOR(previous)
    ).bitwiseAND(n_buckets - 1)


def _onset_bucket(token: Column, n_buckets: int) -> Column:
    """Return the bucket of a token's two-character prefix, which pools counts for words seen only once."""
    return F.hash(substring(token, 1, 2), lit(0)).bitwiseAND(n_buckets - 1)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count words covered by repeated windows. Candidates are matched by ``_window_hashes``, then verified by text."""

    def window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window_words(start)).alias("words"), start.alias("start")
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return _array_sum(increments, lit(0))

    keys = transform(
        hashes, lambda window_hash, start: shiftleft(window_hash, 32).bitwiseOR(start)
    )
    hash_matches = _find_adjacent_duplicates(
        keys, lambda left, right: shiftrightunsigned(left.bitwiseXOR(right), 32) == 0
    )
    candidates = transform(array_distinct(hash_matches), resolve_window)
    starts = sort_array(
        _find_adjacent_duplicates(
            candidates, lambda left, right: left["words"] == right["words"]
        )["start"]
    )
    return when(
        size(array_distinct(hashes)) < size(hashes), _let(starts, count_covered)
    ).otherwise(0)


def _find_adjacent_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that match a neighbour in sorted order. Those matching both neighbours appear twice."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return when(is_match(left, right), array(left, right))

    pairs = _let(
        sort_array(values),
        lambda ordered: zip_with(*_adjacent_slices(ordered), pair_if_match),
    )
    return flatten(array_compact(pairs))
