"""Test quality metrics against brute-force and SQL references, and predictions against held-out labels."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    exp,
    expr,
    sort_array,
    split,
)

from orderloom.llm import quality, queries, recipe
from orderloom.llm.quality import (
    QualityModel,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_quality_model,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import (
    assert_same_table,
    collect_by_key,
    physical_plan,
    run_sql,
    values,
)
from tests.work import work_done

NEUTRAL_MODEL = QualityModel((0.0,) * 4)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "A\r\n", "#<é> ", "\n", " "]
    rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    repeated_ngram = "p q r s t p q r s t"
    rows += [
        (300 + n, f"{repeated_ngram} {' '.join(map(str, range(n)))}") for n in (39, 40)
    ] + edge_case_rows()
    actual = values(
        assess_quality(documents(spark, rows), NEUTRAL_MODEL).drop("log_ratio")
    )
    expected = [(row[0], *reference_metrics(row[1])) for row in rows]
    assert Counter(actual) == Counter((*row, not row[-1]) for row in expected)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw_df = documents(spark, [(1, "good"), (2, "bad")])
    trusted_df = documents(spark, [(1, "good")])
    model = fit_quality_model(raw_df, trusted_df, smoothing=0.5)
    # Each n-gram has an expected count of 0.5 in the trusted text, so the ratios are (1 + 0.5) / 1 and (0 + 0.5) / 1.
    ratios = collect_by_key(
        assess_quality(raw_df, model).withColumn("ratio", exp("log_ratio")),
        "doc_id",
        "ratio",
    )
    assert ratios == {1: pytest.approx(1.5, rel=1e-5), 2: pytest.approx(0.5, rel=1e-5)}


def test_drops_low_quality_rows_and_preserves_clean_rows(spark):
    # Synthetic text, deliberately corrupted for this test.
    corruptions = [r"\1###", r"\1 |", r"\1 \1"]
    corrupted_rows = [
        (100 + n, re.sub(r"(\w+)", corruptions[n % 3], generate_text(100 + n, 80)))
        for n in range(18)
    ]
    clean_rows = [(n, generate_text(n, 80)) for n in range(60)]
    corpus_df = documents(
        spark, [*clean_rows, *corrupted_rows, (200, None), (201, "too short")]
    )
    filtered_df = drop_low_quality(
        corpus_df, fit_quality_model(corpus_df, corpus_df.where("doc_id < 30"))
    )
    assert values(filtered_df, "doc_id") == list(range(60))
    assert filtered_df.columns == corpus_df.columns


def test_drops_keyword_spam_and_gibberish_but_keeps_clean_and_duplicated_texts(spark):
    # Synthetic keyword spam and gibberish.
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(15_000)
    ]
    keywords = rng.sample(sorted(set(generate_text(1, 5000).split())), 300)
    low_quality_texts = [
        " ".join(rng.choices(vocab, k=100))
        for vocab in (keywords, noise[:300])
        for _ in range(150)
    ]
    low_quality_texts += [
        " ".join(noise[i : i + 100]) for i in range(300, len(noise), 100)
    ]
    clean_texts = [generate_text(min(n, 2000), 100) for n in range(3000)]
    corpus_df = documents(spark, list(enumerate(clean_texts + low_quality_texts)))
    filtered_df = drop_low_quality(
        corpus_df, fit_quality_model(corpus_df, corpus_df.where("doc_id < 1000"))
    )
    assert values(filtered_df, "doc_id") == list(range(3000))


def test_keeps_clean_text_when_untrusted_duplicates_are_a_third_of_corpus(spark):
    corpus_df = documents(
        spark, [(n, generate_text(min(n, 60), 80)) for n in range(90)]
    )
    model = fit_quality_model(corpus_df, corpus_df.where("doc_id < 30"))
    assert drop_low_quality(corpus_df, model).count() == 90


def test_keeps_clean_text_when_untrusted_near_duplicates_are_a_third_of_corpus(spark):
    words = generate_text(5000, 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    corpus_df = documents(
        spark,
        list(enumerate([generate_text(n, 200) for n in range(3000)] + near_duplicates)),
    )
    model = fit_quality_model(
        corpus_df, corpus_df.where("doc_id < 1500"), bucket_bits=12
    )
    assert drop_low_quality(corpus_df, model).count() == 4500


def test_keeps_clean_texts_when_trusted_set_contains_duplicates(spark):
    corpus_df = documents(spark, [(n, generate_text(n, 80)) for n in range(60)])
    trusted_df = documents(
        spark, [(n, generate_text(min(n, 30), 80)) for n in range(400)]
    )
    assert (
        drop_low_quality(corpus_df, fit_quality_model(corpus_df, trusted_df)).count()
        == 60
    )


@pytest.mark.parametrize("others", [10, 4000])
def test_duplicate_weights_sum_to_one_for_any_corpus_size(spark, others, either_plan):
    texts = [generate_text(n, 30) for n in [0, 0, 0, 1, 1, *range(2, 2 + others)]]
    weights_df = (
        quality._with_duplicate_weights(documents(spark, list(enumerate(texts))))
        .groupBy("text")
        .sum("weight")
    )
    assert [row[1] for row in weights_df.collect()] == pytest.approx([1] * (2 + others))


def test_score_threshold_is_inclusive(spark):
    corpus_df = documents(spark, [(1, generate_text(1, 16))])
    model = QualityModel((-0.25,) * 4)
    results = [
        assess_quality(corpus_df, model, QualityRules(min_log_ratio=threshold))
        for threshold in (-0.25, -0.24)
    ]
    assert [values(df, "kept") for df in results] == [[True], [False]]


def test_only_base_rules_apply_without_trusted_text(spark):
    empty_df = documents(spark, [])
    assert set(
        fit_quality_model(documents(spark, edge_case_rows()), empty_df).log_ratios
    ) == {0}
    assert assess_quality(empty_df, fit_quality_model(empty_df, empty_df)).isEmpty()


def test_filter_runs_in_one_pass_without_shuffles_or_python_udfs(spark, shop):
    plan = physical_plan(
        drop_low_quality(spark.read.parquet(f"{shop}/documents.parquet"), NEUTRAL_MODEL)
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count("[!-@]") == 1


def test_plan_string_does_not_list_log_ratios(spark):
    model = QualityModel(tuple(n / 7 for n in range(2**16)))
    assert (
        len(
            physical_plan(
                assess_quality(documents(spark, edge_case_rows()).repartition(2), model)
            )
        )
        < 50_000
    )


def test_minhash_sketch_contains_smallest_hashes_of_full_shingles(spark):
    corpus_df = documents(spark, [(1, generate_text(1, 40)), (2, "two words"), (3, "")])
    shingle_hashes_sql = "transform(slice(w, 1, greatest(size(w) - 4, 1)), (word, i) -> xxhash64(slice(w, i + 1, 5)))"
    words_df = corpus_df.withColumn("w", array_remove(split("text", r"\s+"), ""))
    expected = F.slice(sort_array(array_distinct(expr(shingle_hashes_sql))), 1, 9)
    assert (
        values(words_df.select(quality._minhash_sketch(col("text")) == expected))
        == [(True,)] * 3
    )


def test_minhash_sketch_treats_short_text_as_one_shingle(spark):
    corpus_df = documents(
        spark, [(n, " ".join("abcdefg"[:n])) for n in range(8)] + [(8, None)]
    )
    sizes = collect_by_key(
        corpus_df.withColumn("size", array_size(quality._minhash_sketch(col("text")))),
        "doc_id",
        "size",
    )
    assert [sizes[n] for n in range(9)] == [0, 1, 1, 1, 1, 1, 2, 3, None]


def test_scoring_does_not_copy_token_arrays(spark):
    plan = physical_plan(
        NEUTRAL_MODEL.scored(documents(spark, edge_case_rows()).repartition(2))
    )
    assert "[!-@]" in plan and not re.search(r"array_insert|slice\(", plan)


def test_trusted_predicate_fits_same_model_with_fewer_shuffled_rows(spark):
    corpus_df = documents(
        spark,
        [(n, generate_text(n % 50, 80)) for n in range(100, 160)] + edge_case_rows(),
    )
    is_trusted = col("doc_id") % 3 != 0
    with work_done(spark) as dataframe_metrics:
        expected = fit_quality_model(
            corpus_df, corpus_df.where(is_trusted), bucket_bits=10
        )
    with work_done(spark) as predicate_metrics:
        actual = fit_quality_model(corpus_df, is_trusted, bucket_bits=10)
    assert actual == expected
    assert predicate_metrics.rows_shuffled < 0.75 * dataframe_metrics.rows_shuffled


def test_base_metrics_match_reference_sql(spark, shop):
    actual_df = queries.quality_verdicts(spark, shop).drop("kept", "log_ratio")
    assert_same_table(actual_df.toArrow(), run_sql(queries.BASE_QUALITY_SQL, shop))


def test_predictions_match_held_out_labels(spark, shop, large_data_plans):
    corpus_df, labels_df = (
        spark.read.parquet(f"{shop}/{name}.parquet") for name in ("documents", "labels")
    )
    predictions_df = assess_quality(
        corpus_df,
        recipe.train_quality_model(corpus_df, labels_df.where("doc_id % 2 = 0")),
    )
    held_out_df = predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    matches = [
        predicted == label
        for predicted, label in values(
            held_out_df.where("NOT base_failed"), "kept", "quality"
        )
    ]
    assert len(matches) > 100 and sum(matches) >= 0.97 * len(matches)
