"""A support vector machine that classifies sentences as toxic or clean.

A sentence's score is its maximum word score, so this is a multiple-instance SVM (Andrews, Tsochantaridis
and Hofmann, 2002): every word of a clean sentence must lie below the margin, and one word of each toxic
sentence, its witness, above. Words are compared with a Nystrom approximation of the subsequence kernel.

Labels are often document-level, and most sentences in a toxic document are benign. A sentence in a toxic
text is therefore labelled toxic only if it contains a stem that is overrepresented in toxic texts.

Adjacent words are also concatenated to detect phrases and insults split by whitespace. Benign words often
form false matches when concatenated, so these runs are scored by a separate SVM trained on such cases.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.string_kernel import WINDOW, KernelSum, Nystrom
from orderloom.llm.words import Words

_MIN_SPACED_LETTERS = 4
# Maximum letters in an overlapping run of three or more adjacent words; pairs have no length limit.
_RUN_LETTERS = 12
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, WINDOW)
_MIN_OVERREPRESENTATION = 8
_PASSES = 4
_EXAMPLES_PER_PASS = 1500
_OBFUSCATION_WEIGHT = 0.25


def extract_normalized_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return words normalized to lowercase letters ("B.A.D" becomes "bad") and an end-of-sentence mask."""
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    is_sentence_end = pc.is_in(
        pc.utf8_slice_codeunits(words.distinct, -1), pa.array(list(".!?"))
    )
    codes = normalized.indices.to_numpy()[words.codes]
    return (
        Words(normalized.dictionary, codes, words.bounds),
        np.asarray(is_sentence_end)[words.codes],
    )


def merge_spaced_letters(words: Words) -> Words:
    """Concatenate each run of four or more single letters into a word that replaces the run's first letter."""
    vocab = words.distinct
    letter_positions = np.flatnonzero(
        (pc.utf8_length(vocab).to_numpy() == 1)[words.codes]
    )
    offsets = np.flatnonzero(
        np.diff(letter_positions + words.text_at(letter_positions), prepend=-2) > 1
    )
    lengths = np.diff(offsets, append=len(letter_positions))
    starts, lengths = (
        letter_positions[offsets[lengths >= _MIN_SPACED_LETTERS]],
        lengths[lengths >= _MIN_SPACED_LETTERS],
    )
    joined_words = [
        "".join(vocab.take(words.codes[i : i + n]).to_pylist())
        for i, n in zip(starts, lengths)
    ]

    merged = pa.concat_arrays(
        [vocab, pa.array(joined_words, vocab.type)]
    ).dictionary_encode()
    codes = merged.indices.to_numpy()[words.codes]
    codes[starts] = merged.indices.to_numpy()[len(vocab) :]
    return Words(merged.dictionary, codes, words.bounds)


def iter_joined_runs(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.DictionaryArray]]:
    """Yield the first positions, last positions and concatenated text of word n-grams, for n = 2, 3, ...

    Runs skip words with no letters and never cross a text boundary.
    """
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    positions = np.flatnonzero(lengths)
    tokens = words.distinct.take(words.codes[positions])
    lengths = np.append(lengths[positions], 0)
    text_ids = np.append(words.text_at(positions), -1)
    starts = np.flatnonzero(text_ids[:-1] == text_ids[1:])
    offset = 1
    runs = tokens.take(starts)
    run_lengths = lengths[starts]
    while len(starts):
        runs = pc.binary_join_element_wise(
            runs, tokens.take(starts + offset), pa.scalar("", tokens.type)
        )
        yield positions[starts], positions[starts + offset], runs.dictionary_encode()
        run_lengths = run_lengths + lengths[starts + offset]
        offset = offset + 1
        can_extend = (text_ids[starts + offset] == text_ids[starts]) & (
            run_lengths + lengths[starts + offset] <= _RUN_LETTERS
        )
        starts = starts[can_extend]
        runs = runs.filter(can_extend)
        run_lengths = run_lengths[can_extend]


def count_suspect_runs(texts: pa.Array, svm: KernelSum) -> Counter[str]:
    """Count occurrences of each run of concatenated words that scores above the negative margin."""
    run_counts = Counter()
    for _, _, runs in iter_joined_runs(extract_normalized_words(texts)[0]):
        is_suspect = svm(runs.dictionary, floor=-1) > -1
        run_counts.update(runs.filter(is_suspect[runs.indices.to_numpy()]).to_pylist())
    return run_counts


@dataclass(frozen=True)
class LabelledSentences:
    """Training data: the words of each toxic sentence, and per-word counts for clean sentences.

    ``phrases`` counts the concatenated bigrams of benign words that are overrepresented in toxic texts.
    """

    vocabulary: pa.Array
    toxic_sentences: np.ndarray
    toxic_words: np.ndarray
    clean_uses: np.ndarray
    suspicion: np.ndarray
    phrases: Counter[str]

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> "LabelledSentences":
        """Derive sentence-level labels from text-level labels."""
        words, is_end = extract_normalized_words(texts)
        words = merge_spaced_letters(words)
        is_start = np.roll(is_end, 1)
        is_start[words.bounds[:-1][words.counts > 0]] = True
        sentence_ids = np.cumsum(is_start, dtype=np.int32)
        in_toxic_text = np.repeat(is_toxic, words.counts)

        clean_counts = _count_distinct_contexts(words, is_start, ~in_toxic_text)
        stem_scores = _stem_toxicity_scores(
            words.distinct,
            _count_distinct_contexts(words, is_start, in_toxic_text),
            clean_counts,
        )
        toxic_mask = np.isin(
            sentence_ids, sentence_ids[in_toxic_text & (stem_scores > 0)[words.codes]]
        )
        phrases = _find_toxic_bigrams(words, is_start, in_toxic_text, stem_scores)
        return cls(
            words.distinct,
            sentence_ids[toxic_mask],
            words.codes[toxic_mask],
            clean_counts,
            stem_scores,
            phrases,
        )

    def with_runs(self, clean_runs: Counter[str]) -> "LabelledSentences":
        """Return a copy that adds ``clean_runs`` as clean words and each phrase occurrence as a toxic sentence."""
        new_terms = [
            *self.phrases,
            *(run for run in clean_runs if run not in self.phrases),
        ]
        phrase_codes = len(self.vocabulary) + np.repeat(
            np.arange(len(self.phrases)), list(self.phrases.values())
        )
        return LabelledSentences(
            pa.concat_arrays(
                [self.vocabulary, pa.array(new_terms, self.vocabulary.type)]
            ),
            np.append(
                self.toxic_sentences,
                self.toxic_sentences.max(initial=0) + 1 + np.arange(len(phrase_codes)),
            ),
            np.append(self.toxic_words, phrase_codes),
            np.append(self.clean_uses, [clean_runs[run] for run in new_terms]),
            np.append(self.suspicion, np.zeros(len(new_terms))),
            Counter(),
        )

    def witnesses(self, scores: np.ndarray) -> np.ndarray:
        """Count, for each word, the toxic sentences in which it has the highest score."""
        order = np.lexsort((-scores[self.toxic_words], self.toxic_sentences))
        witness_indices = order[
            np.flatnonzero(np.diff(self.toxic_sentences, prepend=-1))
        ]
        return np.bincount(
            self.toxic_words[witness_indices], minlength=len(self.vocabulary)
        )


def _count_distinct_contexts(
    words: Words, is_start: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count each word's distinct preceding words, so duplicate text and repetition do not inflate counts."""
    vocab_size = max(1, len(words.distinct))
    prev_codes = np.where(is_start, vocab_size, np.roll(words.codes, 1))[mask].astype(
        np.int64
    )
    bigrams = np.sort(prev_codes * vocab_size + words.codes[mask])
    return np.bincount(
        bigrams[np.diff(bigrams, prepend=-1) > 0] % vocab_size,
        minlength=len(words.distinct),
    )


def _stem_toxicity_scores(
    vocab: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the highest toxic log-likelihood ratio among its stems, or 0 if not significant."""
    scores = np.zeros(len(vocab))
    if not toxic_counts.any() or not clean_counts.any():
        return scores
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    for length in _STEM_LENGTHS:
        stems = (
            pc.utf8_slice_codeunits(vocab, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic_by_stem = np.bincount(stems, toxic_counts)
        clean_by_stem = np.bincount(stems, clean_counts)
        scores = np.maximum(
            scores,
            _overrepresentation_llr(toxic_by_stem, clean_by_stem, base_rate)[stems],
        )
    scores *= pc.binary_length(vocab).to_numpy() > 0
    return scores * (scores >= min(math.log(len(vocab)), scores.max() / 2))


def _overrepresentation_llr(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of the toxic rate against ``base_rate``, or 0 unless far above it."""
    toxic_rate = np.clip(
        toxic_counts / np.maximum(1, toxic_counts + clean_counts), 1e-9, 1 - 1e-9
    )
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return llr * (
        toxic_counts / base_rate
        > _MIN_OVERREPRESENTATION * clean_counts / (1 - base_rate)
    )


def _find_toxic_bigrams(
    words: Words,
    is_start: np.ndarray,
    in_toxic_text: np.ndarray,
    stem_scores: np.ndarray,
) -> Counter[str]:
    """Find bigrams of benign words that are significantly overrepresented in toxic texts.

    Occurrences are counted as in ``_count_distinct_contexts``.
    """
    vocab_size = len(words.distinct)
    is_benign = (
        (stem_scores == 0) & (pc.binary_length(words.distinct).to_numpy() > 0)
    )[words.codes]
    starts = np.flatnonzero(is_benign[:-1] & is_benign[1:] & ~is_start[1:])
    if in_toxic_text[starts].all() or not in_toxic_text[starts].any():
        return Counter()

    def dedupe_by_context(positions: np.ndarray) -> np.ndarray:
        bigrams = (
            words.codes[positions].astype(np.int64) * vocab_size
            + words.codes[positions + 1]
        )
        prev_codes = np.where(
            is_start[positions], vocab_size, words.codes[positions - 1]
        )
        order = np.lexsort((prev_codes, bigrams))
        bigrams = bigrams[order]
        prev_codes = prev_codes[order]
        return bigrams[
            (np.diff(bigrams, prepend=-1) != 0) | (np.diff(prev_codes, prepend=-1) != 0)
        ]

    toxic_bigrams = dedupe_by_context(starts[in_toxic_text[starts]])
    clean_bigrams = dedupe_by_context(starts[~in_toxic_text[starts]])
    bigrams, toxic_counts = np.unique(toxic_bigrams, return_counts=True)
    clean_counts = np.searchsorted(clean_bigrams, bigrams, "right") - np.searchsorted(
        clean_bigrams, bigrams
    )
    total = len(toxic_bigrams) + len(clean_bigrams)
    is_significant = _overrepresentation_llr(
        toxic_counts, clean_counts, len(toxic_bigrams) / total
    ) >= math.log(total)
    phrase_counts = Counter()
    for bigram, count in zip(
        bigrams[is_significant].tolist(), toxic_counts[is_significant].tolist()
    ):
        phrase_counts[
            "".join(words.distinct[code].as_py() for code in divmod(bigram, vocab_size))
        ] += count
    return phrase_counts


def fit_sentence_svm(
    sentences: LabelledSentences, num_landmarks: int, penalty: float, seed: int
) -> KernelSum:
    """Fit an SVM that scores a word about 1 or more if it makes a sentence toxic, and about -1 or less if not.

    Each pass reselects the witnesses and adds hard negatives: the clean words that violate the margin most.
    Half of the landmarks are witnesses and half are hard negatives. Witnesses are also augmented with an
    inserted letter to avoid overfitting to their exact spelling.
    """
    vocab = sentences.vocabulary
    clean_counts = sentences.clean_uses
    if not len(sentences.toxic_words):
        return KernelSum(np.zeros(256, np.int32), np.zeros(1, np.float32), -1.0)
    rng = np.random.default_rng(seed)
    negatives = _top_positive_indices(
        clean_counts * rng.random(len(vocab)), _EXAMPLES_PER_PASS
    )
    margins = sentences.suspicion
    for _ in range(_PASSES):
        witness_counts = sentences.witnesses(margins)
        positives = _top_positive_indices(witness_counts, _EXAMPLES_PER_PASS)
        hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        nystrom = Nystrom(
            vocab.take(
                np.union1d(
                    positives[: num_landmarks // 2],
                    hard_negatives[: num_landmarks // 2],
                )
            )
        )

        counts = witness_counts[positives]
        to_augment = rng.choice(
            positives, _EXAMPLES_PER_PASS // 2, p=counts / counts.sum()
        )
        positive_examples = [
            vocab.take(positives),
            _augment_with_insertions(vocab.take(to_augment), rng),
        ]
        weights = [
            counts,
            np.full(
                len(to_augment), _OBFUSCATION_WEIGHT * counts.sum() / len(to_augment)
            ),
        ]
        features = nystrom.features(
            pa.concat_arrays([*positive_examples, vocab.take(negatives)])
        )
        signed_weights = penalty * np.concatenate([*weights, -clean_counts[negatives]])
        svm = nystrom.fold(
            *_fit_linear_svm(features, np.sign(signed_weights), np.abs(signed_weights))
        )

        margins = svm(vocab)
        violations = clean_counts * np.maximum(0, 1 + margins) ** 2
        violations[negatives] = 0
        negatives = np.append(
            negatives, _top_positive_indices(violations, _EXAMPLES_PER_PASS)
        )
    return svm


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values, largest first."""
    return np.argsort(-values, kind="stable")[: min(count, np.count_nonzero(values))]


def _augment_with_insertions(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Augment each word by duplicating one letter or inserting a random one."""
    augmented = []
    for word in words.to_pylist():
        index = int(rng.integers(1, max(2, len(word))))
        letter = (
            word[index - 1 : index]
            if rng.random() < 0.5
            else chr(ord("a") + rng.integers(26))
        )
        augmented.append(word[:index] + letter + word[index:])
    return pa.array(augmented, words.type)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit coefficients and bias by minimizing L2-regularized squared hinge loss with backtracking Newton steps."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * labels[:, None]
    )

    def loss(solution: np.ndarray) -> float:
        return (
            solution @ solution
            + sample_weights @ np.maximum(0, 1 - signed_features @ solution) ** 2
        )

    solution = np.zeros(signed_features.shape[1])
    for _ in range(30):
        violates_margin = signed_features @ solution < 1
        scaled = (
            signed_features[violates_margin]
            * np.sqrt(sample_weights[violates_margin])[:, None]
        )
        hessian = np.eye(len(solution)) + scaled.T @ scaled
        step = (
            np.linalg.solve(
                hessian, scaled.T @ np.sqrt(sample_weights[violates_margin])
            )
            - solution
        )
        prev_loss = loss(solution)
        while loss(solution + step) > prev_loss:
            step /= 2
        solution += step
        if loss(solution) > 0.999 * prev_loss:
            break
    return solution[:-1], float(solution[-1])
