"""Token counts under a unigram model, using Viterbi decoding over a trie of shared prefixes.

A word's most likely segmentation follows from the forward scores of its prefixes, which depend only on
the prefix. The distinct pre-tokens of a batch are therefore inserted into a trie, each node's score is
computed once from its ancestors' scores, and a pre-token's terminal node holds its token count.

The trie is traversed breadth first with NumPy. Vectorization is slow on levels with very few nodes, so
the few deepest branches, such as a long text without whitespace, are traversed depth first instead.
"""

import math
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orderloom.llm.words import WordCache, Words
from orderloom.llm.workers import apply_text_udf

WORD_START = "▁"

_CODE_POINT_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)
_UNKNOWN_PENALTY = 10.0
# One vectorized level costs about as much as processing this many nodes individually.
_DEEP_BRANCHES = 64
_SHALLOW_LEVELS = 64


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth of a trie, and the strings that end there."""

    parents: np.ndarray
    characters: np.ndarray
    ending_strings: np.ndarray
    ending_nodes: np.ndarray


def trie_levels(strings: list[str]) -> Iterator[TrieLevel]:
    """Build a trie from non-empty strings and yield each level. Nodes are indexed within their level."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = np.cumsum(lengths) - lengths
    active = np.arange(len(strings))
    nodes = np.zeros(len(strings), np.int64)
    depth = 0
    while len(active):
        edges, nodes = np.unique(
            _edge_key(nodes, code_points[starts[active] + depth]), return_inverse=True
        )
        depth += 1
        is_terminal = lengths[active] == depth
        yield TrieLevel(
            *np.divmod(edges, 2**_CODE_POINT_BITS),
            active[is_terminal],
            nodes[is_terminal],
        )
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]


def _edge_key(nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return nodes << _CODE_POINT_BITS | characters


class UnigramModel:
    """A vocabulary of pieces and their log-probabilities. Word-initial pieces begin with ``WORD_START``.

    An out-of-vocabulary character scores far below any piece. It counts as one token per UTF-8 byte
    with ``byte_fallback``, and as one token otherwise.
    """

    def __init__(
        self, log_probabilities: Mapping[str, float], byte_fallback: bool = True
    ):
        self.log_probabilities = dict(log_probabilities)
        self.byte_fallback = byte_fallback
        self.unknown_score = (
            min(log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        BPE models store ranks instead of probabilities, so their probabilities are derived by Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        pieces = dict(zip(map(model.id_to_piece, ids), scores.tolist()))
        return cls(pieces, any(map(model.is_byte, range(len(model)))))

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, token count and log-probability of each text."""
        words = Words.of(texts)
        tokens, scores = (
            words.totals(field.to_numpy())
            for field in self._cache(words.distinct).flatten()
        )
        return pa.StructArray.from_arrays(
            [words.counts, tokens, scores], ["n_words", "n_tokens", "log_prob"]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._segment)

    @cached_property
    def _piece_trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary trie as sorted edges and per-state scores. Edge ``i`` leads to state ``i + 1``.

        State 0 is the root. The last state is the dead state, for strings that are not a prefix of any piece.
        """
        log_probs = np.array(list(self.log_probabilities.values()))
        edges = []
        scores = [np.array([-np.inf])]
        parent_offset = 0
        for level in trie_levels(list(self.log_probabilities)):
            edges.append(_edge_key(parent_offset + level.parents, level.characters))
            parent_offset += len(scores[-1])
            scores.append(np.full(len(level.parents), -np.inf))
            scores[-1][level.ending_nodes] = log_probs[level.ending_strings]
        return np.concatenate([*edges, [np.iinfo(np.int64).max]]), np.concatenate(
            [*scores, [-np.inf]]
        )

    @cached_property
    def _piece_endings(self) -> dict[str, float]:
        """Every piece suffix mapped to its score, or to ``-inf`` if the suffix is not itself a piece."""
        suffixes = (
            piece[start:]
            for piece in self.log_probabilities
            for start in range(1, len(piece))
        )
        return dict.fromkeys(suffixes, -math.inf) | self.log_probabilities

    def _segment(self, words: pa.Array) -> pa.StructArray:
        """Return the token count and score of each word's best segmentation. Both traversals agree."""
        pre_tokens = pc.binary_join_element_wise(WORD_START, words, "")
        depths = pc.utf8_length(pre_tokens).to_numpy()
        is_deep = depths > np.sort(depths)[:-_DEEP_BRANCHES].max(
            initial=_SHALLOW_LEVELS
        )
        tokens = np.zeros(len(words), np.int64)
        scores = np.zeros(len(words))
        for mask, traverse in (
            (~is_deep, self._walk_levels),
            (is_deep, self._walk_branches),
        ):
            if mask.any():
                tokens[mask], scores[mask] = traverse(
                    pre_tokens.filter(mask).to_pylist()
                )
        return pa.StructArray.from_arrays([tokens, scores], ["tokens", "score"])

    def _walk_branches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Compute token counts and scores depth first, sorting the words to reuse common prefixes."""
        suffixes = self._piece_endings
        pieces = self.log_probabilities
        word_tokens = np.zeros(len(words), np.int64)
        word_scores = np.zeros(len(words))
        tokens = array("q", [0])
        scores = array("d", [0.0])
        previous = ""
        for index, word in sorted(enumerate(words), key=lambda entry: entry[1]):
            prefix_len = len(commonprefix([previous, word]))
            del tokens[prefix_len + 1 :], scores[prefix_len + 1 :]
            for end, character in enumerate(word[prefix_len:], prefix_len + 1):
                as_bytes = self.byte_fallback and character not in pieces
                count = tokens[-1] + (len(character.encode()) if as_bytes else 1)
                best_score = scores[-1] + pieces.get(character, self.unknown_score)
                start = end - 2
                while (
                    start >= 0
                    and (piece_score := suffixes.get(word[start:end])) is not None
                ):
                    if scores[start] + piece_score >= best_score:
                        count = tokens[start] + 1
                        best_score = scores[start] + piece_score
                    start -= 1
                tokens.append(count)
                scores.append(best_score)
            word_tokens[index], word_scores[index], previous = (
                tokens[-1],
                scores[-1],
                word,
            )
        return word_tokens, word_scores

    def _walk_levels(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Compute token counts and scores breadth first.

        Each node of the current level has a row of partial matches, longest first. A match tracks its
        state in the vocabulary trie, and the score and token count of the ancestor where it started.
        """
        edges, piece_scores = self._piece_trie
        dead_state = len(edges)
        word_tokens = np.zeros(len(words), np.int64)
        word_scores = np.zeros(len(words))
        states = np.zeros((1, 1), np.int64)
        scores = np.zeros((1, 1))
        tokens = np.zeros((1, 1), np.int64)
        for level in trie_levels(words):
            states = states[level.parents]
            scores = scores[level.parents]
            tokens = tokens[level.parents]
            active = np.nonzero(states != dead_state)
            edge_keys = _edge_key(states[active], level.characters[active[0]])
            edge_indices = np.searchsorted(edges, edge_keys)
            states[active] = np.where(
                edges[edge_indices] == edge_keys, edge_indices + 1, dead_state
            )

            log_probs = piece_scores[states]
            is_unknown = np.isinf(log_probs[:, -1])
            log_probs[is_unknown, -1] = self.unknown_score
            nodes = np.arange(len(states))
            best = (scores + log_probs).argmax(axis=1)
            as_bytes = self.byte_fallback & is_unknown & (best == states.shape[1] - 1)
            n_added = 1 + as_bytes * np.searchsorted(
                _UTF8_STEPS, level.characters, side="right"
            )
            node_scores = scores[nodes, best] + log_probs[nodes, best]
            node_tokens = tokens[nodes, best] + n_added
            word_scores[level.ending_strings] = node_scores[level.ending_nodes]
            word_tokens[level.ending_strings] = node_tokens[level.ending_nodes]

            active_columns = (states != dead_state).any(axis=0)
            states = np.column_stack([states[:, active_columns], np.zeros_like(nodes)])
            scores = np.column_stack([scores[:, active_columns], node_scores])
            tokens = np.column_stack([tokens[:, active_columns], node_tokens])
        return word_tokens, word_scores


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id, n_words, n_tokens, log_prob`` for every row, without a shuffle.

    Each word is prefixed with ``WORD_START`` to form a pre-token, so whitespace adds no tokens of its own.
    Ties between segmentations go to the one with the longer last piece. A null or empty text gets 0 for
    all three metrics. Duplicate rows and null ids are counted like any others.
    """
    counts = apply_text_udf(
        documents.sparkSession,
        model.count,
        "n_words long, n_tokens long, log_prob double",
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
