"""Encode texts as token ids that exactly match the output of the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.words import WordCache, Words, binary_array, get_string_buffers

TOKEN_ID_DTYPE = np.dtype("<u4")

# The pipeline of a lowercasing BPE tokenizer that drops whitespace, as serialized in its JSON file.
_WORD_BY_WORD_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# That pipeline splits Latin-1 letters followed by this punctuation into two pre-tokens: the lowercased
# letters and the punctuation.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = ".,;:!?"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole texts without special tokens, and appends ``end_id`` to each.

    The tokenizer file is read at construction, so executors do not need a copy. If its pipeline shows
    that no token depends on a neighbouring word, each distinct word is encoded once per worker, which
    gives the same ids in a fraction of the time.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = _encodes_word_by_word(json.loads(self._definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(ids, offsets)``, where text ``i`` has the token ids ``ids[offsets[i]:offsets[i + 1]]``."""
        if self._word_by_word:
            words = Words.of(texts)
            data, offsets = get_string_buffers(
                self._word_ids(words.distinct).take(words.codes)
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = get_string_buffers(
                _serialize_token_ids(self._by_library(texts.to_pylist()))
            )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._part_ids)

    @cached_property
    def _model_spelling(self) -> dict[int, str]:
        """A translation table from each letter to the byte-level representation the model expects."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}

    def _by_library(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return [encode([text], add_special_tokens=False)[0].ids for text in texts]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode trailing punctuation separately, so "Word", "word," and "word." share a cache entry."""
        is_simple = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        base_words = pc.if_else(
            is_simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_simple, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([base_words, punctuation]).dictionary_encode()
        ids = self._cache(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _part_ids(self, parts: pa.Array) -> pa.Array:
        """Encode word parts. Lowercased letters already form one pre-token, so they go straight to the model."""
        is_alpha = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        byte_level_table = self._model_spelling
        alpha_ids = [
            [
                token.id
                for token in tokenize(
                    part if part.isascii() else part.translate(byte_level_table)
                )
            ]
            for part in parts.filter(is_alpha).to_pylist()
        ]
        other_ids = self._by_library(parts.filter(~is_alpha).to_pylist())
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return _serialize_token_ids(alpha_ids + other_ids).take(indices)


def _encodes_word_by_word(definition: dict) -> bool:
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(
            definition[step] == expected
            for step, expected in _WORD_BY_WORD_STEPS.items()
        )
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _serialize_token_ids(id_lists: list[list[int]]) -> pa.Array:
    ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
    return binary_array(ids, np.cumsum([0, *map(len, id_lists)]))
