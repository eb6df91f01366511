"""Split texts into words on ASCII whitespace, and cache per-word computations."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# For Spark regexes, where whitespace is the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Arrow emits an empty string for leading or trailing whitespace.
        empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty),
            offsets - np.searchsorted(empty, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given positions in ``codes``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        totals = np.zeros(len(self.counts), word_values.dtype)
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            word_values[self.codes], self.bounds[:-1][has_words]
        )
        return totals


class WordCache:
    """Memoizes a per-word function. The cache is cleared once its words and values exceed ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._values = self._compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value of each word, computing any cache misses. The words must be distinct."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        words = words.cast(pa.string())
        # Build the hash table from the requested words, which are far fewer than the cached ones.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(data, offsets)`` for non-null strings: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` is ``data[offsets[i]:offsets[i + 1]]`` as bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
