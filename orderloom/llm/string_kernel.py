"""The gap-weighted subsequence kernel between words, and its Nystrom approximation.

Based on Lodhi et al., "Text Classification using String Kernels" (2002). Word similarity is measured by
shared three-byte subsequences, and each byte that a subsequence skips multiplies its weight by
``DECAY``. An inserted character therefore weakens a match instead of breaking it. Words are padded with
start and end markers, and the kernel is normalized so that a word has similarity 1 with itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from orderloom.llm.words import get_string_buffers

DECAY = 0.5
# Window size in bytes. Longer words are split into sliding windows with 50% overlap.
WINDOW = 24

# Sentinel bytes that never occur in valid UTF-8.
_START_MARK, _END_MARK = 0xFE, 0xFF
_MAX_VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class KernelSum:
    """A weighted sum of kernel similarities to landmarks, plus a bias.

    The kernel is an inner product over subsequences, so the landmarks reduce to one precomputed weight
    per subsequence. The cost of scoring a word is therefore independent of the number of landmarks.
    """

    alphabet: np.ndarray
    weights: np.ndarray
    bias: float

    def __call__(self, words: pa.Array, floor: float = -np.inf) -> np.ndarray:
        """Score each word, taking the maximum over the windows of a long word.

        Scores that cannot reach ``floor`` even with the smallest possible norm are returned as ``-inf``.
        """
        scores = np.full(len(words), -np.inf)
        for word_ids, windows in _windows(words):
            subsequences, decays = _subsequences(windows, self.alphabet)
            sums = decays @ self.weights.take(subsequences)
            is_candidate = (
                np.maximum(sums, 0) / np.sqrt(max(1, decays @ decays)) + self.bias
                >= floor
            )
            np.maximum.at(
                scores,
                word_ids[is_candidate],
                sums[is_candidate] / _kernel_norms(windows[is_candidate]),
            )
        return scores + self.bias


class Nystrom:
    """A feature map whose inner products approximate the kernel and are exact between landmarks."""

    def __init__(self, landmarks: pa.Array):
        used_bytes = np.union1d(
            get_string_buffers(landmarks)[0], [_START_MARK, _END_MARK]
        )
        self._alphabet = np.zeros(256, np.int32)
        self._alphabet[used_bytes] = 1 + np.arange(len(used_bytes))

        entries = []
        for word_ids, subsequences, weights in self._feature_maps(landmarks):
            entries.append(
                [
                    array.ravel()
                    for array in np.broadcast_arrays(word_ids, subsequences, weights)
                ]
            )
        word_ids, subsequences, weights = map(np.concatenate, zip(*entries))
        self._subsequences, rows = np.unique(subsequences, return_inverse=True)
        # The extra all-zero last row is used for subsequences that appear in no landmark.
        self._maps = np.zeros((len(self._subsequences) + 1, len(landmarks)), np.float32)
        np.add.at(self._maps, (rows, word_ids), weights)

        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(landmarks).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        self._whitening = (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between words and landmarks, summing over the windows of a long word."""
        row_lookup = np.full(self._size, -1, np.int32)
        row_lookup[self._subsequences] = np.arange(len(self._subsequences))
        kernel_matrix = np.zeros((len(words), self._maps.shape[1]), np.float32)
        for word_ids, subsequences, weights in self._feature_maps(words):
            for word_id, rows, window_weights in zip(
                word_ids, row_lookup[subsequences].T, weights.T
            ):
                kernel_matrix[word_id] += window_weights @ self._maps[rows]
        return kernel_matrix

    def features(self, words: pa.Array) -> np.ndarray:
        """Return the feature vector of each word."""
        return self.similarities(words) @ self._whitening

    def fold(self, coefficients: np.ndarray, bias: float) -> KernelSum:
        """Precompute the function ``features(words) @ coefficients + bias`` as a lookup table of at most 64 MB."""
        weights = np.zeros(self._size, np.float32)
        weights[self._subsequences] = self._maps[:-1] @ (
            self._whitening @ coefficients.astype(np.float32)
        )
        return KernelSum(self._alphabet, weights, bias)

    @property
    def _size(self) -> int:
        return int(self._alphabet.max() + 1) ** 3

    def _feature_maps(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for word_ids, windows in _windows(words):
            subsequences, decays = _subsequences(windows, self._alphabet)
            yield word_ids, subsequences, decays[:, None] / _kernel_norms(windows)


def _windows(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length windows as word indices and byte rows padded with start and end markers."""
    data, offsets = get_string_buffers(words)
    stride = WINDOW // 2
    counts = 1 + np.maximum(0, -((WINDOW - np.diff(offsets)) // stride))
    word_ids = np.repeat(np.arange(len(words)), counts)
    starts = offsets[word_ids] + stride * (
        np.arange(len(word_ids)) - (np.cumsum(counts) - counts)[word_ids]
    )
    lengths = np.minimum(WINDOW, offsets[word_ids + 1] - starts)
    for length in np.unique(lengths).tolist():
        window_indices = np.flatnonzero(lengths == length)
        batch_size = _MAX_VALUES_PER_BATCH // (length + 2) ** 2
        for batch in np.split(
            window_indices, range(batch_size, len(window_indices), batch_size)
        ):
            windows = np.empty((len(batch), length + 2), np.uint8)
            windows[:, 0], windows[:, -1] = _START_MARK, _END_MARK
            windows[:, 1:-1] = data[starts[batch, None] + np.arange(length)]
            yield word_ids[batch], windows


@cache
def _index_triples(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), 3)), np.intp).reshape(-1, 3).T


def _subsequences(
    windows: np.ndarray, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and decay weight of every three-byte subsequence in each window."""
    first, second, third = _index_triples(windows.shape[1])
    symbols = alphabet.take(windows.T)
    base = alphabet.max() + 1
    subsequence_ids = (
        (symbols * base**2)[first] + (symbols * base)[second] + symbols[third]
    )
    return subsequence_ids, (DECAY ** (third - first - 2)).astype(np.float32)


def _kernel_norms(windows: np.ndarray) -> np.ndarray:
    """Return ``sqrt(K(w, w))`` for each window ``w``.

    The kernel sums over matching byte pairs, weighting each by the decayed matches before and after it.
    """
    length = windows.shape[1]
    distances = np.subtract.outer(np.arange(length), np.arange(length))
    decays = np.where(distances > 0, DECAY ** (distances - 1.0), 0).astype(np.float32)
    matches = (windows[:, :, None] == windows[:, None, :]).astype(np.float32)
    prefix_weights = decays @ matches @ decays.T
    suffix_weights = decays.T @ matches @ decays
    return np.sqrt(
        np.maximum(1, np.einsum("wij,wij->w", matches * prefix_weights, suffix_weights))
    )
