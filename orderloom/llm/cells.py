"""Spherical k-means clustering, which partitions vectors by direction into cells for similarity search."""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10
_MAX_DOT_PRODUCTS_PER_BATCH = 2**22


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    scaled = np.ldexp(vectors.astype(np.float64), -np.frexp(max_abs)[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class Cells:
    """Spherical k-means model with one unit-norm centroid per cell."""

    centroids: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_cells: int, max_cosine: float, seed: int
    ) -> "Cells":
        """Fit at most ``n_cells`` centroids to a sample of unit vectors using Lloyd's algorithm.

        A centroid is dropped if its cosine similarity to an earlier one exceeds ``max_cosine``. Keeping
        both would split a dense cluster of near duplicates and miss many links.
        """
        sample = sample.astype(np.float32)
        centroids = np.random.default_rng(seed).permutation(sample)[:n_cells]
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, cls(centroids).nearest(sample, 1)[:, 0], sample)
            has_update = sums.any(axis=1, keepdims=True)
            centroids = np.where(has_update, normalize_rows(sums), centroids).astype(
                np.float32
            )
        is_redundant = [
            (centroids[:i] @ centroid > max_cosine).any()
            for i, centroid in enumerate(centroids)
        ]
        return cls(centroids[~np.array(is_redundant, bool)])

    def nearest(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return each vector's ``probes`` nearest cells by cosine similarity, sorted by cell id."""
        probes = min(probes, len(self.centroids))
        batch_size = max(1, _MAX_DOT_PRODUCTS_PER_BATCH // len(self.centroids))
        cell_ids = np.empty((len(vectors), probes), np.int32)
        for start in range(0, len(vectors), batch_size):
            similarities = vectors[start : start + batch_size] @ self.centroids.T
            for probe in range(probes):
                cell_ids[start : start + batch_size, probe] = best = (
                    similarities.argmax(axis=1)
                )
                similarities[np.arange(len(best)), best] = -np.inf
        return np.sort(cell_ids, axis=1)
