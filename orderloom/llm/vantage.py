"""Vantage-point trees for exact Hamming range search over 64-bit fingerprints.

Each node partitions its points into those within a radius of a vantage point and those outside it. By
the triangle inequality, a query at distance ``g`` from the other partition differs from every point in
that partition by at least ``g`` bits.

Measured over all 64 bits, that bound prunes almost nothing, because random fingerprints all lie about
32 bits from any vantage point. Each node on a path therefore uses a disjoint subset of the bits, which
makes the lower bounds additive. Every boundary a query crosses reduces its distance budget, so the
number of leaves it visits is polynomial in the depth rather than exponential.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = 2**64 - 1
LEAF_POINTS = 96

_INSPECTED_POINTS = 512
_COMPARISON_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class Leaf:
    """The indices of a leaf's points, and a mask of the bits that none of its ancestors use."""

    members: np.ndarray
    free_bits: int


@dataclass(frozen=True)
class _Split:
    """An internal node. Each child is either another split or a leaf index."""

    vantage: np.uint64
    bits: np.uint64
    radius: int
    inner: "_Split | int"
    outer: "_Split | int"


class VantageTree:
    """A vantage-point tree over distinct unsigned fingerprints.

    When built from a sample in which each point represents ``stands_for`` points, it forms the top of a
    larger tree: its leaves are shards, each with its own subtree over the leaf's ``free_bits``.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_points: float = LEAF_POINTS,
        free_bits: int = ALL_BITS,
        stands_for: float = 1,
    ):
        self.points = points
        self.leaves: list[Leaf] = []
        self._leaf_points = leaf_points
        self._stands_for = stands_for
        self._root = self._grow(np.arange(len(points)), free_bits)

    def _grow(self, members: np.ndarray, free_bits: int) -> _Split | int:
        points = self.points[members]
        bit_mask = (
            self._choose_bits(points, free_bits)
            if len(points) > self._leaf_points
            else 0
        )
        if not bit_mask:
            self.leaves.append(Leaf(members, free_bits))
            return len(self.leaves) - 1
        vantage = points[len(points) // 2]
        distances = np.bitwise_count((points ^ vantage) & np.uint64(bit_mask))
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        inner = self._grow(members[distances <= radius], free_bits & ~bit_mask)
        outer = self._grow(members[distances > radius], free_bits & ~bit_mask)
        return _Split(vantage, np.uint64(bit_mask), radius, inner, outer)

    def _choose_bits(self, points: np.ndarray, free_bits: int) -> int:
        """Select this level's share of the free bits, most balanced first. An odd count gives a clean median."""
        sample = points[:: math.ceil(len(points) / _INSPECTED_POINTS)]
        set_counts = bit_counts(sample & np.uint64(free_bits))
        balance = np.minimum(set_counts, len(sample) - set_counts)
        varying_bits = np.argsort(-balance, kind="stable")[: np.count_nonzero(balance)]
        levels = max(
            1, math.ceil(math.log2(len(points) * self._stands_for / LEAF_POINTS))
        )
        levels = max(levels, math.ceil(math.log2(len(points) / self._leaf_points)))
        n_bits = max(1, (len(varying_bits) // levels - 1) | 1)
        return sum(1 << bit for bit in varying_bits[:n_bits].tolist())

    def reach(
        self, queries: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find each leaf that may contain a point within some query's Hamming distance budget.

        Yields the leaf index, the indices of those queries, and their remaining budgets.
        A query keeps its full budget at exactly one leaf: the one it would be assigned to.
        """
        stack = [(self._root, np.arange(len(queries)), budgets)]
        while stack:
            node, query_indices, remaining = stack.pop()
            if not isinstance(node, _Split):
                yield node, query_indices, remaining
                continue
            distances = np.bitwise_count(
                (queries[query_indices] ^ node.vantage) & node.bits
            ).view(np.int8)
            excess = distances - node.radius
            for child, lower_bound in ((node.outer, 1 - excess), (node.inner, excess)):
                child_budgets = remaining - np.maximum(lower_bound, 0)
                if len(active := np.flatnonzero(child_budgets >= 0)):
                    stack.append((child, query_indices[active], child_budgets[active]))

    def neighbours(
        self, queries: np.ndarray, budgets: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and point indices for pairs that differ in at most ``max_distance`` bits."""
        for leaf_index, query_indices, _ in self.reach(queries, budgets):
            members = self.leaves[leaf_index].members
            points = self.points[members, None]
            batch_size = math.ceil(_COMPARISON_BATCH_SIZE / max(1, len(members)))
            for start in range(0, len(query_indices), batch_size):
                batch = query_indices[start : start + batch_size]
                matches = np.flatnonzero(
                    np.bitwise_count(points ^ queries[batch]) <= max_distance
                )
                if len(matches):
                    yield batch[matches % len(batch)], members[matches // len(batch)]


def bit_counts(values: np.ndarray) -> np.ndarray:
    """Count how many of the 64-bit values have each bit set, least significant bit first."""
    octets = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
