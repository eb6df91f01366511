"""Bin packing on a length histogram: exact fits first, then best-fit decreasing for the rest.

Runtime depends on the bin capacity rather than the item count, because each packing pattern is
applied as many times as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class PackingPattern(NamedTuple):
    """A combination of item ``lengths`` for one bin, repeated across ``times`` bins."""

    lengths: tuple[int, ...]
    times: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns covering all items in a histogram of lengths from 1 to ``capacity``."""
    remaining = _RemainingItems(histogram, capacity)
    exact_fits, residuals = [], {}
    while longest := remaining.longest():
        if lengths := remaining.fill_bin(longest):
            exact_fits.append(PackingPattern(lengths, remaining.take(lengths)))
        else:
            residuals[longest] = remaining.take((longest,))
    return exact_fits + _best_fit_decreasing(residuals, capacity)


class _RemainingItems:
    """Counts of unpacked items, with an index of the reachable sums of their lengths.

    ``sums[k][s]`` is the number of ways to write ``s`` as an ordered sum of ``k`` available lengths. It
    is indexed directly by sum, so one lookup shows whether one, two or three items may fill a gap.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.sums = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length, count in histogram.items():
            self.counts[length] = count
        for n_parts in range(1, _MAX_PARTS + 1):
            self.sums[n_parts] = np.convolve(self.sums[n_parts - 1], self.counts > 0)[
                : capacity + 1
            ]

    def longest(self) -> int:
        """Return the length of the longest remaining item, or 0 if none remain."""
        return int(np.flatnonzero(self.counts).max(initial=0))

    def fill_bin(self, first_length: int) -> tuple[int, ...] | None:
        """Find available lengths that fill a bin exactly, starting with ``first_length``, or return None.

        Greedily add the longest item that fits until at most three items can fill the remaining gap.
        """
        available = self.counts.copy()
        selected = []
        gap = self.capacity
        length = first_length
        while length:
            selected.append(length)
            available[length] -= 1
            gap -= length
            for n_parts in np.flatnonzero(self.sums[:, gap]).tolist():
                for complement in self._combinations(gap, n_parts, available):
                    return (*selected, *complement)
            length = int(np.flatnonzero(available[:gap]).max(initial=0))
        return None

    def _combinations(
        self, total: int, n_parts: int, available: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield combinations summing to ``total``, most balanced first to save short items for small gaps."""
        if n_parts == 0:
            yield ()
            return
        candidates = np.arange(total // n_parts, 0, -1)
        is_feasible = (available[candidates] > 0) & (
            self.sums[n_parts - 1, total - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            for rest in self._combinations(total - length, n_parts - 1, available):
                if rest.count(length) < available[length]:
                    yield (*rest, length)

    def take(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of the combination as are available and return the number removed."""
        required = Counter(lengths)
        n_bins = min(
            int(self.counts[length]) // per_bin for length, per_bin in required.items()
        )
        for length, per_bin in required.items():
            self.counts[length] -= per_bin * n_bins
            if not self.counts[length]:
                self._unindex(length)
        return n_bins

    def _unindex(self, length: int) -> None:
        """Remove combinations that use ``length`` one to three times from the sum index."""
        for n_parts in range(1, _MAX_PARTS + 1):
            for n_uses in range(1, min(n_parts, self.capacity // length) + 1):
                shift = n_uses * length
                self.sums[n_parts, shift:] -= (
                    comb(n_parts, n_uses) * self.sums[n_parts - n_uses, :-shift]
                )


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack items longest first, placing each in the fullest bin that has room for it."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            gap, best_fit = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, PackingPattern((), remaining))
            )
            per_bin = min(gap // length, remaining)
            n_bins = min(best_fit.times, remaining // per_bin)
            insort(
                bins,
                (
                    gap - per_bin * length,
                    PackingPattern(best_fit.lengths + (length,) * per_bin, n_bins),
                ),
            )
            if best_fit.lengths and best_fit.times > n_bins:
                insort(
                    bins,
                    (gap, PackingPattern(best_fit.lengths, best_fit.times - n_bins)),
                )
            remaining -= per_bin * n_bins
    return [pattern for _, pattern in bins]
