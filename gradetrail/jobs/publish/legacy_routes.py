"""Compute the count and order of an inherited inspection's copies in the legacy history file.

The file has one copy per route at the lowest level that spans the distance. A level 1 route is a
single link. A higher-level route is a prefix from the level below followed by a suffix from any
lower level. Routes are ordered by prefix, then suffix level, then suffix.

Routes are never enumerated. They are counted, and the counts identify the route at any position in
that order (unranking). Both steps are indexed by a route's shortfall: the maximum length for its
level, 2 ** (level - 1) links, minus its actual length.
"""

from collections.abc import Iterator

import numpy as np

# The route count overflows a bigint at level 9 with shortfall 127, and for every larger shortfall.
NUM_SHORTFALLS = 128
SATURATED_COUNT = 2**63 - 1

_NUM_LEVELS = 32


def _shift(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift `values` left by `offset` (right if negative), padding with zeros."""
    return np.pad(values, (max(-offset, 0), max(offset, 0)))[max(offset, 0) :][
        :NUM_SHORTFALLS
    ]


def _iter_suffix_levels(level: int) -> Iterator[tuple[int, int]]:
    """Yield each possible suffix level in order, with the shortfall it adds."""
    gaps = (
        (suffix_level, 2 ** (level - 2) - 2 ** (suffix_level - 1))
        for suffix_level in range(1, level)
    )
    return ((suffix_level, gap) for suffix_level, gap in gaps if gap < NUM_SHORTFALLS)


class RouteCounts:
    """Route counts, indexed as `counts[level, shortfall]` and capped at SATURATED_COUNT."""

    def __init__(self):
        self.counts = np.zeros((_NUM_LEVELS + 1, NUM_SHORTFALLS), np.int64)
        self._rest_counts = np.zeros_like(self.counts)
        self.counts[1, 0] = 1
        for level in range(2, _NUM_LEVELS + 1):
            shifted = (
                _shift(self.counts[suffix_level], -gap)
                for suffix_level, gap in _iter_suffix_levels(level)
            )
            suffix_counts = sum(counts.astype(object) for counts in shifted)
            route_counts = np.convolve(
                self.counts[level - 1].astype(object), suffix_counts
            )[:NUM_SHORTFALLS]
            self._rest_counts[level], self.counts[level] = np.minimum(
                [suffix_counts, route_counts], SATURATED_COUNT
            )

    def copies(self) -> dict[int, int]:
        """Map each hop count to its number of copies, omitting those that overflow a bigint."""
        unsaturated = np.argwhere(
            (self.counts > 0) & (self.counts < SATURATED_COUNT)
        ).tolist()
        return {0: 1} | {
            2 ** (level - 1) - shortfall: int(self.counts[level, shortfall])
            for level, shortfall in unsaturated
            if shortfall < 2 ** (level - 2)
        }

    def unrank(
        self, level: int, weights: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortfall of the route at each position and the offset within its block.

        The level's routes are laid out in order, each in a block of `weights[shortfall]` positions.
        """
        (active_shortfalls,) = np.nonzero((weights != 0) & (self.counts[level] != 0))
        if len(active_shortfalls) == 1:
            return (
                np.full(len(positions), active_shortfalls[0]),
                positions % weights[active_shortfalls[0]],
            )

        # A prefix's weight is the total weight of all routes that start with it.
        suffix_counts = self._rest_counts[level]
        prefix_weights = np.correlate(
            np.pad(weights, (0, NUM_SHORTFALLS - 1)), suffix_counts
        )
        prefix_shortfalls, prefix_offsets = self.unrank(
            level - 1, prefix_weights, positions
        )
        shortfalls = prefix_shortfalls.copy()
        offsets = prefix_offsets.copy()
        for prefix_shortfall in np.unique(prefix_shortfalls).tolist():
            (indexes,), start = np.nonzero(prefix_shortfalls == prefix_shortfall), 0
            for suffix_level, gap in _iter_suffix_levels(level):
                suffix_weights = _shift(weights, prefix_shortfall + gap)
                stop = start + suffix_weights @ self.counts[suffix_level]
                in_range = indexes[
                    (prefix_offsets[indexes] >= start)
                    & (prefix_offsets[indexes] < stop)
                ]
                if len(in_range):
                    suffix_shortfalls, offsets[in_range] = self.unrank(
                        suffix_level, suffix_weights, prefix_offsets[in_range] - start
                    )
                    shortfalls[in_range] += gap + suffix_shortfalls
                start = stop
        return shortfalls, offsets

    def owners(self, hops: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the index into `hops` of the inspection whose copy is at each position.

        `hops` must be sorted in ascending order, and all its values must belong to the same level.
        """
        level = int(2 * hops[0] - 1).bit_length()
        max_hops = 2 ** (level - 1)
        weights = np.bincount(
            max_hops - hops.astype(np.int64), minlength=NUM_SHORTFALLS
        )
        shortfalls, offsets = self.unrank(level, weights, positions)
        return np.searchsorted(hops, max_hops - shortfalls) + offsets
