"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Within a band of set sizes, similar sets have a bounded Hamming distance. The element hash range
is partitioned into groups. The group count exceeds half that bound, so some group contains at
most one difference. Each group is split into three parts, and the set's elements in each pair of
parts are hashed into a signature. At least one pair excludes the difference.
"""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

from classbins.llm.batches import prefix_sums, mix64
from classbins.llm.linking import band_ratio

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1))).T
_EXTRA_GROUPS = 8


class SizeBand:
    """Hash range partitioning for pairs whose smaller set falls in size band ``number``.

    Extra groups ensure that similar sets share more than ``spare`` signatures. This lets a set
    drop its sparsest subsets, whose signatures would collide with those of many unrelated sets.
    """

    def __init__(self, number: int, threshold: Fraction) -> None:
        max_size = math.ceil(band_ratio(threshold) ** (number + 1))
        max_distance = math.floor(max_size * (1 - threshold) / threshold)
        num_groups = 5 * max_distance // 8 + _EXTRA_GROUPS
        num_parts = num_groups * _PARTS
        # One difference changes two of a group's three signatures; a second can change the third.
        max_mismatches = min(2 * max_distance, num_groups + max_distance)
        self.spare = max_distance // 4
        self._kept = max_mismatches + self.spare + 1
        self._side = np.uint64(number % 2)
        self._edges = np.arange(num_parts, dtype=np.uint64) * np.uint64(
            (1 << 64) // num_parts
        )
        self._salts = mix64(
            np.arange(num_parts, dtype=np.uint64) + np.uint64(number + 2 << 40)
        )

    def signatures(
        self, elements: np.ndarray, cumulative_sums: np.ndarray
    ) -> np.ndarray:
        """Return the signatures of a sorted set, given the prefix sums of its elements."""
        bounds = np.concatenate([elements.searchsorted(self._edges), [len(elements)]])
        largest_subsets = np.argsort(-_subset_totals(bounds), kind="stable")[
            : self._kept
        ]
        return (_subset_totals(cumulative_sums[bounds]) + self._salts)[
            largest_subsets
        ] << 1 | self._side


def _subset_totals(cumulative_sums: np.ndarray) -> np.ndarray:
    part_totals = (cumulative_sums[1:] - cumulative_sums[:-1]).reshape(_PARTS, -1)
    return part_totals[_SUBSETS].sum(axis=0).ravel()


class PartEnum:
    """Generates signatures for a set's own size band and the one below, to match smaller sets."""

    def __init__(self, threshold: Fraction) -> None:
        self._threshold = threshold
        self._ratio = band_ratio(threshold)
        self._bands: dict[int, SizeBand] = {}

    @property
    def signatures_per_element(self) -> float:
        """Approximate number of signatures per element for a large set."""
        return 4.5 * (self._ratio - 1)

    def bands(self, size: int) -> list[SizeBand]:
        """Return the two bands for a set of this size, with the even-numbered band first."""
        own_band = int(math.log(max(size, 1), self._ratio))
        band_numbers = (
            (own_band - 1, own_band) if own_band % 2 else (own_band, own_band - 1)
        )
        for number in band_numbers:
            if number not in self._bands:
                self._bands[number] = SizeBand(number, self._threshold)
        return [self._bands[number] for number in band_numbers]

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return all signatures of a sorted set of 64-bit hashes. An empty set has none."""
        if not len(elements):
            return elements
        cumulative_sums = prefix_sums(elements)
        return np.concatenate(
            [
                band.signatures(elements, cumulative_sums)
                for band in self.bands(len(elements))
            ]
        )
