"""Use score upper bounds to find the cells of a large group that could improve on a draft fit."""

import bisect
import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from classbins.fitting.greedy import MARGIN, SearchResult, Rules, term


class CumulativeHistogram(NamedTuple):
    """Exact cumulative class counts of one group at a subset of its values, called points."""

    values: np.ndarray
    cells: np.ndarray
    """The grid cell of each point. The last value of every cell is a point."""
    cumulative: np.ndarray
    """A row of zeros, then one row per point; one column per class."""

    @classmethod
    def of(cls, entries: np.recarray, points: Sequence[float] = ()) -> Self:
        """Build a histogram at each cell end and at ``points`` from entries sorted by value."""
        is_cell_end = np.append(entries.cell[1:] != entries.cell[:-1], True)
        edges = np.union1d(entries.value[is_cell_end], points)
        next_point = edges[np.searchsorted(edges, entries.value)]
        values, first_idx, point_idx = np.unique(
            next_point, return_index=True, return_inverse=True
        )
        counts = np.zeros((len(values) + 1, entries.label.max() + 1), dtype=np.int64)
        np.add.at(counts, (point_idx + 1, entries.label), entries.rows)
        return cls(values, entries.cell[first_idx], counts.cumsum(axis=0))

    def entries(self) -> np.recarray:
        """Return the group's entries with every value rounded up to the next point."""
        counts = np.diff(self.cumulative, axis=0)
        point_idx, label = np.nonzero(counts)
        return cell_entries(
            self.cells[point_idx],
            self.values[point_idx],
            label,
            counts[point_idx, label],
        )

    def before(self, cells: np.ndarray) -> np.ndarray:
        """Return the class counts of all values below each of ``cells``."""
        return self.cumulative[np.searchsorted(self.cells, cells)]

    def with_points(
        self, values: np.ndarray, cells: np.ndarray, cell_counts: np.ndarray
    ) -> Self:
        """Return a copy with added points, given their cumulative class counts within the cell."""
        counts = np.concatenate([self.cumulative[1:], self.before(cells) + cell_counts])
        values, order = np.unique(
            np.concatenate([self.values, values]), return_index=True
        )
        cumulative = np.concatenate([self.cumulative[:1], counts[order]])
        return type(self)(
            values, np.concatenate([self.cells, cells])[order], cumulative
        )


def cell_entries(
    cell: np.ndarray, value: np.ndarray, label: np.ndarray, rows: np.ndarray
) -> np.recarray:
    """Build a record array of one group's entries and their grid cells."""
    fields = [("cell", "i4"), ("value", "f8"), ("label", "i4"), ("rows", "i8")]
    return np.rec.fromarrays([cell, value, label, rows], dtype=fields)


class CandidateCells(NamedTuple):
    """The cells of one bin that may contain a better cut than the draft's in a given round."""

    round_no: int
    bin_count: int
    other_terms: float
    score_to_beat: float
    cut_to_beat: float
    cell: np.ndarray
    left: np.ndarray
    """The bin's class counts below each cell. Negative if the bin starts inside the cell."""
    right: np.ndarray
    """The bin's class counts minus ``left``, for each cell."""


def _term_upper_bounds(counts: np.ndarray) -> np.ndarray:
    """Return an upper bound on the score term between consecutive rows of cumulative counts.

    The bound assumes the best case: all rows that increase the largest class count come first.
    """
    max_counts = counts.max(axis=1)
    row_counts = counts.sum(axis=1)
    return term(max_counts[1:], row_counts[:-1] + np.diff(max_counts))


def doubts(
    histogram: CumulativeHistogram,
    cuts: Sequence[float],
    draft: SearchResult,
    rules: Rules,
    opened: np.ndarray,
) -> Iterator[CandidateCells]:
    """Replay a draft from its initial ``cuts`` and yield the cells that could change each round.

    All cuts must lie between cells or be points of the histogram. The ``opened`` cells are skipped
    because the draft has already evaluated all of their values.
    """
    values = histogram.values
    cumulative = histogram.cumulative
    is_unopened = ~np.isin(histogram.cells, opened)

    @cache
    def compute_upper_bounds(start: int, end: int) -> np.ndarray:
        """Bound the sum of a cut's two terms for each interval between adjacent points of a bin."""
        bin_cumulative = cumulative[start : end + 1]
        left = bin_cumulative - bin_cumulative[0]
        right = bin_cumulative[-1] - bin_cumulative[::-1]
        return _term_upper_bounds(left) + _term_upper_bounds(right)[::-1]

    bin_offsets = [
        0,
        *np.searchsorted(values, cuts, side="right").tolist(),
        len(values),
    ]
    score = float(draft.first_score[0])
    # A draft can run out of candidate cuts while others remain between its points.
    sentinel_round = (0, -math.inf, -math.inf, False)
    for round_no, (_, cut, best_score, accepted) in enumerate(
        [*draft.rounds.tolist(), sentinel_round], 1
    ):
        bin_count = len(bin_offsets) - 1
        if bin_count >= draft.bin_limit[0]:
            return
        incumbent = (
            (best_score, cut) if accepted or rules.explain else (score, -math.inf)
        )
        for start, end in pairwise(bin_offsets):
            totals = cumulative[end] - cumulative[start]
            other_terms = (
                score * bin_count - float(term(totals.max(), totals.sum()))
                if score
                else 0.0
            )
            is_candidate = (compute_upper_bounds(start, end) + other_terms) / (
                bin_count + 1
            ) * MARGIN >= incumbent[0]
            cells = np.unique(
                histogram.cells[start:end][is_candidate & is_unopened[start:end]]
            )
            if cells.size:
                left = histogram.before(cells) - cumulative[start]
                yield CandidateCells(
                    round_no,
                    bin_count,
                    other_terms,
                    *incumbent,
                    cells,
                    left,
                    totals - left
                )
        if not accepted:
            return
        bisect.insort(bin_offsets, int(np.searchsorted(values, cut, side="right")))
        score = best_score
