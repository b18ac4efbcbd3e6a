"""Sequential greedy cut search, run within a single task on class counts of bounded size.

The search is vectorized over all groups in a batch using flat arrays. Each round is linear in the
number of entries, regardless of the number of groups, bins and classes.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

ROUND = np.dtype(
    [("group", "i8"), ("cut_point", "f8"), ("score", "f8"), ("accepted", "?")]
)

# Tolerance factor, well above a score's floating-point error, so that rounding never hides a tie.
MARGIN = 1 + 1e-12


class Rules(NamedTuple):
    """Options that control the search."""

    min_is_candidate: bool = True
    """Whether the minimum value is a candidate cut point."""
    max_cuts: int | None = None
    """Stop once this many cuts have been added."""
    limit_bins: bool = True
    """Whether to stop at ``min(classes, distinct values - 1)`` bins."""
    explain: bool = False
    """Also find the best cut of the final, rejected round. May cost a pass over the counts."""
    exact: bool = False
    """Whether to compare scores as exact fractions when they are within rounding tolerance."""


class Entries(NamedTuple):
    """Class counts sorted by group and then by value. Groups and labels are numbered from 0."""

    group: np.ndarray
    value: np.ndarray
    label: np.ndarray
    rows: np.ndarray


class SearchResult(NamedTuple):
    """The rounds, bin assignments and scores produced by a search."""

    rounds: np.ndarray
    """One ``ROUND`` record per group and round, sorted in that order."""
    bin_id: np.ndarray
    """Final bin of each entry."""
    first_score: np.ndarray
    """Initial score of each group."""
    last_score: np.ndarray
    """Final score of each group."""
    bin_limit: np.ndarray
    """Maximum number of bins allowed for each group."""


def term(max_count: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the score term ``max_count**2 / rows`` as doubles, or 0 for empty bins."""
    return np.square(max_count, dtype=np.float64) / np.maximum(rows, 1)


def exact_gain(counts: Sequence[int]) -> Fraction:
    """Return the exact amount that a cut adds to the sum of the score terms.

    ``counts`` holds the largest class count and the row count to the left of the cut, the same pair
    to its right, and the largest class count of the unsplit bin.
    """
    left_max, left_rows, right_max, right_rows, bin_max = map(int, counts)
    split_terms = Fraction(left_max**2, left_rows) + Fraction(right_max**2, right_rows)
    return split_terms - Fraction(bin_max**2, left_rows + right_rows)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes."""
    starts = np.zeros(len(columns[0]), dtype=bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def _argsort_by_class(label: np.ndarray) -> np.ndarray:
    """Return a stable sort order by label. Downcasting lets NumPy use radix sort."""
    return np.argsort(
        label.astype(np.min_scalar_type(label.max(initial=0))), kind="stable"
    )


def _running_sums(
    rows: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return running sums that reset at ``starts``, and the total of all preceding runs."""
    cumulative = np.cumsum(rows)
    offsets = np.maximum.accumulate((cumulative - rows) * starts)
    return cumulative - offsets, offsets


def _prefix_counts(bins: np.ndarray, label: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the largest class count and the row count in each bin, up to and including each entry.

    An entry only increments its own class, so the largest class count in a prefix is the running
    maximum of the per-class running counts. This avoids building a class-by-value matrix.
    """
    order = _argsort_by_class(label)
    class_sums = np.empty_like(rows)
    class_sums[order], _ = _running_sums(
        rows[order], run_starts(label[order], bins[order])
    )
    row_sums, offsets = _running_sums(rows, run_starts(bins))
    return np.array([np.maximum.accumulate(class_sums + offsets) - offsets, row_sums])


def _argmax_per_run(scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum score in each run."""
    run_id = np.cumsum(starts) - 1
    best = np.flatnonzero(
        scores == np.maximum.reduceat(scores, np.flatnonzero(starts))[run_id]
    )
    return best[run_starts(run_id[best])]


def class_counts(entries: Entries) -> np.ndarray:
    """Return the number of distinct classes in each group."""
    order = _argsort_by_class(entries.label)
    group = entries.group[order]
    return np.bincount(group[run_starts(group, entries.label[order])])


class _BinState:
    """The current bins of all groups, with the score terms for a cut after each entry."""

    def __init__(self, entries: Entries, cuts: Sequence[Sequence[float]], exact: bool):
        self._entries = entries
        self._counts = np.empty((5, len(entries.group)), np.int64) if exact else None
        self.count = np.array([len(group_cuts) + 1 for group_cuts in cuts])
        self.bin_id = np.ones(len(entries.group), dtype=np.int32)
        for group in np.flatnonzero(self.count > 1):
            span = slice(*np.searchsorted(entries.group, [group, group + 1]))
            self.bin_id[span] += np.searchsorted(cuts[group], entries.value[span])
        is_value_end = np.roll(run_starts(entries.value), -1)
        self.candidate = is_value_end & ~np.roll(
            run_starts(entries.group, self.bin_id), -1
        )
        self._split_terms = np.empty(len(entries.group))
        self._unsplit_term = np.empty(len(entries.group))
        self.rescore(np.arange(len(entries.group)))

    def rescore(self, idx: np.ndarray) -> None:
        """Recompute the score terms for the entries at ``idx``, which must cover whole bins."""
        starts = run_starts(self._entries.group[idx], self.bin_id[idx])
        bins = np.cumsum(starts) - 1
        label = self._entries.label[idx]
        rows = self._entries.rows[idx]
        left = _prefix_counts(bins, label, rows)
        suffix_counts = _prefix_counts(bins[::-1], label[::-1], rows[::-1])[:, ::-1]
        right = np.roll(suffix_counts, -1, axis=1)
        unsplit = suffix_counts[:, starts]
        self._split_terms[idx] = term(*left) + term(*right)
        self._unsplit_term[idx] = term(*unsplit)[bins]
        if self._counts is not None:
            self._counts[:, idx] = *left, *right, unsplit[0][bins]

    def true_scores(self) -> np.ndarray:
        """Compute each group's score as the mean term of its current bins."""
        starts = run_starts(self._entries.group, self.bin_id)
        return (
            np.bincount(self._entries.group[starts], self._unsplit_term[starts])
            / self.count
        )

    def best_cuts(
        self, idx: np.ndarray, score: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's best candidate among the entries at ``idx``, and its score."""
        group = self._entries.group[idx]
        # Before the first cut the score is 0, so the single bin's term is also treated as 0.
        other_terms = ((score * self.count)[group] - self._unsplit_term[idx]) * (
            score > 0
        )[group]
        new_score = (self._split_terms[idx] + other_terms) / (self.count + 1)[group]
        best = _argmax_per_run(
            np.where(self.candidate[idx], new_score, -np.inf), run_starts(group)
        )
        best = best[self.candidate[idx[best]]]
        if self._counts is not None:
            max_score = np.bincount(group[best], new_score[best], len(score))
            near_ties = np.flatnonzero(
                self.candidate[idx] & (new_score * MARGIN >= max_score[group])
            )
            ties_by_group = np.split(
                near_ties, group[near_ties].searchsorted(group[best])
            )[1:]
            for index, ties in enumerate(ties_by_group):
                best[index] = max(
                    ties, key=lambda i: exact_gain(self._counts[:, idx[i]])
                )
        return idx[best], new_score[best]

    def rises(
        self, best: np.ndarray, new_score: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        """Return whether a cut after each entry in ``best`` improves its group's score."""
        group = self._entries.group
        improves = new_score > score
        tied = (
            (new_score * MARGIN >= score)
            & (score * MARGIN >= new_score)
            & (self._counts is not None)
        )
        for index, entry in zip(np.flatnonzero(tied), best[tied]):
            span = slice(*np.searchsorted(group, [group[entry], group[entry] + 1]))
            bins = self._counts[:2, span][
                :, np.roll(run_starts(self.bin_id[span]), -1)
            ].T.tolist()
            term_sum = sum(Fraction(max_count**2, rows) for max_count, rows in bins)
            gain = exact_gain(self._counts[:, entry])
            improves[index] = gain * int(self.count[group[entry]]) > term_sum
        return improves

    def cut(self, idx: np.ndarray, winners: np.ndarray) -> np.ndarray:
        """Cut after each entry in ``winners``. Return the subset of ``idx`` whose bin was split."""
        group = self._entries.group
        cut_after = np.full_like(self.count, len(group))
        cut_bin = np.zeros_like(self.count)
        cut_after[group[winners]], cut_bin[group[winners]] = (
            winners,
            self.bin_id[winners],
        )
        in_split_bin = idx[self.bin_id[idx] == cut_bin[group[idx]]]
        self.bin_id[idx] += idx > cut_after[group[idx]]
        self.count[group[winners]] += 1
        self.candidate[winners] = False
        return in_split_bin


def search(
    entries: Entries,
    rules: Rules,
    *,
    minimum: np.ndarray,
    bin_limit: np.ndarray,
    cuts: Sequence[Sequence[float]],
    score: np.ndarray,
) -> SearchResult:
    """Greedily add each group's best cut until its score stops improving.

    The keyword arguments hold one item per group. The search starts from ``cuts`` and ``score``;
    a NaN score is replaced by the score computed from those cuts.
    """
    group = entries.group
    bins = _BinState(entries, cuts, rules.exact)
    if not rules.min_is_candidate:
        bins.candidate &= entries.value != minimum[group]
    if not rules.limit_bins:
        bin_limit = np.full_like(bins.count, np.iinfo(np.int32).max)
    if rules.max_cuts is not None:
        bin_limit = np.minimum(bin_limit, bins.count + rules.max_cuts)
    initial_score = np.where(np.isnan(score), bins.true_scores(), score)
    score = initial_score.copy()

    rounds = [np.empty(0, ROUND)]
    active_idx = np.flatnonzero((bins.count < bin_limit)[group])
    while active_idx.size:
        best, new_score = bins.best_cuts(active_idx, score)
        accepted = bins.rises(best, new_score, score[group[best]])
        record = [group[best], entries.value[best], new_score, accepted]
        rounds.append(np.rec.fromarrays(record, ROUND))

        cut_idx = best[accepted]
        score[group[cut_idx]] = new_score[accepted]
        stale_idx = bins.cut(active_idx, cut_idx)
        is_active = np.isin(np.arange(len(score)), group[cut_idx]) & (
            bins.count < bin_limit
        )
        bins.rescore(stale_idx[is_active[group[stale_idx]]])
        active_idx = active_idx[is_active[group[active_idx]]]

    all_rounds = np.concatenate(rounds)
    sorted_rounds = all_rounds[np.argsort(all_rounds["group"], kind="stable")]
    return SearchResult(sorted_rounds, bins.bin_id, initial_score, score, bin_limit)
