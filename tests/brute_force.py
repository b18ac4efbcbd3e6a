"""Brute-force reference implementation of the fit that recomputes counts for every candidate."""

from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

WeightedObservation = tuple[float, Hashable, int]


class Fit(NamedTuple):
    boundaries: list[float]
    score: float
    trace: list[tuple[float, float, bool]]
    tallies: dict[tuple[int, Hashable], int]


def term(rows: Iterable[WeightedObservation], number: type = float) -> float | Fraction:
    counts = Counter()
    for _, label, weight in rows:
        counts[label] += weight
    max_count = number(max(counts.values(), default=0))
    return max_count * max_count / number(counts.total()) if counts else number(0)


def find_bin(value: float, cuts: Sequence[float]) -> int:
    return 1 + sum(cut < value for cut in cuts)


def fit(
    rows: Sequence[WeightedObservation],
    *,
    min_is_candidate: bool = True,
    given: Sequence[float] | None = None,
    number: type = float,
) -> Fit:
    values = sorted({value for value, _, _ in rows})
    max_bins = min(len({label for _, label, _ in rows}), len(values) - 1)
    cuts, score, trace = list(given or ()), number(0), []

    def get_bin_rows(bin_id: int) -> list[WeightedObservation]:
        return [row for row in rows if find_bin(row[0], cuts) == bin_id]

    if given is not None:
        for bin_id in range(1, len(cuts) + 2):
            score += term(get_bin_rows(bin_id), number)
        score /= len(cuts) + 1

    while (num_bins := len(cuts) + 1) < max_bins:
        candidates = []
        for bin_id in range(1, num_bins + 1):
            bin_rows = get_bin_rows(bin_id)
            parent_term = term(bin_rows, number) if score else 0
            for cut in sorted({row[0] for row in bin_rows})[:-1]:
                if min_is_candidate or cut != values[0]:
                    left = term((row for row in bin_rows if row[0] <= cut), number)
                    right = term((row for row in bin_rows if row[0] > cut), number)
                    candidates.append(
                        (
                            ((left + right) + (score * num_bins - parent_term))
                            / (num_bins + 1),
                            cut,
                        )
                    )
        if not candidates:
            break
        best_score, cut = max(
            candidates, key=lambda candidate: (candidate[0], -candidate[1])
        )
        trace.append((cut, best_score, best_score > score))
        if best_score <= score:
            break
        cuts, score = sorted([*cuts, cut]), best_score

    bin_label_counts = Counter()
    for value, label, weight in rows:
        bin_label_counts[find_bin(value, cuts), label] += weight
    return Fit(
        sorted([values[0], *cuts, values[-1]]), score, trace, dict(bin_label_counts)
    )
