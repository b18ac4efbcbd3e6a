"""Property-based tests for code that runs on executors."""

import subprocess
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from classbins.fitting.ceilings import CumulativeHistogram, cell_entries, doubts
from classbins.fitting.drafts import draft_groups
from classbins.fitting.greedy import Entries, SearchResult, Rules, class_counts, search
from classbins.fitting.tasks import fit_groups
from tests import brute_force

GROUP_STRATEGY = st.dictionaries(
    st.tuples(st.integers(-12, 12).map(float), st.integers(0, 4)),
    st.sampled_from([1, 1, 1, 2, 3, 10**10]),
    min_size=1,
    max_size=40,
).map(lambda counts: sorted((*entry, row_count) for entry, row_count in counts.items()))
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None, database=None)


def run_search(
    entries: Entries, groups: list[list[brute_force.WeightedObservation]], rules: Rules
) -> SearchResult:
    distinct_counts = np.array([len({row[0] for row in group}) for group in groups])
    return search(
        entries,
        rules,
        minimum=np.array([group[0][0] for group in groups]),
        bin_limit=np.minimum(class_counts(entries), distinct_counts - 1),
        cuts=[[] for _ in groups],
        score=np.zeros(len(groups)),
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(GROUP_STRATEGY, min_size=1, max_size=4), st.booleans())
def test_batched_search_matches_brute_force(groups, min_is_candidate):
    records = [
        (group_id, *row) for group_id, group in enumerate(groups) for row in group
    ]
    entries = Entries(*map(np.array, zip(*records, strict=True)))
    assert run_search(
        entries, groups, Rules(min_is_candidate, explain=True)
    ).rounds.tolist() == [
        (group_id, *step)
        for group_id, group in enumerate(groups)
        for step in brute_force.fit(group, min_is_candidate=min_is_candidate).trace
    ]


@HYPOTHESIS_SETTINGS
@given(GROUP_STRATEGY, st.integers(2, 25))
def test_first_incorrect_draft_cut_is_flagged_for_refinement(group, cell_width):
    values, labels, counts = map(np.array, zip(*group, strict=True))
    histogram = CumulativeHistogram.of(
        cell_entries(values // cell_width, values, labels, counts)
    )
    totals = histogram.entries()
    rules = Rules(explain=True)
    entries = Entries(
        np.zeros(len(totals), dtype=int), totals.value, totals.label, totals.rows
    )
    draft = run_search(entries, [group], rules)
    flagged_cells = {
        (flagged.round_no, cell)
        for flagged in doubts(histogram, [], draft, rules, opened=np.empty(0))
        for cell in flagged.cell
    }

    draft_cuts = dict(enumerate(draft.rounds["cut_point"], 1))
    for round_no, (cut, _, _) in enumerate(brute_force.fit(group).trace, 1):
        if draft_cuts.get(round_no) != cut:
            assert (round_no, cut // cell_width) in flagged_cells
            break


def test_task_code_deserializes_without_package_installed():
    payload = cloudpickle.dumps((fit_groups, draft_groups, Rules()))
    script = "import pickle, sys; sys.modules['classbins'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)
