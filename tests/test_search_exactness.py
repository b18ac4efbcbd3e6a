"""Check that both search strategies exactly match the brute-force reference on random groups."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import DataFrame

from classbins.fitting.binning import Binning
from classbins.fitting.greedy import Rules
from classbins.fitting.search import fit
from classbins.fitting.start import PerGroupInitialState
from classbins.plans.limits import TASK_ENTRIES
from tests import brute_force
from tests.helpers import INF, limits, table

EXTREME_VALUES = [-INF, -1.7e308, -1.0, 0.0, 5e-324, 2.0**53, 1.7e308, INF]


def random_group(rng: random.Random) -> list[brute_force.WeightedObservation]:
    """Generate a group with random class overlap, frequent ties and occasional large weights."""
    num_classes = rng.randint(1, 6)
    span = rng.choice([2, 5, 12, 40, 200])
    noise_std = rng.choice([0, 0.2, 0.6, 50])
    max_weight = rng.choice([1, 1, 1, 4, 5_000_000_000])
    offset = rng.choice([0, 0, -7, 1e6])
    group = []
    for _ in range(rng.choice([1, 3, 8, 20, 60, 120])):
        step = rng.randrange(span)
        label = round(step * num_classes / span + rng.gauss(0, noise_std)) % num_classes
        value = (
            rng.choice(EXTREME_VALUES) if rng.random() < 0.02 else float(step + offset)
        )
        group.append((value, label, rng.randint(1, max_weight)))
    return group


def random_groups(seed: int) -> dict[int, list[brute_force.WeightedObservation]]:
    rng = random.Random(seed)
    return {group_id: random_group(rng) for group_id in range(400)}


def observations(spark, groups) -> DataFrame:
    records = [(group_id, *row) for group_id, group in groups.items() for row in group]
    return table(spark, records, "g int, value double, label int, row_count bigint")


def collect_fits(binning: Binning) -> dict[int, brute_force.Fit]:
    return {
        row.g: brute_force.Fit(
            row.boundaries,
            row.score,
            [tuple(step) for step in row.trace],
            {(entry.bin_id, entry.label): entry.row_count for entry in row.tallies},
        )
        for row in binning.table.collect()
    }


@pytest.mark.parametrize("min_is_candidate", [True, False])
def test_fit_with_explain_matches_brute_force(spark, either_plan, min_is_candidate):
    groups = random_groups(seed=int(min_is_candidate))
    result = fit(observations(spark, groups), Rules(min_is_candidate, explain=True))
    assert collect_fits(result) == {
        group_id: brute_force.fit(group, min_is_candidate=min_is_candidate)
        for group_id, group in groups.items()
    }


def test_fit_without_explain_omits_only_rejected_cut(spark, either_plan):
    groups = random_groups(seed=2)
    expected = {group_id: brute_force.fit(group) for group_id, group in groups.items()}
    assert collect_fits(fit(observations(spark, groups))) == {
        group_id: full_fit._replace(trace=[step for step in full_fit.trace if step[2]])
        for group_id, full_fit in expected.items()
    }


def test_fit_with_initial_cuts_matches_brute_force(spark, either_plan):
    groups = random_groups(seed=3)
    rng = random.Random(3)
    initial_cuts = {
        group_id: sorted(
            rng.choice(group)[0] + rng.choice([0, 0.5]) for _ in range(group_id % 4)
        )
        for group_id, group in groups.items()
        if group_id % 10
    }
    state = PerGroupInitialState.of(
        table(spark, initial_cuts.items(), "g int, cuts array<double>")
    )
    result = fit(observations(spark, groups), Rules(explain=True), state)
    assert collect_fits(result) == {
        group_id: brute_force.fit(group, given=initial_cuts.get(group_id))
        for group_id, group in groups.items()
    }


def test_exact_search_matches_brute_force_with_fractions(spark, either_plan):
    groups = random_groups(seed=5)
    rng = random.Random(5)
    initial_cuts = {
        group_id: sorted(rng.choice(group)[0] for _ in range(group_id % 3))
        for group_id, group in groups.items()
    }
    state = PerGroupInitialState.of(
        table(spark, initial_cuts.items(), "g int, cuts array<double>")
    )
    result = collect_fits(
        fit(observations(spark, groups), Rules(explain=True, exact=True), state)
    )
    for group_id, group in groups.items():
        expected = brute_force.fit(
            group, given=initial_cuts[group_id], number=Fraction
        ).trace
        assert [step[::2] for step in result[group_id].trace] == [
            step[::2] for step in expected
        ]


def test_max_cuts_returns_prefix_of_full_trace(spark, either_plan):
    groups = random_groups(seed=4)
    result = collect_fits(
        fit(observations(spark, groups), Rules(max_cuts=2, explain=True))
    )
    assert {group_id: group_fit.trace for group_id, group_fit in result.items()} == {
        group_id: brute_force.fit(group).trace[:2] for group_id, group in groups.items()
    }


@pytest.mark.parametrize(
    "task_entries", [100, 19_000], ids=["by winners", "by opening cells"]
)
@pytest.mark.parametrize("blur", [0.05, 0.5, 100.0])
def test_search_strategies_agree_on_high_cardinality_cells(spark, blur, task_entries):
    noisy_df = spark.range(60_000, numPartitions=4).selectExpr(
        "cast(id % 3 > 0 as int) as g",
        "rand(1) * 12 as value",
        f"pmod(cast(floor(value + randn(2) * {blur}) as int), 12) as label",
    )
    single_task_fits = collect_fits(fit(noisy_df, Rules(explain=True)))
    with limits(spark, {TASK_ENTRIES: task_entries}):
        assert collect_fits(fit(noisy_df, Rules(explain=True))) == single_task_fits
