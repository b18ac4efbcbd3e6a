"""Tests for approximate fits, baselines, feature ranking and bootstrap stability."""

import random

import pytest

from classbins import NothingToFit
from classbins.analysis.baselines import compare_methods, values_at_ranks
from classbins.analysis.ranking import rank_features
from classbins.analysis.stability import cut_stability, resample
from classbins.fitting.approximate import fit_on_grid, fit_on_sample
from classbins.fitting.columns import compute_class_counts
from classbins.operators.frequencies import ClassCounts
from tests import brute_force
from tests.helpers import INF, NAN, make_labelled_df, rows, table

INVALID_ROWS = [(NAN, 0), (None, 1), (1e9, None)]


@pytest.fixture(scope="module")
def blurred() -> list[tuple[float, int]]:
    """Return three overlapping classes, with one value in a third of the rows and +/-inf."""
    rng = random.Random(0)
    samples = [(rng.gauss(3 * (n % 3), 1), n % 3) for n in range(300)]
    return [*samples, *[(3.0, 1)] * 150, (-INF, 0), (INF, 2)]


def exact_fit(pairs):
    return brute_force.fit([(*pair, 1) for pair in pairs])


def test_grid_fit_is_near_optimal_with_exact_bin_stats(spark, blurred):
    df = table(spark, blurred + INVALID_ROWS, "x double, y int")
    bins = sorted(fit_on_grid(df, "x", "y", candidates=40).collect())
    cuts = [row.hi for row in bins[:-1]]
    assert (bins[0].lo, bins[-1].hi) == (-INF, INF)
    assert set(cuts) <= {x for x, _ in blurred}
    assert sum(row.term for row in bins) / len(bins) >= 0.97 * exact_fit(blurred).score
    for row in bins:
        bin_rows = [
            (x, y, 1) for x, y in blurred if brute_force.find_bin(x, cuts) == row.bin_id
        ]
        assert (row.row_count, row.term) == (len(bin_rows), brute_force.term(bin_rows))


def test_grid_finer_than_data_matches_exact_fit(spark):
    bins_df = fit_on_grid(make_labelled_df(spark, "000 1 1 2 2"), "x", "y")
    assert rows(bins_df, "lo", "hi") == [(1, 1), (1, 3), (3, 5)]


def test_sample_larger_than_data_matches_exact_fit(spark, blurred):
    bins_df = fit_on_sample(
        table(spark, blurred + INVALID_ROWS, "x double, y int"), "x", "y"
    )
    assert [hi for (hi,) in rows(bins_df, "hi")] == exact_fit(blurred).boundaries[1:]


def test_sampled_fit_computes_stats_on_all_rows(spark, blurred):
    bins_df = fit_on_sample(
        table(spark, blurred + INVALID_ROWS, "x double, y int"), "x", "y", rows=60
    )
    bins = rows(bins_df, "lo", "hi", "row_count")
    assert (bins[0][0], bins[-1][1]) == (-INF, INF)
    assert sum(row_count for *_, row_count in bins) == len(blurred)


@pytest.mark.parametrize("cheap_fit", [fit_on_grid, fit_on_sample])
def test_approximate_fits_raise_without_valid_rows(spark, cheap_fit):
    with pytest.raises(NothingToFit):
        cheap_fit(table(spark, INVALID_ROWS, "x double, y int"), "x", "y")


def test_order_statistics_are_exact(spark, blurred):
    counts = compute_class_counts(table(spark, blurred, "x double, y int"), "x", "y")
    ranks = [1, 2, 77, 200, 201, 400, 452]
    sorted_values = sorted(x for x, _ in blurred)
    assert values_at_ranks(counts, ranks) == [sorted_values[rank - 1] for rank in ranks]


def test_baselines_use_fitted_bin_count(spark):
    df = table(
        spark, zip([1, 2, 3, 4, 5, 20], [0, 0, 1, 1, 1, 1], strict=True), "x int, y int"
    )
    assert rows(compare_methods(df, "x", "y")) == [
        ("equal_frequency", 2, pytest.approx((4 / 3 + 3) / 2), 5 / 6),
        ("equal_width", 2, pytest.approx((9 / 5 + 1) / 2), 4 / 6),
        ("fitted", 2, 3, 1),
    ]


def test_ranks_features_per_target_and_breaks_ties_by_name(spark):
    columns = ("x AS b", "-x AS a", "double(NULL) AS void", "y", "'same' AS flat")
    wide_df = make_labelled_df(spark, "0 0 1 1").selectExpr(*columns)
    assert rows(rank_features(wide_df, ["void", "b", "a"], ["y", "flat"])) == [
        ("flat", "a", 1, 0, 1),
        ("flat", "b", 1, 0, 2),
        ("flat", "void", 1, 0, 3),
        ("y", "a", 2, 2, 1),
        ("y", "b", 2, 2, 2),
        ("y", "void", 1, 0, 3),
    ]


def test_resampled_counts_are_poisson_and_independent_of_partitioning(spark):
    means = [1, 7, 48, 49, 10**9]
    num_values = 100
    num_resamples = 50
    entries = [(0, value, mean, mean) for value in range(num_values) for mean in means]
    weighted_df = table(
        spark, entries, "g int, value double, label bigint, row_count bigint"
    )
    single_partition_df, multi_partition_df = (
        resample(
            ClassCounts.of_entries(weighted_df.repartition(n)), num_resamples, seed=1
        ).table
        for n in (1, 5)
    )
    assert single_partition_df.exceptAll(multi_partition_df).isEmpty()

    draws = single_partition_df.toPandas()
    for mean in means:
        counts = draws.row_count[draws.label == mean].reset_index(drop=True)
        with_zeros = counts.reindex(range(num_values * num_resamples), fill_value=0)
        assert with_zeros.mean() == pytest.approx(
            mean, abs=4 * (mean / len(with_zeros)) ** 0.5
        )
        assert with_zeros.var() == pytest.approx(mean, rel=0.1)


def test_bootstrap_cut_varies_only_for_overlapping_classes(spark):
    rng = random.Random(0)
    separable = [(-50.0, 0)] * 300
    overlapping = [
        (rng.gauss(2.5 * label, 1), label) for label in (1, 2) for _ in range(400)
    ]
    df = table(spark, separable + overlapping + INVALID_ROWS, "x double, y int")
    first, second = sorted(cut_stability(df, "x", "y", resamples=30).collect())
    assert (first.cut_point, first.low, first.high, first.spread) == (-50, -50, -50, 0)
    assert 3 < second.low <= second.cut_point <= second.high < 4.5
    assert second.spread > 0
    assert (second.resamples, second.found_share) == (30, 1)


def test_cut_stability_is_empty_without_cuts(spark):
    assert cut_stability(
        make_labelled_df(spark, "0 0 0"), "x", "y", resamples=3
    ).isEmpty()
