"""Tests for bin assignment with predefined global or per-key boundaries."""

import random

import pytest
from pyspark.errors import PySparkException

from classbins import assign_bins
from classbins.functions.bins import with_count_below
from classbins.operators.boundaries import (
    assign_bins_by_key,
    cut_point_table,
    interval_table,
    score_by_key,
)
from classbins.plans.joins import LookupTable
from classbins.plans.limits import BROADCAST_BYTES
from tests.helpers import INF, NAN, limits, plan, rows, table


def collect_bin_ids(spark, values, boundaries, **options):
    df = table(spark, enumerate(values), "id int, x double")
    return [x for _, x in rows(assign_bins(df, "x", boundaries, **options))]


def test_bins_are_right_closed_and_first_bin_is_unbounded_below(spark):
    values = [-INF, 0, 1, 3, 3.5, 6, None]
    assert collect_bin_ids(spark, values, [1, 3, 6]) == [1, 1, 1, 1, 2, 2, None]


def test_duplicate_boundaries_produce_empty_bins(spark):
    assert collect_bin_ids(spark, [-1, -0.0, 1, 2, 3, INF], [0, 0, 2, 2, INF]) == [
        1,
        1,
        2,
        2,
        4,
        4,
    ]


def test_supports_many_boundaries(spark):
    assert collect_bin_ids(spark, [0.5, 17, 998.5], range(1000)) == [1, 17, 999]


@pytest.mark.parametrize("value", [6.5, INF, NAN])
def test_above_range_or_nan_value_raises(spark, value):
    with pytest.raises(PySparkException, match="has no bin; the last boundary is 6.0"):
        collect_bin_ids(spark, [value], [1, 3, 6])


def test_above_range_and_nan_handling_is_configurable(spark):
    assert collect_bin_ids(spark, [7, NAN], [1, 3, 6], above="clamp", nan="null") == [
        2,
        None,
    ]
    assert collect_bin_ids(spark, [7, NAN], [1, 3, 6], above="null", nan="null") == [
        None,
        None,
    ]


@pytest.mark.parametrize("boundaries", [[], [1], [2, 1], [1, NAN]])
def test_rejects_invalid_boundaries(spark, boundaries):
    with pytest.raises(ValueError, match="oundaries"):
        collect_bin_ids(spark, [1], boundaries)


def test_binning_uses_no_shuffle_or_python_udf(spark):
    physical_plan = plan(assign_bins(spark.range(10), "id", [0, 3, 9]))
    assert "Exchange" not in physical_plan
    assert "Python" not in physical_plan


@pytest.mark.parametrize("length", [0, 1, 7, 8, 2000])
def test_counts_array_elements_below_value(spark, length):
    array_expr = f"slice(sequence(0, 2000), 1, {length}) AS a"
    df = spark.range(-1, length + 2).selectExpr("id", array_expr)
    result_df = with_count_below(df, "below", "a", "id", length).filter("below >= 0")
    assert [below for _, below in rows(result_df, "id", "below")] == [
        0,
        *range(length + 1),
        length,
    ]


@pytest.fixture(scope="module")
def typed_in() -> dict[int, list[float]]:
    """Return n boundaries for key n, with many duplicates; the last key repeats a single value."""
    rng = random.Random(0)
    boundaries = {
        key: [float(rng.randrange(12)) for _ in range(key)] for key in range(14)
    }
    return boundaries | {14: [5.0] * 27}


@pytest.fixture
def bounds(spark, typed_in):
    records = [
        (key, point)
        for key, points in typed_in.items()
        for point in [*points, None, NAN]
    ]
    return table(
        spark, [*records, (None, 1.0), (None, 2.0)], "key int, cut_point double"
    )


def test_builds_cut_point_and_interval_tables_per_key(either_plan, typed_in, bounds):
    sorted_bounds = {key: sorted(points) for key, points in typed_in.items()}
    assert rows(cut_point_table(bounds, ["key"])) == [
        (key, *entry)
        for key, points in sorted_bounds.items()
        for entry in enumerate(points)
    ]
    assert rows(interval_table(bounds, ["key"])) == [
        (key, bin_id, points[bin_id - 1], points[bin_id])
        for key, points in sorted_bounds.items()
        for bin_id in range(1, len(points))
    ]


def test_assigns_bins_using_per_key_boundaries(spark, either_plan, typed_in, bounds):
    def get_expected_bin_and_status(key, value):
        points = sorted(typed_in.get(key, []))
        if len(points) < 2:
            return None, "no_bounds"
        if value is None:
            return None, "missing"
        if not value <= points[-1]:
            return None, "above"
        bin_id = next(i for i in range(1, len(points)) if points[i] >= value)
        return bin_id, "below" if value < points[0] else "inside"

    values = [None, NAN, *[i / 2 for i in range(-1, 25)]]
    cases = [(key, value) for key in [None, 99, *typed_in] for value in values] + [
        (7, 3.0)
    ] * 500
    records = [(n, *case) for n, case in enumerate(cases)]
    df = table(spark, records, "n int, key int, x double")
    assert rows(
        assign_bins_by_key(df, "x", bounds, ["key"]), "n", "bin_id", "status"
    ) == [(n, *get_expected_bin_and_status(*case)) for n, case in enumerate(cases)]


def test_scores_boundaries_per_key(spark, either_plan):
    points = [(1, 0), (1, 2), (1, 2), (1, 9), (1, None), (2, 0), (2, 1), (3, 5)]
    records = [
        (1, -5, 0),
        (1, 2, 0),
        (1, 3, 0),
        (1, 9, 1),
        (1, 10, 1),
        (1, NAN, 1),
        (1, 1, None),
    ]
    readings_df = table(
        spark, [*records, (3, 5, 0), (4, 5, 0)], "key int, x double, y int"
    )
    bounds_df = table(spark, points, "key int, cut_point double")
    scores_df = score_by_key(readings_df, "x", "y", bounds_df, ["key"])
    assert rows(scores_df) == [(1, 3, 4, (2 + 0 + 1 / 2) / 3), (2, 1, 0, 0)]


def test_bin_filter_does_not_duplicate_search_in_plan(spark, bounds):
    df = spark.range(20).selectExpr("int(id) AS key", "id / 2 AS x")
    binned_df = assign_bins_by_key(df, "x", bounds, ["key"])
    marker = "_points#"
    assert plan(binned_df.filter("bin_id = 3")).count(marker) < 2 * plan(
        binned_df
    ).count(marker)


def test_empty_boundary_table_gives_no_bounds_status(spark, bounds):
    df = table(spark, [(1, 1.0)], "key int, x double")
    binned_df = assign_bins_by_key(df, "x", bounds.limit(0), ["key"])
    assert rows(binned_df, "bin_id", "status") == [(None, "no_bounds")]


def test_second_join_only_includes_keys_with_many_boundaries(spark, monkeypatch):
    join_row_counts = []
    original_join = LookupTable.join

    def spy_join(lookup, input_df, *args):
        join_row_counts.append(input_df.count())
        return original_join(lookup, input_df, *args)

    monkeypatch.setattr(LookupTable, "join", spy_join)
    skewed_key_df = spark.range(10_000).selectExpr(
        "0L AS key", "double(id) AS cut_point"
    )
    bounds_df = skewed_key_df.union(
        spark.range(2, 20).selectExpr("id div 2", "id % 2 * 10000D")
    )
    df = spark.range(1, 1_001).selectExpr("id % 10 AS key", "id * 9 AS x")
    with limits(spark, {BROADCAST_BYTES: 0}):
        binned_df = assign_bins_by_key(df, "x", bounds_df, ["key"])
    assert join_row_counts == [1_000, 100]
    assert rows(binned_df, "x", "bin_id") == [
        (n * 9, 1 if n % 10 else n * 9) for n in range(1, 1_001)
    ]


def test_existing_status_column_is_not_overwritten(spark, bounds):
    df = table(spark, [(99, 1.0, "mine")], "key int, x double, status string")
    with pytest.raises(ValueError, match="status"):
        assign_bins_by_key(df, "x", bounds, ["key"])
    binned_df = assign_bins_by_key(df, "x", bounds, ["key"], status_col="range")
    assert rows(binned_df, "status", "range") == [("mine", "no_bounds")]
