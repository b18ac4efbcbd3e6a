"""Tests for fitting small datasets against hand-computed results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from classbins import (
    NothingToFit,
    Rules,
    discretize,
    discretize_by,
    discretize_columns,
    fit,
    fit_column,
    fit_columns,
)
from classbins.fitting.approximate import fit_on_grid
from classbins.operators.observations import from_histograms
from classbins.plans.limits import TASK_ENTRIES
from tests import brute_force
from tests.helpers import INF, NAN, make_labelled_df, limits, rows, table

# Each case is (labels at x = 1, 2, ..., boundaries, row count per bin, score after each cut).
CASES = {
    "two separable classes": ("0 0 0 1 1 1", [1, 3, 6], [3, 3], [3]),
    "two cuts": ("0 0 0 0 1 1 1 2 2", [1, 4, 7, 9], [4, 3, 2], [29 / 10, 3]),
    "no gain ends the search": ("0 0 0 0 1 1 1 1 2", [1, 4, 9], [4, 5], [18 / 5]),
    "no more bins than classes": ("0 0 0 1 1 1 0 0", [1, 3, 8], [3, 5], [12 / 5]),
    "two values are never split": ("00 11", [1, 2], [4], []),
    "a cut at the minimum repeats it": ("0 1 1 1", [1, 1, 4], [1, 3], [2]),
    "one class": ("0 0 0", [1, 3], [3], []),
    "one value": ("01", [1, 1], [2], []),
    "a tie inside a bin": ("0 1 1 0", [1, 1, 4], [1, 3], [7 / 6]),
    "a tie across bins": ("0 1 1 2 2 0", [1, 1, 3, 6], [1, 2, 3], [4 / 3, 13 / 9]),
    "a bin of one value is passed over": (
        "000 1 1 2 2",
        [1, 1, 3, 5],
        [3, 2, 2],
        [2, 7 / 3],
    ),
    "an equal score is rejected": ("0 0 1 1 0 2", [1, 2, 6], [2, 4], [3 / 2]),
    "the first cut is always kept": ("0 0 0 0 0 1", [1, 5, 6], [5, 1], [3]),
}


@pytest.fixture(scope="module")
def fitted_cases(spark):
    records = [
        (name, float(x), int(y))
        for name, (classes, *_) in CASES.items()
        for x, labels in enumerate(classes.split(), 1)
        for y in labels
    ]
    df = table(spark, records, "name string, x double, y int")
    return {
        row.name: row
        for row in fit_columns(df, ["x"], "y", by=["name"]).table.collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_fit_matches_hand_computed_result(fitted_cases, name):
    _, boundaries, sizes, scores = CASES[name]
    result = fitted_cases[name]
    actual_sizes = Counter()
    for class_count in result.tallies:
        actual_sizes[class_count.bin_id] += class_count.row_count
    assert result.boundaries == boundaries
    assert actual_sizes == dict(enumerate(sizes, 1))
    assert [step.score for step in result.trace] == pytest.approx(scores)


def test_binning_views_return_expected_rows(spark):
    binning = fit_columns(
        make_labelled_df(spark, "0 0 0 0 1 1 1 1 2"),
        ["x"],
        "y",
        rules=Rules(explain=True),
    ).stored()
    assert rows(binning.cut_points()) == [("x", 0, 1), ("x", 1, 4), ("x", 2, 9)]
    assert rows(binning.intervals()) == [("x", 1, 1, 4), ("x", 2, 4, 9)]
    assert rows(binning.summary()) == [("x", 2, 3.6)]
    assert rows(binning.trace()) == [("x", 1, 4, 3.6, True), ("x", 2, 8, 3, False)]
    stat_cols = ("bin_id", "row_count", "top_class", "top_count", "class_count", "term")
    assert rows(binning.bins(), *stat_cols) == [
        (1, 4, 0, 4, 1, 4),
        (2, 5, 1, 4, 2, 3.2),
    ]


def test_minimum_can_be_excluded_from_candidate_cuts(spark):
    rules = Rules(min_is_candidate=False)
    binning = fit_columns(make_labelled_df(spark, "0 1 1 1"), ["x"], "y", rules=rules)
    assert rows(binning.table, "boundaries", "score") == [([1, 2, 4], 5 / 4)]


def test_discretize_replaces_column_in_place_and_preserves_rows(spark):
    records = [
        ("a", Decimal(x), y) for x, y in [(1, 0), (2, 0), (3, 1), (3, 1), (4, 1)]
    ]
    records_with_nulls = [
        ("b", Decimal(-9), None),
        ("c", Decimal(9), None),
        ("d", None, 1),
    ]
    df = table(
        spark,
        records + records_with_nulls,
        "note string, `size.cm` decimal(5,2), y int",
    )
    binned_df, cut_points = discretize(df, "size.cm", "y")
    assert cut_points == [(0, 1), (1, 2), (2, 4)]
    assert binned_df.dtypes == [("note", "string"), ("size.cm", "int"), ("y", "int")]
    assert [row[1] for row in rows(binned_df)] == [1, 1, 2, 2, 2, 1, 2, None]


@pytest.mark.parametrize(
    ("nulls", "boundaries"), [("skip", [1, 2, 4]), ("zero", [0, 0, 2, 4])]
)
def test_null_features_stay_null_under_each_null_policy(spark, nulls, boundaries):
    null_df = table(spark, [(None, 2)] * 3, "x double, y int")
    result = discretize(
        make_labelled_df(spark, "0 0 1 1").union(null_df), "x", "y", nulls=nulls
    )
    assert result.boundaries == boundaries
    assert rows(result.table.filter("y = 2")) == [(None, 2)] * 3


@pytest.mark.parametrize(
    "label",
    [
        "if(y = 0, -5, 70)",
        "if(y = 0, x / 5 - 0.5, 1 + x / 10)",
        "if(y = 0, 'a', 'A')",
        "y = 0",
        "date_add(date'2025-01-01', y)",
    ],
)
def test_supports_various_label_types_and_ignores_null_labels(spark, label):
    relabelled_df = make_labelled_df(spark, "0 0 0 1 1 1").selectExpr(
        "x", f"{label} AS y"
    )
    with_null_label_df = relabelled_df.union(spark.range(1).selectExpr("2.5D", "NULL"))
    assert discretize(with_null_label_df, "x", "y").boundaries == [1, 3, 6]


def test_exact_class_mode_keeps_fractional_labels_distinct(spark):
    df = make_labelled_df(spark, "0 0 0 1 1 1").selectExpr("x", "y / 2 AS y")
    assert discretize(df, "x", "y").boundaries == [1, 6]
    assert discretize(df, "x", "y", classes="exact").boundaries == [1, 3, 6]


def test_extreme_values_are_not_dropped(spark, either_plan):
    pairs = [
        (-INF, 0),
        (-1e308, 0),
        (-0.0, 0),
        (0.0, 0),
        (3e17, 1),
        (1e308, 1),
        (INF, 1),
        (NAN, 0),
    ]
    bins_df = fit_column(table(spark, pairs, "x double, y int"), "x", "y").bins()
    assert (
        repr(rows(bins_df, "lo", "hi", "row_count"))
        == "[(-inf, 0.0, 4), (0.0, inf, 3)]"
    )


def test_nan_is_skipped_in_fit_and_raises_on_bin_assignment(spark):
    df = make_labelled_df(spark, "0 0 0 1 1 1").union(
        table(spark, [(NAN, 0)], "x double, y int")
    )
    result = discretize(df, "x", "y")
    assert result.boundaries == [1, 3, 6]
    with pytest.raises(PySparkException, match="Value NaN has no bin"):
        result.table.collect()


@pytest.mark.parametrize("records", [[], [(None, 1), (NAN, 2), (1.0, None)]])
def test_nothing_to_fit_error_includes_column_names(spark, either_plan, records):
    with pytest.raises(NothingToFit, match="'x'.*'y'"):
        discretize(table(spark, records, "x double, y int"), "x", "y")


def test_rejects_date_feature(spark):
    with pytest.raises(TypeError, match="'x' is a date"):
        discretize(table(spark, [(date(2025, 1, 1), 0)], "x date, y int"), "x", "y")


@pytest.mark.parametrize("task_entries", [TASK_ENTRIES.default, 1_000])
def test_fit_supports_high_cardinality_labels(spark, task_entries):
    records = [(float(label % 20), label, 1) for label in range(2_000)]
    records += [(float(value), value // 5, 300) for value in range(20)]
    with limits(spark, {TASK_ENTRIES: task_entries}):
        binning = fit(table(spark, records, "value double, label int, row_count int"))
        assert rows(binning.table, "boundaries", "score") == [
            brute_force.fit(records)[:2]
        ]


@pytest.mark.parametrize("rare_values", [1, 1_500])
def test_grid_fit_preserves_bins_with_rare_values(spark, rare_values):
    frequent_df = spark.range(400_000).selectExpr("id % 2 + 1 AS x", "id % 2 AS y")
    df = frequent_df.union(spark.range(rare_values).selectExpr("id + 3", "1"))
    bins_df = fit_on_grid(df, "x", "y", candidates=64)
    assert rows(bins_df, "bin_id", "term") == [(1, 200_000), (2, 200_000 + rare_values)]


def test_squared_counts_do_not_overflow(spark):
    count = 4_000_000_000
    records = [
        (1, [count, 0, 0]),
        (2, [0, count, 0]),
        (3, [0, 0, 0]),
        (4, [0, 1]),
        (5, None),
    ]
    histograms_df = table(spark, records, "x double, counts array<bigint>")
    bins_df = fit(from_histograms(histograms_df, [], "x", "counts")).bins()
    assert rows(bins_df, "hi", "row_count", "term") == [
        (1, count, count),
        (4, count + 1, count + 1),
    ]


def test_discretize_columns_handles_all_nan_column(spark):
    columns = ("x", "-x AS minus", "double('nan') AS broken", "y")
    df = make_labelled_df(spark, "0 0 1 1").selectExpr(*columns)
    binned_df, binning = discretize_columns(df, ["x", "minus", "broken"], "y")
    assert rows(binning.view("boundaries")) == [
        ("minus", [-4, -3, -1]),
        ("x", [1, 2, 4]),
    ]
    assert rows(binned_df) == [(1, 2, None, 0)] * 2 + [(2, 1, None, 1)] * 2


def test_fits_bins_per_segment_regardless_of_column_name(spark, either_plan):
    segment_a = [("a", float(x), int(x > 2)) for x in range(1, 7)]
    edge_cases = [
        ("a", None, 0),
        ("a", 99.0, None),
        ("b", 5.0, 0),
        ("c", 1.0, None),
        (None, 1.0, 0),
    ]
    df = table(spark, segment_a + edge_cases, "cell string, x double, y int")
    assert rows(
        discretize_by(df, "x", "y", ["cell"]), "cell", "bin_count", "bin_id"
    ) == [
        (None, None, None),
        ("a", 2, None),
        *[("a", 2, 1)] * 2,
        *[("a", 2, 2)] * 5,
        ("b", 1, 1),
        ("c", None, None),
    ]


def test_fits_three_cuts_on_lineitem_quantity(spark, data_dir):
    lineitem_df = spark.read.parquet(str(data_dir / "sf0.001" / "lineitem.parquet"))
    df = lineitem_df.withColumn(
        "size", expr("floor((l_quantity + l_linenumber - 2) / 14)")
    )
    binning = fit_column(df, "l_quantity", "size").stored()
    assert rows(binning.bins(), "lo", "hi", "row_count") == [
        (1, 12, 1486),
        (12, 25, 1525),
        (25, 39, 1676),
        (39, 50, 1313),
    ]
    scores = [score for (score,) in rows(binning.trace(), "score")]
    assert scores == pytest.approx([874.670084, 1066.513173, 1199.956436], abs=1e-6)
