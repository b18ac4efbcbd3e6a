"""Tests for casts, label indexing, frequency tables, candidate splits and feature validation."""

import pytest

from classbins.operators.classes import label_index, with_one_hot
from classbins.operators.frequencies import feature_range, frequency_table
from classbins.operators.observations import from_columns, interval_filter, project_cast
from classbins.operators.splits import split_histograms, split_scores
from classbins.operators.validation import validate_features
from tests.helpers import INF, NAN, make_labelled_df, plan, rows, table


def make_observations(spark, classes):
    return from_columns(make_labelled_df(spark, classes), ["x"], "y")


def test_invalid_values_cast_to_null(spark):
    records = [("1e3", 1.9), (" 2 ", -1.5), ("1,5", NAN), (None, 3e9), ("", -INF)]
    raw_df = table(
        spark, [(n, *row) for n, row in enumerate(records)], "n int, x string, y double"
    )
    assert [row[1:] for row in rows(project_cast(raw_df, "x", "y", ["n"]))] == [
        (1000, 1),
        (2, -1),
        *[(None, None)] * 3,
    ]


def test_interval_filter_is_left_open_and_pushed_down(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "numbers"))
    filtered_df = interval_filter(
        spark.read.parquet(str(tmp_path / "numbers")), "id", 3, 5
    )
    assert rows(filtered_df) == [(4,), (5,)]
    assert "GreaterThan(id,3), LessThanOrEqual(id,5)" in plan(filtered_df)


def test_labels_are_indexed_in_ascending_order(spark):
    labels_df = table(spark, [(70,), (-5,), (None,), (70,), (0,)], "label int")
    assert rows(label_index(labels_df)) == [(-5, 0, 3), (0, 1, 3), (70, 2, 3)]
    assert rows(with_one_hot(labels_df.dropna().distinct()), "label", "one_hot") == [
        (-5, [1, 0, 0]),
        (0, [0, 1, 0]),
        (70, [0, 0, 1]),
    ]


def test_counts_and_encodes_high_cardinality_labels(spark):
    observations = spark.range(2_000).selectExpr(
        "double(id % 3) AS value", "int(id * 7) AS label"
    )
    assert rows(frequency_table(observations)) == [
        (value, idx * 7, int(idx % 3 == value))
        for value in range(3)
        for idx in range(2_000)
    ]
    assert rows(label_index(observations)) == [
        (idx * 7, idx, 2_000) for idx in range(2_000)
    ]
    [(one_hot,)] = rows(with_one_hot(observations).filter("label = 700"), "one_hot")
    assert one_hot == [int(idx == 100) for idx in range(2_000)]


def test_frequency_table_includes_zero_counts_and_merges_signed_zeros(spark):
    pairs = [(0.0, 1), (-0.0, 1), (2.0, 7), (NAN, 8), (None, 9), (3.0, None)]
    counts_df = frequency_table(
        from_columns(table(spark, pairs, "x double, y int"), ["x"], "y")
    )
    assert rows(counts_df.drop("feature_no")) == [
        (0, 1, 2),
        (0, 7, 0),
        (2, 1, 0),
        (2, 7, 1),
    ]


@pytest.mark.parametrize(
    "operator",
    [
        frequency_table,
        label_index,
        with_one_hot,
        lambda observations: split_histograms(observations, [1]),
        lambda observations: split_scores(observations, [1]),
    ],
)
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(make_observations(spark, "")).collect() == []


def test_split_counts_candidate_on_left_and_skips_bin_maximum(spark):
    result_df = split_histograms(make_observations(spark, "0 01 1 1 0"), cuts=[3]).drop(
        "feature_no"
    )
    assert rows(result_df) == [
        (1, 1, 0, 1, 1),
        (1, 1, 1, 0, 2),
        (1, 2, 0, 2, 0),
        (1, 2, 1, 1, 1),
        (2, 4, 0, 0, 1),
        (2, 4, 1, 1, 0),
    ]


def test_split_scores_count_empty_bins(spark, either_plan):
    scores_df = split_scores(make_observations(spark, "0 0 1 1 1"), cuts=[3, 3.5]).drop(
        "feature_no"
    )
    assert rows(scores_df) == [
        (1, 1, 1, 1, 1 / 2, pytest.approx(3.5 / 4)),
        (1, 2, 2, 2, 1, pytest.approx(5 / 4)),
        (3, 1, 4, 1, 1, pytest.approx((2 + 4 / 3) / 4)),
    ]


@pytest.fixture
def sensors(spark):
    records = [
        (1.0, 0.0, 1.0, None, 0),
        (2.0, -0.0, 2.0, NAN, 0),
        (INF, 1.0, None, None, 1),
        (NAN, 1.0, NAN, None, 1),
        (5.0, 0.5, 3.0, 1.0, None),
    ]
    return table(
        spark, records, "good double, two double, lone double, void double, y int"
    )


def test_feature_ranges_include_features_without_valid_rows(sensors):
    assert rows(feature_range(sensors, ["good", "two", "void"], "y")) == [
        ("good", 1, INF, 3, 1),
        ("two", 0, 1, 2, 0),
        ("void", None, None, 0, 0),
    ]


def test_feature_validation_reports_each_status(sensors):
    assert rows(validate_features(sensors, ["good", "two", "lone", "void"], "y")) == [
        ("good", 0, 1, 1, 3, 1, 2, "ok"),
        ("lone", 1, 1, 1, 2, 0, 1, "one_class"),
        ("two", 0, 0, 1, 4, 0, 2, "too_few_values"),
        ("void", 3, 1, 1, 0, 0, 0, "empty"),
    ]


def test_rejects_duplicate_features_and_reserved_segment_names(spark):
    df = make_labelled_df(spark, "0 1")
    with pytest.raises(ValueError, match="each only once"):
        from_columns(df, ["x", "x"], "y")
    with pytest.raises(ValueError, match="value"):
        from_columns(df.selectExpr("*", "1 AS value"), ["x"], "y", by=["value"])
