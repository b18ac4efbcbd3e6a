"""Tests for user-defined binning schemes, including out-of-range and duplicate boundaries."""

import pytest

from classbins.analysis.baselines import compare_schemes
from classbins.fitting.schemes import best_split, best_split_per_bin, extend_schemes
from classbins.operators.schemes import (
    BinningSchemes,
    bin_class_counts,
    bin_scores,
    evaluate_cut,
    insert_cut,
    out_of_range_audit,
    scheme_scores,
)
from tests.helpers import NAN, make_labelled_df, plan, rows, table


@pytest.fixture
def readings(spark):
    invalid_df = table(spark, [(None, 0), (NAN, 9), (3.0, None)], "x double, y int")
    return make_labelled_df(spark, "0 0 0 0 1 1 1 1 2 2 2 2").union(invalid_df)


@pytest.fixture
def definitions(spark):
    records = [
        ("away", "x", [-9.0, -5.0], -7.0),
        ("narrow", "x", [6.0, 2.0, 2.0], 6.5),
        ("wide", "x", [20.0, 0.0, 4.0], 8.5),
    ]
    return table(
        spark,
        records,
        "scheme string, feature string, bounds array<double>, idea double",
    )


def test_bin_scores_include_empty_bins(either_plan, readings, definitions):
    assert rows(bin_scores(readings, "y", BinningSchemes.of(definitions))) == [
        ("away", 1, -9, -5, 0, 0, 0),
        ("narrow", 1, 2, 2, 2, 2, 2),
        ("narrow", 2, 2, 6, 4, 2, 1),
        ("wide", 1, 0, 4, 4, 4, 4),
        ("wide", 2, 4, 20, 8, 4, 2),
    ]


def test_scheme_scores(readings, definitions):
    assert rows(scheme_scores(readings, "y", BinningSchemes.of(definitions))) == [
        ("away", "x", 1, 0, 0),
        ("narrow", "x", 2, 6, 1.5),
        ("wide", "x", 2, 12, 3),
    ]


def test_compares_schemes_with_fitted_binning(readings, definitions):
    result = compare_schemes(readings, "y", BinningSchemes.of(definitions))
    assert rows(
        result, "scheme", "fitted_bin_count", "fitted_score", "share_of_fitted"
    ) == [
        ("away", 3, 4, 0),
        ("narrow", 3, 4, 1.5 / 4),
        ("wide", 3, 4, 3 / 4),
    ]


def test_bin_class_counts_include_every_input_class(readings, definitions):
    result = bin_class_counts(readings, "y", BinningSchemes.of(definitions))
    assert rows(
        result.filter("scheme = 'narrow' AND bin_id = 2"), "label", "row_count"
    ) == [
        (0, 2),
        (1, 2),
        (2, 0),
        (9, 0),
    ]


def test_out_of_range_audit_accounts_for_every_row(readings, definitions):
    assert rows(out_of_range_audit(readings, BinningSchemes.of(definitions))) == [
        ("away", 1, 1, 0, 13, 0, True),
        ("narrow", 1, 1, 1, 6, 6, True),
        ("wide", 1, 1, 0, 0, 13, True),
    ]


def test_candidate_cut_is_evaluated_and_inserted_only_within_bounds(
    readings, definitions
):
    assert rows(
        evaluate_cut(readings, "y", BinningSchemes.of(definitions), "idea")
    ) == [
        ("away", -7, 1, 0, 0, 0, 0),
        ("wide", 8.5, 2, 4, 4, 4, 4),
    ]
    assert rows(
        BinningSchemes.of(insert_cut(definitions, "idea")).table, "scheme", "boundaries"
    ) == [
        ("away", [-9, -7, -5]),
        ("narrow", [2, 2, 6]),
        ("wide", [0, 4, 8.5, 20]),
    ]


def test_best_split_may_exceed_class_count_and_lower_score(
    either_plan, readings, definitions
):
    schemes = BinningSchemes.of(definitions)
    assert rows(best_split(readings, "y", schemes)) == [
        ("away", 0, None, None, None),
        ("narrow", 1.5, 4, 2, 2),
        ("wide", 3, 8, 2, 4),
    ]
    assert rows(best_split_per_bin(readings, "y", schemes)) == [
        ("narrow", 1, 1, 1),
        ("narrow", 2, 4, 2),
        ("wide", 1, 1, 2),
        ("wide", 2, 8, 4),
    ]


def test_extend_schemes_preserves_existing_boundaries(readings, definitions):
    result = extend_schemes(readings, "y", BinningSchemes.of(definitions))
    assert rows(result, "scheme", "cut_point", "added_in_round") == [
        *[("away", point, 0) for point in (-9, -5)],
        *[("narrow", point, 0) for point in (2, 2, 6)],
        *[("wide", point, int(point == 8)) for point in (0, 4, 8, 20)],
    ]


def test_rejects_cut_when_gain_is_only_rounding_error(spark, either_plan):
    schema = "scheme string, feature string, bounds array<double>"
    schemes = BinningSchemes.of(table(spark, [("s", "x", [1, 2, 5])], schema))
    result = extend_schemes(make_labelled_df(spark, "0 0 1 1 2"), "y", schemes)
    assert rows(result, "cut_point") == [(1,), (2,), (5,)]


def test_feature_is_aggregated_before_joining_schemes(readings, definitions):
    physical_plan = plan(BinningSchemes.of(definitions).entries(readings, "y"))
    assert physical_plan.rindex("Join") < physical_plan.index("Aggregate")


def test_no_schemes(readings, definitions):
    assert bin_scores(readings, "y", BinningSchemes.of(definitions.limit(0))).isEmpty()
