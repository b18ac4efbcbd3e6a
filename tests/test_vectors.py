"""Tests for labelled vectors in every supported storage format."""

import pytest
from pyspark.ml.linalg import Vectors

from classbins import fit_vectors
from classbins.analysis.ranking import top_groups
from classbins.fitting.vectors import (
    bin_sparse_entries,
    dense_bins,
    discretize_dense,
    fit_dense_cuts,
)
from classbins.operators.validation import find_invalid_vectors
from classbins.operators.vectors import LabelledVectors, feature_cardinality
from classbins.plans.limits import BROADCAST_BYTES
from tests.helpers import INF, NAN, limits, rows, table

LABELS = [0.0, 0.0, 0.0, 0.5, 0.5, 0.5]
SPARSE_ENTRIES = [
    {0: 0, 1: 1},
    {1: 2},
    {0: -1, 1: 3},
    {0: 2, 1: 4},
    {0: 3, 1: 5},
    {0: 4},
]
DENSE_VECTORS = [
    [float(entries.get(dimension, 0)) for dimension in range(3)]
    for entries in SPARSE_ENTRIES
]
SPARSE_STRUCT_TYPE = "struct<width: int, positions: array<int>, entries: array<double>>"


def make_vector_df(spark, vectors, dtype):
    return table(
        spark,
        zip(range(6), LABELS, vectors, strict=True),
        f"n int, y double, v {dtype}",
    )


@pytest.fixture
def sparse(spark):
    return make_vector_df(
        spark,
        [(3, list(entries), list(entries.values())) for entries in SPARSE_ENTRIES],
        SPARSE_STRUCT_TYPE,
    )


@pytest.fixture(params=["array", "struct", "map", "mixed ML vectors"])
def stored_somehow(request, spark, sparse):
    if request.param == "array":
        return make_vector_df(spark, DENSE_VECTORS, "array<double>")
    if request.param == "map":
        return make_vector_df(
            spark,
            [list(entries.items()) for entries in SPARSE_ENTRIES],
            "map<int, double>",
        )
    if request.param == "struct":
        return sparse
    ml_vectors = [
        (
            Vectors.sparse(3, SPARSE_ENTRIES[n])
            if n % 2
            else Vectors.dense(DENSE_VECTORS[n])
        )
        for n in range(6)
    ]
    return spark.createDataFrame(
        zip(range(6), LABELS, ml_vectors, strict=True), ["n", "y", "v"]
    )


def test_fit_and_bins_are_independent_of_storage_format(stored_somehow):
    binning = fit_vectors(stored_somehow, "v", "y", dimensions=3)
    assert rows(binning.view("boundaries")) == [
        (0, [-1, 0, 4]),
        (1, [0, 3, 5]),
        (2, [0, 0]),
    ]
    binned = stored_somehow.select("n", dense_bins(stored_somehow, "v", [[0], [3], []]))
    assert [bins for _, bins in rows(binned)] == [[1, 1, 1]] * 3 + [[2, 2, 1]] * 2 + [
        [2, 1, 1]
    ]


def test_implicit_zeros_are_counted_and_merged_with_explicit_zeros(sparse):
    vectors = LabelledVectors.of(sparse, "v", "y")
    assert rows(vectors.implicit_zero_counts()) == [
        (0, 0, 1),
        (1, 0.5, 1),
        (2, 0, 3),
        (2, 0.5, 3),
    ]
    sorted_rows = rows(vectors.sorted_distinct_values())
    assert [row[0] for row in sorted_rows] == list(range(1, 13))
    assert [row[1:] for row in sorted_rows] == sorted(row[1:] for row in sorted_rows)
    assert [row[3] for row in sorted_rows if row[2] == 0] == [[2, 0], [0, 1], [3, 3]]


def test_sparse_binning_omits_entries_in_bin_containing_zero(either_plan, sparse):
    binned = bin_sparse_entries(sparse, "v", fit_vectors(sparse, "v", "y"), ["n"])
    assert rows(binned) == [
        (3, 0, 2, 1),
        (3, 1, 2, 1),
        (4, 0, 2, 1),
        (4, 1, 2, 1),
        (5, 0, 2, 1),
    ]


def test_fits_only_requested_leading_dimensions(sparse):
    assert rows(fit_vectors(sparse, "v", "y", dimensions=1).table, "dimension") == [
        (0,)
    ]


def test_top_groups_ranks_dimensions_by_score(sparse):
    top_dimensions = top_groups(fit_vectors(sparse, "v", "y"), 2)
    assert rows(top_dimensions) == [(1, 0, 2, 3), (2, 1, 2, 2.125)]


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_discretize_dense_handles_high_dimensional_vectors(spark, broadcast_bytes):
    wide_df = spark.range(1, 5).selectExpr(
        "id > 2 AS y", "sequence(id, id + 59999) AS v"
    )
    with limits(spark, {BROADCAST_BYTES: broadcast_bytes}):
        binned = discretize_dense(wide_df, "v", "y", "bins")
    assert rows(binned, "bins") == [([bin_id] * 60_000,) for bin_id in (1, 1, 2, 2)]


@pytest.fixture
def odd(spark):
    records = [
        (1, 0.0, [1.0, NAN]),
        (2, 0.0, [2.0, None]),
        (3, 0.0, [2.0 + 1e-12, -0.0]),
        (4, 1.0, [3.0]),
        (5, 1.0, None),
        (6, NAN, [9.0, 0.0]),
        (7, None, [INF, 1.0]),
        (8, None, []),
    ]
    return table(spark, records, "n int, y double, v array<double>")


def test_join_and_projection_binning_agree_on_edge_case_vectors(spark, odd):
    projected = discretize_dense(odd, "v", "y", "bins")
    with limits(spark, {BROADCAST_BYTES: 0}):
        joined = discretize_dense(odd, "v", "y", "bins")
    assert rows(joined, "n", "bins") == rows(projected, "n", "bins")


def test_edge_case_vectors_are_padded_rounded_and_retained(odd):
    cuts = fit_dense_cuts(odd, "v", "y")
    assert cuts == [[2], []]
    assert [bins for _, bins in rows(odd.select("n", dense_bins(odd, "v", cuts)))] == [
        [1, None],
        [1, None],
        [1, 1],
        [2, 1],
        None,
        [2, 1],
        [2, 1],
        [1, 1],
    ]


def test_invalid_vectors_report_first_failed_check(odd):
    assert rows(
        find_invalid_vectors(odd, "v", "y", 2), "n", "element_count", "reason"
    ) == [
        (1, 2, "bad_element"),
        (2, 2, "bad_element"),
        (4, 1, "wrong_length"),
        (5, None, "no_vector"),
        (6, 2, "no_label"),
        (7, 2, "bad_element"),
        (8, 0, "wrong_length"),
    ]


def test_small_cardinalities_are_exact(odd):
    assert rows(feature_cardinality(odd, "v")) == [(0, 6, 1, INF, 5), (1, 3, 0, 1, 2)]


def test_fit_vectors_rejects_scalar_column(odd):
    with pytest.raises(TypeError, match="not a vector"):
        fit_vectors(odd, "n", "y")
