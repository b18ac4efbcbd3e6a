"""Tests for ML pipeline stages and classifiers trained on binned features."""

import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit

from classbins import ColumnBinner, NothingToFit, VectorBinner
from classbins.ml.majority import MajorityClassifier, cross_validate
from classbins.ml.naive_bayes import BinnedNaiveBayes
from classbins.ml.tree import train_binned_tree
from tests.helpers import INF, NAN, make_labelled_df, rows, table


def test_pipeline_save_and_load_preserves_exact_boundaries(spark, tmp_path):
    values = [-INF, 5e-324, 0.1 + 0.2, 1 / 3, 1e308, INF]
    train_df = table(spark, zip(values, "aaabbb", strict=True), "x double, y string")
    binner = ColumnBinner(inputCols=["x"], outputCols=["bin"], labelCol="y", nan="null")
    Pipeline(stages=[binner]).save(str(tmp_path / "untrained"))
    Pipeline.load(str(tmp_path / "untrained")).fit(train_df).save(
        str(tmp_path / "trained")
    )

    loaded_model = PipelineModel.load(str(tmp_path / "trained"))
    assert loaded_model.stages[0].getBoundaries() == {"x": [-INF, 0.1 + 0.2, INF]}
    test_df = table(spark, [(0.1 + 0.2,), (0.3000000000000001,), (NAN,)], "x double")
    assert [row[1] for row in rows(loaded_model.transform(test_df))] == [1, 2, None]


def test_replaces_input_columns_when_output_cols_is_unset(spark):
    df = make_labelled_df(spark, "0 0 1 1")
    model = ColumnBinner(inputCols=["x"], labelCol="y").fit(df)
    assert rows(model.transform(df)) == [(1, 0), (1, 0), (2, 1), (2, 1)]
    out_of_range_df = df.selectExpr("x + 9 AS x").limit(1)
    assert rows(model.transform(out_of_range_df, {model.above: "null"})) == [(None,)]


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(NothingToFit, match="'x'"):
        ColumnBinner(inputCols=["x"], labelCol="y").fit(make_labelled_df(spark, ""))


def test_missing_elements_become_bin_zero_and_missing_vectors_stay_null(spark):
    records = [([1, 1, 7], 0), ([2, NAN, 7], 0), ([3], 1), ([4, 1, 7], 1), (None, 1)]
    df = table(spark, records, "v array<double>, y int")
    model = VectorBinner(
        inputCol="v", outputCol="bins", labelCol="y", dimensions=2
    ).fit(df)
    actual = [
        row.bins and list(row.bins)
        for row in model.transform(df).orderBy("v").collect()
    ]
    assert actual == [None, [1, 1], [1, 0], [2, 1], [2, 1]]


def test_loaded_tree_classifies_unseen_and_edge_case_vectors(spark, tmp_path):
    rng = random.Random(0)
    vectors = [[rng.uniform(-1, 1) for _ in range(3)] for _ in range(500)]
    records = [(v, 4.0 if v[0] > 0.3 else 1.5 if v[1] > 0 else 1.0) for v in vectors]
    invalid_rows = [(None, 1.0), ([0.0], None), ([0.0], NAN)]
    train_df = table(spark, records[:400] + invalid_rows, "v array<double>, y double")
    train_binned_tree(train_df, "v", "y").save(str(tmp_path / "tree"))

    edge_cases = [[], [NAN, None], [INF, -INF, 0.0, 0.0, 0.0]]
    test_df = table(
        spark, enumerate(vectors[400:] + edge_cases), "n int, v array<double>"
    )
    predictions_df = PipelineModel.load(str(tmp_path / "tree")).transform(test_df)
    predicted = [float(label) for _, label in rows(predictions_df, "n", "predicted")]
    assert len(predicted) == 103
    assert set(predicted) == {1.0, 1.5, 4.0}
    assert (
        sum(predicted[n] == label for n, (_, label) in enumerate(records[400:])) >= 90
    )


def test_tree_requires_labelled_vectors(spark):
    with pytest.raises(NothingToFit):
        train_binned_tree(
            table(spark, [([1.0], NAN)], "v array<double>, y double"), "v", "y"
        )


def test_predicts_majority_class_per_bin_and_breaks_ties_by_smallest_label(spark):
    model = MajorityClassifier.train(make_labelled_df(spark, "555 555 37 37"), "x", "y")
    assert (model.boundaries, model.predictions) == ([1, 2, 4], [5, 3])
    records = [
        (-9, 5, "a"),
        (1, 7, "a"),
        (99, 3, "a"),
        (3, 7, "b"),
        (NAN, 3, "b"),
        (1, None, "b"),
    ]
    test_df = table(spark, records, "x double, y int, week string")
    assert rows(model.confusion(test_df)) == [
        (3, 3, 1),
        (5, 5, 1),
        (7, 3, 1),
        (7, 5, 1),
    ]
    assert rows(model.drift(test_df, col("week"))) == [
        ("a", 1, 2, 2 / 3, 0.5),
        ("a", 2, 1, 1 / 3, 1),
        ("b", 2, 1, 1, 0),
    ]


def test_cross_validation_excludes_test_fold_from_training(spark):
    even_df = make_labelled_df(spark, "0 0 1 1").withColumn("id", lit(2))
    odd_df = make_labelled_df(spark, "0 0 0 1 1 1").withColumn("id", lit(-1))
    assert rows(cross_validate(even_df.union(odd_df), "x", "y", "id", folds=2)) == [
        (0, 2, 3, 4, 3 / 4),
        (1, 2, 2, 6, 5 / 6),
    ]
    assert cross_validate(even_df, "x", "y", "id").isEmpty()


def test_naive_bayes_ignores_missing_features(spark):
    records = [(1, 1, "a"), (2, None, "a"), (3, 2, "b"), (4, 3, "b")]
    train_df = table(spark, records, "p double, q double, y string").withColumn(
        "void", lit(NAN)
    )
    model = BinnedNaiveBayes.train(train_df, ["p", "q", "void"], "y")
    test_rows = [(1, 0, NAN, 5), (2, None, None, 5), (3, 9, 9, 5)]
    result_df = model.predict(
        table(spark, test_rows, "n int, p double, q double, void double")
    )
    assert rows(result_df, "n", "predicted", "probability") == [
        (1, "a", pytest.approx(3 / 4)),
        (2, "a", 0.5),
        (3, "b", pytest.approx((3 / 4 * 3 / 4) / (3 / 4 * 3 / 4 + 1 / 4 * 1 / 3))),
    ]
