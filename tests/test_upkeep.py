"""Tests for persisted counts, label corrections, monthly refits and resumable fits."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from classbins import fit_column
from classbins.fitting.refits import CountStore, MonthlyCuts, with_corrected_label
from classbins.fitting.resumable import FitCheckpoint, fit_resumably
from classbins.jobs.upkeep import merge_frequency_batches
from classbins.operators.observations import from_columns
from classbins.plans.limits import TASK_ENTRIES
from classbins.sources import versions
from classbins.sources.versions import VersionedTable
from tests import brute_force
from tests.helpers import make_labelled_df, limits, rows, table

FOUR_CLASSES = "0 0 0 0 0 1 1 1 1 1 2 2 2 2 2 3 3 3 3 3"


def test_append_is_atomic_and_idempotent_per_tag(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path))
    assert target.read() is None
    target.append(spark.range(2), "first/batch")
    target.append(spark.range(2), "first/batch")
    failing_df = spark.range(9).filter("id < 8 OR raise_error('on purpose') IS NULL")
    with pytest.raises(Exception, match="on purpose"):
        target.append(failing_df, "second")
    assert rows(target.read()) == [(0,), (1,)]
    target.append(spark.range(2, 3), "second")
    assert [target.has(tag) for tag in ("first/batch", "second", "third")] == [
        True,
        True,
        False,
    ]
    assert rows(target.read()) == [(0,), (1,), (2,)]


def test_upserts_replace_by_key_and_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_MERGED_AT_ONCE", 2)
    target = VersionedTable(spark, str(tmp_path))
    expected = {}
    for step, change in enumerate(
        [("a", 1), ("b", 2), ("a", None), ("c", 4), ("b", 5)]
    ):
        target.upsert(table(spark, [change], "key string, n int"), ["key"], str(step))
        expected.update([change])
        assert dict(rows(target.read())) == expected
    assert len(target.read().inputFiles()) == 2


def test_incremental_fit_matches_full_fit_after_batch_replay(spark, tmp_path):
    observations = from_columns(
        make_labelled_df(spark, "0 0 0 0 1 1 1 2 2"), ["x"], "y"
    )
    for batch_id, condition in [
        (1, "value <= 7"),
        (2, "value >= 7"),
        (1, "value <= 7"),
    ]:
        CountStore(spark, str(tmp_path)).merge(observations.filter(condition), batch_id)
    counts = CountStore(spark, str(tmp_path))
    assert rows(counts.read().filter("value IN (6, 7, 8)").drop("feature_no")) == [
        (6, 1, 1, 1, 1),
        (7, 1, 2, 1, 2),
        (8, 2, 1, 2, 2),
    ]
    merged = [(*pair, 1) for pair in [*rows(observations, "value", "label"), (7.0, 1)]]
    assert rows(counts.fit().table, "boundaries", "score") == [
        brute_force.fit(merged)[:2]
    ]


def test_merging_empty_input_returns_empty_table(spark, tmp_path):
    readings = table(
        spark, [], "arrived_at timestamp_ntz, temperature double, grade int"
    )
    readings.write.parquet(f"{tmp_path}/readings.parquet")
    merged = merge_frequency_batches(spark, str(tmp_path))
    assert merged.columns == [
        "feature_value",
        "grade",
        "row_count",
        "first_batch",
        "last_batch",
    ]
    assert merged.isEmpty()


def test_applies_latest_correction_even_if_label_is_null(spark, either_plan):
    labelled_df = table(
        spark, [(1, 10), (1, 10), (2, 20), (3, 30), (4, None)], "id int, y int"
    )
    changes = [
        (1, 5, 1, 11),
        (1, 5, 2, 12),
        (1, 5, 2, 12),
        (1, 4, 9, 13),
        (2, 1, 3, None),
    ]
    changes += [(4, 1, 4, 41), (9, 1, 5, 0)]
    corrections = table(spark, changes, "id int, day int, n int, y int")
    corrected = with_corrected_label(labelled_df, corrections, "id", "y", ["day", "n"])
    assert rows(corrected, "id", "corrected") == [
        (1, 12),
        (1, 12),
        (2, None),
        (3, 30),
        (4, 41),
    ]


def test_refit_overwrites_only_target_month(spark, tmp_path):
    def make_readings(month, classes):
        timestamp = lit(datetime(2025, month, 28, 23, 59).isoformat()).cast(
            "timestamp_ntz"
        )
        return make_labelled_df(spark, classes).withColumn("at", timestamp)

    def read_cuts_by_month():
        cuts_df = (
            monthly.read()
            .groupBy(F.month("month_start"))
            .agg(collect_list("cut_point"))
        )
        return {month: sorted(points) for month, points in cuts_df.collect()}

    readings = (
        make_readings(1, "0 0 1 1")
        .union(make_readings(3, "0 0 1 1 22 22"))
        .union(make_readings(6, "0 1 1"))
    )
    monthly = MonthlyCuts(spark, str(tmp_path))
    assert monthly.refit(readings, "x", "y", "at") == [
        date(2025, month, 1) for month in (1, 3, 6)
    ]
    assert read_cuts_by_month() == {1: [1, 2, 4], 3: [1, 2, 4, 6], 6: [1, 1, 3]}
    monthly.refit(readings.filter("x < 4"), "x", "y", "at", month=date(2025, 3, 15))
    assert read_cuts_by_month() == {1: [1, 2, 4], 3: [1, 2, 3], 6: [1, 1, 3]}
    monthly.refit(
        readings.filter("month(at) != 3"), "x", "y", "at", month=date(2025, 3, 1)
    )
    assert read_cuts_by_month() == {1: [1, 2, 4], 6: [1, 1, 3]}


def test_interrupted_fit_resumes_from_checkpoint(spark, either_plan, tmp_path):
    df = make_labelled_df(spark, FOUR_CLASSES)
    checkpoint_dir = str(tmp_path)
    partial_fit = fit_resumably(df, "x", "y", checkpoint_dir, stop_after=2)
    assert (partial_fit.cuts, partial_fit.finished) == (((5, 1), (10, 1)), False)
    assert FitCheckpoint.load(spark, checkpoint_dir) == partial_fit
    assert len(list(tmp_path.glob("*.json"))) == 2

    completed_fit = fit_resumably(df, "x", "y", checkpoint_dir, cuts_per_save=5)
    assert (completed_fit.score, completed_fit.finished) == (5, True)
    assert rows(completed_fit.cut_points(spark)) == [
        (0, 1, None),
        (1, 5, 1),
        (2, 10, 1),
        (3, 15, 2),
        (4, 20, None),
    ]

    checkpoint_files = sorted(tmp_path.iterdir())
    unreadable_df = df.filter("raise_error('was read') IS NULL")
    assert fit_resumably(unreadable_df, "x", "y", checkpoint_dir) == completed_fit
    assert sorted(tmp_path.iterdir()) == checkpoint_files


@pytest.mark.parametrize(
    "task_entries", [100, 29_000], ids=["by winners", "by opening cells"]
)
def test_large_resumed_fit_matches_uninterrupted_fit(spark, tmp_path, task_entries):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "rand(1) * 5 AS x", "pmod(floor(x + randn(2) / 10), 5) AS y"
    )
    [(boundaries, score)] = rows(fit_column(df, "x", "y").table, "boundaries", "score")
    with limits(spark, {TASK_ENTRIES: task_entries}):
        fit_resumably(df, "x", "y", str(tmp_path), stop_after=1)
        resumed = fit_resumably(df, "x", "y", str(tmp_path))
    assert sorted(cut.point for cut in resumed.cuts) == boundaries[1:-1]
    assert resumed.score == score


def test_resume_rejects_changed_input(spark, tmp_path):
    df = make_labelled_df(spark, FOUR_CLASSES)
    checkpoint_dir = str(tmp_path)
    fit_resumably(df, "x", "y", checkpoint_dir, stop_after=1)
    for changed_df in (df.filter("x > 1"), df.selectExpr("x + 1000 AS x", "y")):
        with pytest.raises(ValueError, match="input has changed"):
            fit_resumably(changed_df, "x", "y", checkpoint_dir)
    with pytest.raises(ValueError, match="holds the fit of 'x' by 'y'"):
        fit_resumably(df, "y", "x", checkpoint_dir)
