"""Test jobs on the fleet tables against their reference SQL or expected invariants."""

import pytest

from classbins.jobs import classifiers, fits, reports, vectors
from classbins.jobs.duckdb_sql import observations_sql, fit_sql
from classbins.plans import storage
from tests import brute_force
from tests.helpers import LARGE_PLAN_LIMITS, limits, plan
from tests.oracle import discover_jobs, assert_tables_equal, run_query

JOBS = discover_jobs()
CORE_JOBS = (
    """discretize fit_all_columns fit_sparse_features frequency_table split_scores
    best_split assign_bins_per_device sorted_distinct_values""".split()
)


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if job.sql])
def test_job_matches_reference_sql(spark, tables, name, monkeypatch):
    plans = []
    original_checkpoint = storage._as_checkpoint

    def spy_checkpoint(df):
        plans.append(plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(storage, "_as_checkpoint", spy_checkpoint)
    result_df = JOBS[name].run(spark, str(tables))
    assert_tables_equal(result_df.toArrow(), run_query(tables, JOBS[name].sql))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in "".join([*plans, plan(result_df)])


@pytest.mark.parametrize("name", CORE_JOBS)
def test_large_plans_match_reference_sql_on_edge_case_tables(spark, data_dir, name):
    tables = data_dir / "odd" if (data_dir / "odd").exists() else data_dir / "sf0.001"
    with limits(spark, LARGE_PLAN_LIMITS):
        assert_tables_equal(
            JOBS[name].run(spark, str(tables)).toArrow(),
            run_query(tables, JOBS[name].sql),
        )


@pytest.mark.parametrize(
    ("job", "share_of_best"),
    [(fits.approx_fit_cut_points, 0.97), (fits.sampled_fit, 0.95)],
)
def test_approximate_fits_are_near_optimal_with_exact_bin_stats(
    spark, tables, job, share_of_best
):
    query = "SELECT vibration, grade, 1 FROM readings WHERE NOT isnan(vibration) AND grade NOTNULL"
    readings = [tuple(row.values()) for row in run_query(tables, query).to_pylist()]
    exact = run_query(
        tables,
        fit_sql(observations_sql("vibration", "grade")) + "SELECT score FROM fitted",
    )
    bins = sorted(job(spark, str(tables)).collect())

    values = {value for value, _, _ in readings}
    cuts = [row.hi for row in bins[:-1]]
    assert set(cuts) <= values
    assert [row.lo for row in bins] + [bins[-1].hi] == [min(values), *cuts, max(values)]
    for bin_id, row in enumerate(bins, 1):
        bin_rows = [r for r in readings if brute_force.find_bin(r[0], cuts) == bin_id]
        assert row.bin_id == bin_id
        assert (row.row_count, row.total_rows) == (len(bin_rows), len(readings))
        assert row.term == brute_force.term(bin_rows)
    assert (
        sum(row.term for row in bins) / len(bins)
        >= share_of_best * exact["score"][0].as_py()
    )


def test_approximate_cardinalities_are_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT dimension, count(*) AS value_count, min(feature_value) AS min_value,
               max(feature_value) AS max_value, count(DISTINCT feature_value) AS approx_distinct
        FROM ({vectors.EXPLODE_DENSE_SQL}) WHERE NOT isnan(feature_value) GROUP BY 1 ORDER BY 1
    """
    actual = sorted(vectors.approx_feature_cardinality(spark, str(tables)).collect())
    assert [row.asDict() for row in actual] == [
        row
        | {"approx_distinct": pytest.approx(row["approx_distinct"], rel=0.05, abs=2)}
        for row in run_query(tables, exact_sql).to_pylist()
    ]


def test_tree_beats_majority_baseline_on_holdout_set(spark, tables):
    points = run_query(tables, "FROM dense_points WHERE features NOTNULL").to_pandas()
    is_holdout = points.point_id % 5 == 0
    predictions = classifiers.tree_on_binned_vectors(spark, str(tables)).toPandas()

    assert sorted(predictions.point_id) == sorted(points.point_id[is_holdout])
    assert set(predictions.predicted) <= set(points.label[~is_holdout].dropna())
    labelled = predictions.dropna()
    majority = points.label[~is_holdout].mode()[0]
    assert (labelled.label == labelled.predicted).mean() >= (
        labelled.label == majority
    ).mean() + 0.4


def test_bootstrap_intervals_contain_fitted_cuts(spark, tables):
    exact = run_query(
        tables,
        fit_sql(observations_sql("temperature", "grade")) + "SELECT cuts FROM fitted",
    )
    intervals = sorted(reports.bootstrap_cut_stability(spark, str(tables)).collect())
    assert [row.cut_point for row in intervals] == exact["cuts"][0].as_py()
    for row in intervals:
        assert row.low <= row.median <= row.high
        assert row.low <= row.cut_point <= row.high
        assert row.found_share > 0.5
