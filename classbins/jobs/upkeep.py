"""Maintenance jobs: incremental batches, grade corrections, monthly refits and resumable fits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from classbins.fitting.refits import (
    CountStore,
    MonthlyCuts,
    fit_before_and_after,
    with_corrected_label,
)
from classbins.fitting.resumable import fit_resumably
from classbins.jobs.counting import GRADE_COUNT_ALIASES
from classbins.jobs.duckdb_sql import observations_sql, fit_sql
from classbins.jobs.fits import BIN_COLUMNS
from classbins.jobs.tables import read_readings, read_table
from classbins.operators.observations import from_columns
from classbins.plans.storage import new_shared_path


def fit_resume_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit pressure by recipe in two runs: the first stops after three cuts, the second resumes."""
    readings = read_readings(spark, sf_dir)
    checkpoint_dir = new_shared_path(spark, "fit-progress")
    fit_resumably(readings, "pressure", "recipe", checkpoint_dir, stop_after=3)
    return fit_resumably(readings, "pressure", "recipe", checkpoint_dir).cut_points(
        spark
    )


FIT_RESUME_AFTER_STOP_SQL = f"""
    {fit_sql(observations_sql("pressure", "recipe"))}
    SELECT cut_id, cut_point,
           CASE WHEN cut_id NOT IN (0, bin_count) THEN if(round_no <= 3, 1, 2) END AS found_in_run
    FROM cut_points JOIN fitted USING (g)
    LEFT JOIN (SELECT cut_point, round_no FROM search WHERE accepted) USING (cut_point)
"""


def merge_frequency_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge grade counts per temperature into a count store, one batch per arrival quarter.

    The last batch is submitted twice to simulate a scheduler retry after a lost acknowledgement.
    """
    readings = read_readings(spark, sf_dir)
    arrival = col("arrived_at")
    count_store = CountStore(spark, new_shared_path(spark, "temperature-counts"))
    quarter_rows = (
        readings.select(trunc(arrival.cast("date"), "quarter")).distinct().collect()
    )
    # If there are no readings, merge an empty batch so that the table is still created.
    quarters = sorted(start for (start,) in quarter_rows) or [date.today()]
    for start in [*quarters, *quarters[-1:]]:
        batch = readings.filter(
            (arrival >= start) & (arrival < add_months(lit(start), 3))
        )
        count_store.merge(from_columns(batch, ["temperature"], "grade"), start)
    return count_store.read().drop("feature_no").withColumnsRenamed(GRADE_COUNT_ALIASES)


MERGE_FREQUENCY_BATCHES_SQL = """
    SELECT temperature + 0 AS feature_value, grade, count(*) AS row_count,
           date_trunc('quarter', min(arrived_at))::DATE AS first_batch,
           date_trunc('quarter', max(arrived_at))::DATE AS last_batch
    FROM readings WHERE temperature IS NOT NULL AND grade IS NOT NULL GROUP BY ALL
"""


def refit_after_regrades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit temperature bins by grade before and after applying all grade corrections."""
    readings = read_readings(spark, sf_dir)
    regrades = read_table(spark, sf_dir, "regrades")
    corrected = with_corrected_label(
        readings,
        regrades,
        key="reading_id",
        label="grade",
        order=["revised_at", "regrade_id"],
    )
    binning = fit_before_and_after(corrected, "temperature", "grade", "corrected")
    return binning.bins().select("stage", *BIN_COLUMNS, "top_count")


_BEFORE_AND_AFTER_SQL = """
    SELECT 'before', temperature, grade, 1 FROM readings
    UNION ALL
    SELECT 'after', temperature, if(regrade_id IS NULL, readings.grade, latest.grade), 1
    FROM readings LEFT JOIN (
        SELECT DISTINCT ON (reading_id) * FROM regrades ORDER BY revised_at DESC, regrade_id DESC
    ) latest USING (reading_id)
"""
REFIT_AFTER_REGRADES_SQL = f"""
    {fit_sql(_BEFORE_AND_AFTER_SQL)}
    SELECT g AS stage, bin_id, lo, hi, row_count, top_count FROM bins
"""


def rolling_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and store monthly temperature boundaries over a trailing three-month window.

    Backfills all months in one job, then reruns the latest month, as for late-arriving data.
    """
    readings = read_readings(spark, sf_dir)
    monthly_cuts = MonthlyCuts(
        spark, new_shared_path(spark, "monthly-cuts"), window_months=3
    )
    months = monthly_cuts.refit(readings, "temperature", "grade", "taken_at")
    if months:
        monthly_cuts.refit(
            readings, "temperature", "grade", "taken_at", month=months[-1]
        )
    return monthly_cuts.read()


_TRAILING_WINDOW_SQL = """
    WITH dated AS (
        SELECT date_trunc('month', taken_at)::DATE AS taken_in, temperature, grade FROM readings
        WHERE taken_at IS NOT NULL AND temperature IS NOT NULL AND grade IS NOT NULL)
    SELECT due, temperature, grade, 1
    FROM dated JOIN (SELECT DISTINCT taken_in AS due FROM dated)
    ON datediff('month', taken_in, due) BETWEEN 0 AND 2
"""
ROLLING_REFIT_SQL = f"""
    {fit_sql(_TRAILING_WINDOW_SQL)}
    SELECT g AS month_start, cut_id, cut_point FROM cut_points
"""
