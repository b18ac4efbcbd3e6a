"""Reports for assessing binning quality and deciding when to refit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from classbins.analysis import ranking
from classbins.analysis.baselines import compare_methods
from classbins.analysis.stability import cut_stability
from classbins.jobs.duckdb_sql import (
    bin_sql,
    observations_sql,
    fit_sql,
    term_sql,
    unpivot_sql,
)
from classbins.jobs.tables import MEASURES, read_readings, taken_before
from classbins.ml.majority import MajorityClassifier

TARGETS = ("grade", "fault", "recipe")


def rank_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the measures by how well their bins separate grades, faults and recipes."""
    return ranking.rank_features(
        read_readings(spark, sf_dir, spread=True), MEASURES, TARGETS
    )


_TARGET_FEATURE_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT ['{target}', feature], v, {target}::TEXT, 1 FROM ({unpivot_sql()})"
    for target in TARGETS
)
RANK_FEATURES_SQL = f"""
    {fit_sql(_TARGET_FEATURE_PAIRS_SQL)}
    SELECT g[1] AS target, g[2] AS feature, bin_count, score,
           row_number() OVER (PARTITION BY target ORDER BY score DESC, feature)::INT AS rank_no
    FROM (SELECT g, coalesce(bin_count, 1) AS bin_count, coalesce(score, 0) AS score
          FROM (SELECT DISTINCT g FROM observations) LEFT JOIN fitted USING (g))
"""


def compare_binning_methods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare fitted, equal-width and equal-frequency vibration bins at the same bin count."""
    finite_readings = read_readings(spark, sf_dir).filter(F.abs("vibration") < math.inf)
    return compare_methods(finite_readings, "vibration", "grade")


COMPARE_BINNING_METHODS_SQL = f"""
    {fit_sql(observations_sql("vibration", "grade", "isfinite(vibration)"))},
    ordered AS (
        SELECT g, list(v ORDER BY v) AS vs FROM observations WHERE y IS NOT NULL GROUP BY g),
    methods AS (
        SELECT g, bin_count, len(vs) AS total,
               unnest(['fitted', 'equal_width', 'equal_frequency']) AS method,
               unnest([fitted.cuts,
                       [minimum + i * (maximum - minimum) / bin_count FOR i IN range(1, bin_count)],
                       [vs[ceil(i * len(vs) / bin_count)::BIGINT] FOR i IN range(1, bin_count)]
               ]) AS cuts
        FROM fitted JOIN ordered USING (g))
    SELECT method, bin_count,
           list_reduce(list(term ORDER BY bin_id), lambda a, b: a + b) / bin_count AS score,
           sum(top_count) / total AS purity
    FROM (SELECT method, bin_count, total, bin_id, max(n) AS top_count, {term_sql("n")} AS term
          FROM (SELECT method, bin_count, total, {bin_sql("v")} AS bin_id, y, sum(n) AS n
                FROM entries JOIN methods USING (g) GROUP BY ALL)
          GROUP BY ALL)
    GROUP BY method, bin_count, total
"""


def bin_drift_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report monthly row share and grade agreement of temperature bins fitted before April 2025."""
    readings = read_readings(spark, sf_dir).filter(col("taken_at").isNotNull())
    training_readings = readings.filter(taken_before("2025-04-01"))
    model = MajorityClassifier.train(training_readings, "temperature", "grade")
    month = trunc(col("taken_at").cast("date"), "month")
    return model.drift(readings, month).withColumnRenamed("period", "month_start")


BIN_DRIFT_BY_MONTH_SQL = f"""
    {fit_sql(observations_sql("temperature", "grade", "taken_at < '2025-04-01'"))}
    SELECT month_start, bin_id, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
           count(*) FILTER (grade = top_class) / count(*) AS agreement
    FROM (SELECT date_trunc('month', taken_at)::DATE AS month_start, grade,
                 {bin_sql("temperature")} AS bin_id
          FROM readings JOIN fitted ON g = 0 WHERE taken_at IS NOT NULL AND grade IS NOT NULL)
    JOIN bins USING (bin_id) GROUP BY month_start, bin_id
"""


def bootstrap_cut_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how each temperature cut varies across 50 bootstrap samples of graded readings."""
    return cut_stability(
        read_readings(spark, sf_dir), "temperature", "grade", resamples=50
    )
