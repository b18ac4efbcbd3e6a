"""Per-device temperature binning. The device key has high cardinality and one hot key."""

from pyspark.sql import DataFrame, SparkSession

from classbins.fitting.columns import discretize_by
from classbins.jobs.duckdb_sql import bin_sql, observations_sql, fit_sql, term_sql
from classbins.jobs.tables import read_readings, read_table
from classbins.operators import boundaries

DEVICE_KEYS = ["device_id"]


def cut_point_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's manually defined boundaries, sorted and numbered."""
    return boundaries.cut_point_table(
        read_table(spark, sf_dir, "device_bounds"), DEVICE_KEYS
    )


CUT_POINT_TABLE_SQL = """
    SELECT device_id,
           row_number() OVER (PARTITION BY device_id ORDER BY cut_point)::INT - 1 AS cut_id,
           cut_point
    FROM device_bounds WHERE NOT isnan(cut_point)
"""


def interval_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's manually defined boundaries as numbered intervals."""
    return boundaries.interval_table(
        read_table(spark, sf_dir, "device_bounds"), DEVICE_KEYS
    )


INTERVAL_TABLE_SQL = f"""
    SELECT device_id, cut_id AS bin_id,
           lag(cut_point) OVER (PARTITION BY device_id ORDER BY cut_id) AS lo, cut_point AS hi
    FROM ({CUT_POINT_TABLE_SQL}) QUALIFY cut_id > 0
"""


def assign_bins_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin temperatures using each device's manual boundaries; ``status`` explains null bins."""
    readings = read_readings(spark, sf_dir)
    bounds = read_table(spark, sf_dir, "device_bounds")
    binned = boundaries.assign_bins_by_key(readings, "temperature", bounds, DEVICE_KEYS)
    return binned.select("reading_id", "device_id", "bin_id", "status")


_BOUNDS_CTE = """
    WITH bounds AS (
        SELECT device_id, list(cut_point ORDER BY cut_point)[2:-2] AS cuts,
               min(cut_point) AS minimum, max(cut_point) AS maximum
        FROM device_bounds WHERE NOT isnan(cut_point) GROUP BY device_id HAVING count(*) >= 2)
"""
ASSIGN_BINS_PER_DEVICE_SQL = f"""
    {_BOUNDS_CTE}
    SELECT reading_id, device_id,
           if(temperature <= maximum, {bin_sql("temperature")}, NULL) AS bin_id,
           CASE WHEN cuts IS NULL THEN 'no_bounds' WHEN temperature IS NULL THEN 'missing'
                WHEN temperature > maximum THEN 'above' WHEN temperature < minimum THEN 'below'
                ELSE 'inside' END AS status
    FROM readings LEFT JOIN bounds USING (device_id)
"""


def score_device_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how well each device's manual boundaries separate the grades of its readings."""
    readings = read_readings(spark, sf_dir)
    bounds = read_table(spark, sf_dir, "device_bounds")
    return boundaries.score_by_key(
        readings, "temperature", "grade", bounds, DEVICE_KEYS
    )


SCORE_DEVICE_BOUNDS_SQL = f"""
    {_BOUNDS_CTE},
    tallied AS (
        SELECT device_id, {bin_sql("temperature")} AS bin_id, grade, count(*) AS n
        FROM readings JOIN bounds USING (device_id)
        WHERE grade IS NOT NULL AND temperature <= maximum GROUP BY ALL)
    SELECT device_id, len(cuts)::INT + 1 AS bin_count, coalesce(sum(rows), 0)::BIGINT AS row_count,
           coalesce(sum(term), 0) / bin_count AS score
    FROM bounds LEFT JOIN (
        SELECT device_id, bin_id, sum(n) AS rows, {term_sql("n")} AS term FROM tallied GROUP BY ALL
    ) USING (device_id)
    GROUP BY device_id, cuts
"""


def discretize_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit temperature bins by grade for each device and apply them to that device's readings."""
    binned = discretize_by(
        read_readings(spark, sf_dir), "temperature", "grade", DEVICE_KEYS
    )
    return binned.select("reading_id", "device_id", "bin_count", "bin_id")


DISCRETIZE_PER_DEVICE_SQL = f"""
    {fit_sql(observations_sql("temperature", "grade", group="device_id"))}
    SELECT reading_id, device_id, bin_count, {bin_sql("temperature")} AS bin_id
    FROM readings LEFT JOIN fitted ON g = device_id
"""
