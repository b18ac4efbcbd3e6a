"""Jobs that assign bin numbers to readings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from classbins.fitting import columns
from classbins.functions.bins import range_status
from classbins.jobs.duckdb_sql import bin_sql, observations_sql, fit_sql
from classbins.jobs.fits import MEASURES_FIT_CTE
from classbins.jobs.tables import MEASURES, read_readings, taken_before
from classbins.ml.estimators import ColumnBinner, ColumnBinnerModel
from classbins.operators import bins
from classbins.operators.observations import Nulls
from classbins.plans.storage import new_shared_path

TEMPERATURE_BOUNDARIES = (0, 0, 8.5, 33, 61.75, 85, math.inf)


def discretize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit temperature bins with grade as the label and replace temperature with its bin number."""
    return columns.discretize(
        read_readings(spark, sf_dir), "temperature", "grade"
    ).table


DISCRETIZE_SQL = f"""
    {fit_sql(observations_sql("temperature", "grade"))}
    SELECT * EXCLUDE (cuts) REPLACE ({bin_sql("temperature")} AS temperature)
    FROM (SELECT *, (SELECT cuts FROM fitted) AS cuts FROM readings)
"""


def discretize_nulls_as_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's load bin, treating null loads and grades as 0 during fitting."""
    result = columns.discretize(
        read_readings(spark, sf_dir), "load_pct", "grade", nulls=Nulls.ZERO
    )
    bin_ids_df = result.table.select("reading_id", col("load_pct").alias("bin_id"))
    return bins.with_bin_edges(bin_ids_df, result.boundaries)


DISCRETIZE_NULLS_AS_ZERO_SQL = f"""
    {fit_sql(observations_sql("coalesce(load_pct, 0)", "coalesce(grade, 0)"))}
    SELECT reading_id, {bin_sql("load_pct::DOUBLE")} AS bin_id,
           boundaries[bin_id] AS lo, boundaries[bin_id + 1] AS hi
    FROM readings LEFT JOIN fitted ON g = 0
"""


def discretize_all_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin every measure with grade as the label, then write the binned readings and cut points."""
    output_path = new_shared_path(spark, "binned-readings")
    readings_df = read_readings(spark, sf_dir, spread=True)
    binned_df, binning = columns.discretize_columns(readings_df, MEASURES, "grade")
    binning.cut_points().write.parquet(f"{output_path}/cut_points")
    binned_df.write.parquet(f"{output_path}/readings")
    reloaded_df = spark.read.schema(binned_df.schema).parquet(f"{output_path}/readings")
    return reloaded_df.select("reading_id", *MEASURES, "grade")


_BINNED_MEASURES_SQL = ", ".join(
    f"""(SELECT {bin_sql(f"r.{name}::DOUBLE")}
         FROM (SELECT coalesce(max(cuts), []) AS cuts FROM fitted WHERE g = '{name}')) AS {name}"""
    for name in MEASURES
)
DISCRETIZE_ALL_COLUMNS_SQL = f"""
    {MEASURES_FIT_CTE}
    SELECT reading_id, {_BINNED_MEASURES_SQL}, grade FROM readings r
"""


def assign_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each reading's temperature with its bin number, using the fleet's fixed boundaries."""
    binned_df = bins.assign_bins(
        read_readings(spark, sf_dir), "temperature", TEMPERATURE_BOUNDARIES
    )
    return binned_df.select("reading_id", "device_id", "temperature", "grade")


ASSIGN_BINS_SQL = f"""
    SELECT reading_id, device_id, {bin_sql("r.temperature")} AS temperature, grade
    FROM (SELECT *, [0, 8.5, 33, 61.75, 85]::DOUBLE[] AS cuts FROM readings) r
"""


def apply_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit temperature bins through September 2025, save and reload the model, and bin the rest.

    ``status`` flags temperatures outside the fitted range. Values above the range get a null bin.
    """
    readings_df = read_readings(spark, sf_dir)
    model_path = new_shared_path(spark, "temperature-model")
    is_train = taken_before("2025-10-01")
    binner = ColumnBinner(
        inputCols=["temperature"],
        outputCols=["bin_id"],
        labelCol="grade",
        above="null",
        nan="null",
    )
    binner.fit(readings_df.filter(is_train)).save(model_path)

    model = ColumnBinnerModel.load(model_path)
    minimum, *_, maximum = model.getBoundaries()["temperature"]
    status = range_status(col("temperature"), minimum, maximum)
    holdout_df = readings_df.filter(~is_train | isnull("taken_at"))
    return model.transform(holdout_df).select(
        "reading_id", "bin_id", status.alias("status")
    )


APPLY_SAVED_MODEL_SQL = f"""
    {fit_sql(observations_sql("temperature", "grade", "taken_at < '2025-10-01'"))}
    SELECT reading_id, if(temperature <= maximum, {bin_sql("temperature")}, NULL) AS bin_id,
           CASE WHEN temperature IS NULL THEN 'missing' WHEN temperature > maximum THEN 'above'
                WHEN temperature < minimum THEN 'below' ELSE 'inside' END AS status
    FROM readings LEFT JOIN fitted ON g = 0 WHERE taken_at >= '2025-10-01' OR taken_at IS NULL
"""
