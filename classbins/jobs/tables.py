"""Readers for the device fleet's input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from classbins.sources.parquet import read_and_repartition

MEASURES = (
    "temperature",
    "vibration",
    "pressure",
    "load_pct",
    "humidity",
    "wear",
    "cycles",
    "relay",
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read table ``name`` from ``data_dir``. Set ``spread`` to repartition for CPU-heavy jobs."""
    path = f"{data_dir}/{name}.parquet"
    return read_and_repartition(spark, path) if spread else spark.read.parquet(path)


def read_readings(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    """Read the sensor readings: one row per delivery, with measures and several label columns."""
    return read_table(spark, data_dir, "readings", spread=spread)


def taken_before(cutoff_date: str) -> Column:
    """Return whether ``taken_at`` is before the start of ``cutoff_date``; null if it is null."""
    return col("taken_at") < lit(cutoff_date).cast("timestamp_ntz")
