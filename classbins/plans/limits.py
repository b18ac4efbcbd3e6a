"""Size limits that can be overridden in the Spark session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A default size limit and the Spark config key that overrides it."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# These thresholds select between equivalent query plans and do not affect results.
TASK_ENTRIES = Limit("spark.classbins.taskEntries", 250_000)
TASK_BYTES = Limit("spark.classbins.taskBytes", 24 * 1024 * 1024)
BROADCAST_BYTES = Limit("spark.classbins.broadcastBytes", 32 * 1024 * 1024)
COLUMNAR_BYTES = Limit("spark.classbins.columnarBytes", 32 * 1024 * 1024)
PAGE_BOUNDARIES = Limit("spark.classbins.pageBoundaries", 256)
INLINE_CLASSES = Limit("spark.classbins.inlineClasses", 64)
