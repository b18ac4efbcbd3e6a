"""Read Parquet tables that have too few row groups to use the cluster's parallelism."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from classbins.plans.sizing import estimated_bytes

_SMALL_TABLE_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and repartition it if the scan would leave most cores idle.

    Each row group is read by a single task, so a medium-sized table may use only one or two tasks.
    Very small tables and tables with enough row groups are not shuffled.
    """
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    task_threshold = parallelism // 4
    if (
        not _SMALL_TABLE_BYTES < size_bytes <= task_threshold * _ROW_GROUP_BYTES
        or len(df.inputFiles()) > task_threshold
    ):
        return df
    num_nonempty_partitions = len(df.select(spark_partition_id()).distinct().collect())
    if num_nonempty_partitions > task_threshold:
        return df
    return df.repartition(min(parallelism, 4 * size_bytes // _SMALL_TABLE_BYTES))
