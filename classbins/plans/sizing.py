"""Low-cost size estimates for choosing between equivalent query plans."""

import struct
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from classbins.functions.sql import quoted
from classbins.plans.limits import TASK_BYTES
from classbins.sources import files

_MIN_ROWS_PER_TASK = 25_000
_MOST_ROWS_PER_TASK = 2_000_000
_MAX_SAMPLED_FILES = 256
_SKETCH_COUNTERS = 1_024
# A serialized count-min sketch begins with its version, total, depth, width and one hash seed.
_SKETCH_HEADER = struct.Struct(">iqiiq")


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without scanning the table."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses all cores, subject to minimum and maximum rows per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, row_count // _MOST_ROWS_PER_TASK)


@contextmanager
def tasks_by_input(table: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle partition counts to one per ``TASK_BYTES`` of input.

    An aggregation holds all of a task's groups in memory, both before and after the shuffle, and
    its task count is controlled only by configuration. Higher session settings are left unchanged.
    """
    spark = table.sparkSession
    num_tasks = _input_bytes(table) // max(1, TASK_BYTES.of(spark))
    leaf_parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    defaults = {
        "spark.sql.files.minPartitionNum": leaf_parallelism
        or spark.sparkContext.defaultParallelism,
        "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions"),
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    keys_to_override = [
        key for key in defaults if int(original_conf[key] or defaults[key]) < num_tasks
    ]
    try:
        for key in keys_to_override:
            spark.conf.set(key, num_tasks)
        yield
    finally:
        for key in keys_to_override:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _input_bytes(table: DataFrame) -> int:
    """Return the total input file size, extrapolating from a sample if there are many files."""
    paths = sorted(table.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    resolved_paths = [
        files.resolve_hadoop_path(table.sparkSession, unquote(path))
        for path in sampled_paths
    ]
    sampled_bytes = sum(fs.getFileStatus(path).getLen() for fs, path in resolved_paths)
    return sampled_bytes * len(paths) // max(1, len(sampled_paths))


def group_size_sketch(keys: Sequence[str]) -> str:
    """Return a SQL aggregate that builds a count-min sketch of depth 1 over the grouping keys."""
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    return f"count_min_sketch({key_hash}, {2 / _SKETCH_COUNTERS}D, 0.5D, 0)"


def largest_group_bound(sketch: bytes, row_count: int) -> int:
    """Return an upper bound on the largest group's row count.

    The bound holds because all rows in a group hash to the same counter. Falls back to
    ``row_count`` if the sketch has an unexpected layout.
    """
    if len(sketch) != _SKETCH_HEADER.size + 8 * _SKETCH_COUNTERS:
        return row_count
    counters = np.frombuffer(sketch, dtype=">i8", offset=_SKETCH_HEADER.size)
    header_is_valid = _SKETCH_HEADER.unpack_from(sketch)[:4] == (
        1,
        row_count,
        1,
        _SKETCH_COUNTERS,
    )
    return (
        int(counters.max())
        if header_is_valid and counters.sum() == row_count
        else row_count
    )
