"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from classbins.sources import files

_SETTING = "spark.checkpoint.dir"

# Applied during writes: clean up shuffle files on completion instead of waiting for garbage
# collection, and keep Arrow batches small because they use off-heap executor memory.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Directories written by `store` in each active `scratch` block, outermost block first.
_WRITTEN: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


@dataclass(frozen=True)
class MaterializedTable:
    """A table with truncated lineage and the metrics collected while writing it."""

    table: DataFrame
    rows: int
    figures: Mapping[str, Any]


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"Set {_SETTING} to a folder that all executors can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="classbins-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def collect_metrics(table: DataFrame, **metric_exprs: str) -> MaterializedTable:
    """Compute the same metrics as :func:`store` for an already materialized table."""
    metrics = table.select(_metric_aggregates(metric_exprs)).first().asDict()
    return MaterializedTable(table, metrics.pop("rows"), metrics)


def store(
    table: DataFrame, *, columnar: bool = False, **metric_exprs: str
) -> MaterializedTable:
    """Checkpoint ``table``, computing its row count and the given SQL aggregates in the same pass.

    With ``columnar=True``, write Parquet instead, which has more startup overhead but is smaller
    and several times faster to scan. The directory is deleted when the application exits. Tables
    stored inside a :func:`scratch` block always use Parquet.
    """
    observation = Observation()
    observed_df = table.observe(observation, *_metric_aggregates(metric_exprs))
    materialized_df = (
        _as_parquet(observed_df)
        if columnar or _WRITTEN.get()
        else _as_checkpoint(observed_df)
    )
    metrics = observation.get
    return MaterializedTable(materialized_df, metrics.pop("rows"), metrics)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete tables stored in this block on exit, except those from :func:`materialize_result`."""
    temp_paths: list[str] = []
    try:
        with _blocks((*_WRITTEN.get(), temp_paths)):
            yield
    finally:
        for path in temp_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize_result(table: DataFrame) -> DataFrame:
    """Materialize ``table`` so it stays readable after the current :func:`scratch` block exits."""
    with _blocks(_WRITTEN.get()[:-1]):
        return _as_parquet(table)


@contextmanager
def _blocks(blocks: tuple[list[str], ...]) -> Iterator[None]:
    token = _WRITTEN.set(blocks)
    try:
        yield
    finally:
        _WRITTEN.reset(token)


def _as_checkpoint(table: DataFrame) -> DataFrame:
    spark = table.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return table.checkpoint()


def _as_parquet(table: DataFrame) -> DataFrame:
    spark = table.sparkSession
    path = new_shared_path(spark, "stored")
    if blocks := _WRITTEN.get():
        blocks[-1].append(path)
    with _temporary_conf_defaults(spark, _WRITE_SETTINGS):
        table.write.parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(table.schema).parquet(path)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config values for keys that are not already set on the session."""
    unset_keys = [key for key in values if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, values[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _metric_aggregates(metric_exprs: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **metric_exprs}.items()
    ]
