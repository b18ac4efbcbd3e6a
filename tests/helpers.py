"""Shared test helpers."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classbins.functions.sql import quoted
from classbins.plans.limits import (
    BROADCAST_BYTES,
    COLUMNAR_BYTES,
    INLINE_CLASSES,
    PAGE_BOUNDARIES,
    TASK_ENTRIES,
    Limit,
)

NAN = float("nan")
INF = float("inf")

# Limits low enough to force the large-data plans on small test inputs.
LARGE_PLAN_LIMITS = {
    TASK_ENTRIES: 0,
    BROADCAST_BYTES: 0,
    COLUMNAR_BYTES: 0,
    PAGE_BOUNDARIES: 3,
    INLINE_CLASSES: 2,
}


@contextmanager
def limits(spark: SparkSession, values: Mapping[Limit, int]) -> Iterator[None]:
    """Temporarily override size limits within a ``with`` block."""
    original_values = {limit: limit.of(spark) for limit in values}
    try:
        for limit, value in values.items():
            spark.conf.set(limit.setting, value)
        yield
    finally:
        for limit, value in original_values.items():
            spark.conf.set(limit.setting, value)


def table(spark: SparkSession, records: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame, using Arrow to avoid starting Python workers on every action."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(*map(quoted, selected_df.columns)).collect()
    ]


def make_labelled_df(spark: SparkSession, label_spec: str) -> DataFrame:
    """Create a DataFrame with a row ``(x=i, y=digit)`` per digit in the i-th word, counting from 1."""
    pairs = [
        (float(x), int(y))
        for x, labels in enumerate(label_spec.split(), 1)
        for y in labels
    ]
    return table(spark, pairs, "x double, y int")


def plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
