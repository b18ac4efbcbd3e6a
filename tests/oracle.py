"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from classbins import jobs


class Job(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def discover_jobs() -> dict[str, Job]:
    """Return each ``(spark, sf_dir)`` function in the jobs package with its SQL, if any."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]:
                jobs_by_name[name] = Job(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return jobs_by_name


def run_query(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables (files or directories) in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_path in data_dir.glob("*.parquet"):
            pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{pattern}'")
        return conn.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null() == expected_col.is_null(), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col == expected_col, field.name
