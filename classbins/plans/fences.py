"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(
    table: DataFrame, name: str, value: Column | str
) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference. A generator blocks this predicate pushdown, even if it yields a single row.
    """
    return table.withColumn(name, explode(array(value)))
