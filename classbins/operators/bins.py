"""Assign bins from known boundaries and compute per-bin statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from classbins.functions.bins import AboveRangePolicy, NanPolicy, bin_number
from classbins.functions.scores import term
from classbins.functions.sql import double_array_sql
from classbins.operators.observations import row_count_sql


def assign_bins(
    table: DataFrame,
    feature: str,
    boundaries: Sequence[float],
    *,
    above: AboveRangePolicy = "error",
    nan: NanPolicy = "error",
) -> DataFrame:
    """Replace ``feature`` with its bin number. This is a plain projection, so it works on streams.

    By default the job fails on NaN and on values above the last boundary; see
    :func:`~classbins.functions.bins.bin_number`.
    """
    return table.withColumn(
        feature, bin_number(feature, boundaries, above=above, nan=nan)
    )


def with_bin_edges(table: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    """Add ``lo`` and ``hi``, the boundaries of each row's ``bin_id``."""
    edges_sql = double_array_sql(boundaries)
    return table.selectExpr(
        "*", f"{edges_sql}[bin_id - 1] AS lo", f"{edges_sql}[bin_id] AS hi"
    )


def count_by_bin_and_label(
    observations_df: DataFrame, bin_keys: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` for each observed combination of bin and ``label``."""
    row_count = expr(f"sum({row_count_sql(observations_df)}) AS row_count")
    return observations_df.groupBy(*bin_keys, "label").agg(row_count)


def aggregate_bin_terms(
    counts_df: DataFrame, bin_keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute ``row_count``, ``top_count``, ``term`` and any SQL ``extra_aggs`` for each bin.

    ``counts_df`` must have one row per bin and class.
    """
    base_aggs = (
        "sum(row_count) AS row_count",
        "max(row_count) AS top_count",
        f"{term('max(row_count)', 'sum(row_count)')} AS term",
    )
    return counts_df.groupBy(*bin_keys).agg(*map(expr, [*base_aggs, *extra_aggs]))
