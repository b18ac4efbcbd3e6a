"""DataFrame and Column helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from classbins.functions.values import named
from classbins.plans.fences import with_pushdown_barrier

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(col_name).cast("string"), lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build the composite key (ID, text hash) used to identify and sort documents."""
    return struct(
        named(id_col).cast("long").alias("id"),
        F.hash(text_or_empty(text_col)).alias("variant"),
    )


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the document key as ``doc`` and the text as ``text``."""
    return docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add columns derived from an expensive ``expr``, evaluated once regardless of later steps."""
    temp_col = _temp_column_name()
    return (
        with_pushdown_barrier(df, temp_col, expr)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an input that scales with the corpus is never broadcast."""
    return df.hint("merge")


def join_findings(
    docs: DataFrame,
    join_key: Column,
    findings: DataFrame,
    build_columns: ColumnsBuilder,
) -> DataFrame:
    """Left join ``findings`` on ``doc`` and add columns built from the match (null if none)."""
    temp_col = _temp_column_name()
    finding = col(temp_col)
    finding_structs = disable_broadcast(findings.select(struct("*").alias(temp_col)))
    joined = docs.join(finding_structs, finding["doc"] == join_key, "left")
    return joined.withColumns(dict(build_columns(finding))).drop(temp_col)


def anti_join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame
) -> DataFrame:
    """Return the documents whose ``join_key`` matches no ``doc`` in ``findings``."""
    temp_col = _temp_column_name()
    return docs.join(
        disable_broadcast(findings.select("doc").toDF(temp_col)),
        col(temp_col) == join_key,
        "anti",
    )


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no downstream operator relies on the partitioning. Barriers before and after the
    join therefore hide the partitioning from the planner.
    """
    joined = df.join(with_pushdown_barrier(agg_df, keys[0], keys[0]), list(keys), how)
    return with_pushdown_barrier(joined, keys[0], keys[0])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
