"""Convert tables to *observations*, the common input schema for counting and fitting.

Observations have a ``value`` (double), a ``label`` (the class, of any type) and an optional
``row_count`` (a frequency weight). Every other column is a grouping *key*. Rows with equal keys
form a *group* that is binned independently, such as a feature, a feature at one site or a vector
dimension.
"""

from collections.abc import Mapping, Sequence
from enum import StrEnum
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit, posexplode, stack

from classbins.functions.sql import quoted
from classbins.functions.values import Classes, class_label, feature_value, named

_NON_KEY_COLUMNS = ("value", "label", "row_count")


class Nulls(StrEnum):
    """How null feature values and labels are handled during fitting."""

    SKIP = "skip"
    ZERO = "zero"


def key_columns(observations: DataFrame) -> list[str]:
    """Return the grouping key columns of ``observations``."""
    return [name for name in observations.columns if name not in _NON_KEY_COLUMNS]


def row_count_sql(observations: DataFrame) -> str:
    """Return SQL for each observation's weight: ``row_count`` if present, otherwise 1."""
    return "row_count" if "row_count" in observations.columns else "1"


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Drop observations with a null key, a null label, or a null or NaN value."""
    required_cols = [*key_columns(observations), "value", "label"]
    all_not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols)
    return observations.filter(f"{all_not_null} AND NOT isnan(value)")


def unpivot_features(
    table: DataFrame, features: Sequence[str], keep: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``features`` to long format: the ``keep`` columns, ``feature_no`` and ``value``.

    ``feature_no`` is the index in ``features``. Grouping and joining by index is much faster than
    by name; :func:`with_feature_names` restores the names after aggregation.
    """
    if not features or len(set(features)) < len(features):
        raise ValueError(
            f"Name at least one feature, and each only once: {list(features)}"
        )
    passthrough_cols = [column.alias(name) for name, column in keep.items()]
    values = [feature_value(table, name) for name in features]
    if len(values) == 1:
        return table.select(
            *passthrough_cols, expr("0 AS feature_no"), values[0].alias("value")
        )
    return table.select(
        *passthrough_cols, stack_columns(values).alias("feature_no", "value")
    )


def stack_columns(columns: Sequence[Column]) -> Column:
    """Return a ``stack`` expression that generates one (position, value) row per column."""
    positions = map(lit, range(len(columns)))
    return stack(lit(len(columns)), *chain(*zip(positions, columns, strict=True)))


def feature_index_table(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature_no``, so reports can include features with no valid rows."""
    indices = table.sparkSession.range(len(features), numPartitions=1)
    return indices.selectExpr("int(id) AS feature_no")


def with_feature_names(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with a ``feature`` name column."""
    feature_name = get(lit(list(features)), "feature_no")
    return table.withColumn("feature_no", feature_name).withColumnRenamed(
        "feature_no", "feature"
    )


def from_columns(
    table: DataFrame,
    features: Sequence[str],
    label_col: str,
    *,
    by: Sequence[str] = (),
    classes: Classes = Classes.AUTO,
    nulls: Nulls = Nulls.SKIP,
) -> DataFrame:
    """Build observations from scalar columns, keyed by the ``by`` columns and ``feature_no``."""
    if conflicting_cols := {*_NON_KEY_COLUMNS, "feature", "feature_no"} & set(by):
        raise ValueError(
            f"Rename the segment columns {sorted(conflicting_cols)}: those names are taken"
        )
    keep = {name: named(name) for name in by} | {
        "label": class_label(table, label_col, classes)
    }
    observations = unpivot_features(table, features, keep)
    if Nulls(nulls) is Nulls.ZERO:
        observations = observations.withColumns(
            {
                name: coalesce(name, lit(0).cast(observations.schema[name].dataType))
                for name in ("value", "label")
            }
        )
    return filter_valid_observations(observations)


def from_histograms(
    table: DataFrame, keys: Sequence[str], value_col: str, counts_col: str
) -> DataFrame:
    """Build observations from histograms, where ``counts_col[i]`` is the count for class ``i``."""
    return table.select(
        *keys,
        feature_value(table, value_col).alias("value"),
        posexplode(named(counts_col)).alias("label", "row_count"),
    ).filter("row_count > 0")


def project_cast(
    table: DataFrame, feature_col: str, label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, ``value`` (double) and ``label`` (int). Failed casts produce null."""
    return table.select(
        *keep,
        feature_value(table, feature_col).alias("value"),
        class_label(table, label_col, Classes.WHOLE).alias("label"),
    )


def interval_filter(
    table: DataFrame, feature_col: str, lo: float, hi: float
) -> DataFrame:
    """Filter to ``lo < feature_col <= hi``. The column is not cast, to allow predicate pushdown."""
    return table.filter((named(feature_col) > lo) & (named(feature_col) <= hi))
