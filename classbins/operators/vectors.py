"""Convert dense or sparse labelled vectors to observations keyed by ``dimension``.

Elements are rounded to 32-bit floats and every distinct label is a class. Elements that a vector
does not store are implicit zeros. They are counted by subtraction, so the cost scales with the
number of stored entries rather than rows times width.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    xxhash64,
)

from classbins.functions.values import Classes, as_double, class_label
from classbins.functions.vectors import vector_parts
from classbins.operators.classes import ClassDictionary
from classbins.operators.frequencies import build_histograms
from classbins.plans.ordering import number_rows
from classbins.plans.storage import store


def explode_vectors(
    table: DataFrame, vector_col: str, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per stored entry: ``keep``, zero-based ``dimension`` and float ``value``."""
    _, indices, values = vector_parts(table, vector_col)
    exploded = table.select("*", posexplode(values).alias("_index", "_entry"))
    dimension = col("_index")
    if indices is not None:
        dimension = coalesce(get(indices, dimension), dimension)
    value = col("_entry").cast("float")
    return exploded.select(*keep, dimension.alias("dimension"), value.alias("value"))


def class_distribution(table: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Return the ``row_count`` per ``label`` for rows with a non-null vector."""
    return (
        _rows_and_width(table, vector_col, label_col)
        .dropna(subset="label")
        .drop("width")
    )


def stored_observations(table: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Build observations from the stored entries of labelled vectors, including nulls and NaNs."""
    label = class_label(table, label_col, Classes.EXACT).alias("label")
    entries = explode_vectors(table, vector_col, [label]).filter("label IS NOT NULL")
    return entries.withColumn("value", expr(as_double("value")))


def feature_cardinality(
    table: DataFrame, vector_col: str, precision_bits: int = 14
) -> DataFrame:
    """Return the count, min, max and approximate distinct count of stored values per dimension.

    The estimate has a standard error of about ``2 ** (-precision_bits / 2)``, under 1% by default.
    HyperLogLog sketches are shuffled instead of the values.
    """
    entries = (
        explode_vectors(table, vector_col)
        .dropna()
        .withColumn("value", expr("value + 0F"))
    )
    sketch = hll_sketch_agg(xxhash64("value"), precision_bits)
    return entries.groupBy("dimension").agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        hll_sketch_estimate(sketch).alias("approx_distinct"),
    )


@dataclass(frozen=True)
class LabelledVectors:
    """The stored entries of labelled vectors, with their maximum ``width`` and class dictionary."""

    stored: DataFrame
    width: int
    classes: ClassDictionary

    @classmethod
    def of(
        cls,
        table: DataFrame,
        vector_col: str,
        label_col: str,
        num_dimensions: int | None = None,
    ) -> Self:
        """Build from the first ``num_dimensions`` dimensions of ``vector_col`` (all by default)."""
        class_stats = store(
            _rows_and_width(table, vector_col, label_col), width="max(width)"
        )
        classes = ClassDictionary.of_counts(class_stats.table)
        entries = stored_observations(table, vector_col, label_col)
        if num_dimensions is None:
            return cls(entries, class_stats.figures["width"] or 0, classes)
        return cls(
            entries.filter(col("dimension") < num_dimensions), num_dimensions, classes
        )

    def implicit_zero_counts(self) -> DataFrame:
        """Count the rows with no stored entry per ``dimension`` and ``label`` as ``zero_count``."""
        decrements = self.stored.withColumn("row_count", lit(-1))
        return (
            decrements.unionByName(self._all_zero())
            .groupBy("dimension", "label")
            .agg(F.sum("row_count").alias("zero_count"))
            .filter(col("zero_count") > 0)
        )

    def observations(self) -> DataFrame:
        """Return observations for all elements, including implicit zeros.

        Every row is first counted as a zero in every dimension. Each stored entry then emits its
        own value, plus a zero with a ``row_count`` of -1 to offset that initial count.
        """
        stack_expr = "stack(2, value, 1, 0D, -1) AS (value, row_count)"
        adjustments = self.stored.selectExpr("dimension", "label", stack_expr)
        return adjustments.unionByName(self._all_zero())

    def sorted_distinct_values(self) -> DataFrame:
        """Return class ``counts`` per ``dimension`` and ``value``, numbered in order by ``seq_no``."""
        histograms = build_histograms(self.observations(), self.classes)
        indexed, _ = number_rows(histograms, ["dimension", "value"], "position")
        return indexed.selectExpr(
            "position + 1 AS seq_no", "dimension", "value", "counts"
        )

    def _all_zero(self) -> DataFrame:
        dimensions = self.stored.sparkSession.range(self.width).selectExpr(
            "int(id) AS dimension"
        )
        return self.classes.for_each(dimensions).selectExpr(
            "dimension", "0D AS value", "label", "class_rows AS row_count"
        )


def _rows_and_width(table: DataFrame, vector_col: str, label_col: str) -> DataFrame:
    """Return the vector count and maximum width per label, including the null label."""
    width = vector_parts(table, vector_col).width
    return (
        table.filter(width.isNotNull())
        .groupBy(class_label(table, label_col, Classes.EXACT).alias("label"))
        .agg(count("*").alias("row_count"), F.max(width).alias("width"))
    )
