"""Class label indexing, per-class counts and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from classbins.plans.joins import LookupTable
from classbins.plans.limits import INLINE_CLASSES
from classbins.plans.ordering import number_rows


@dataclass(frozen=True)
class ClassBlocks:
    """Splits class counts into blocks of ``width`` classes to limit the expressions in a plan."""

    classes: int
    width: int

    @classmethod
    def of(cls, table: DataFrame, classes: int) -> Self:
        """Size the blocks for the given number of classes, using the session limit of ``table``."""
        return cls(classes, max(1, min(classes, INLINE_CLASSES.of(table.sparkSession))))

    def spread(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per block and make ``class_idx`` relative to that block.

        The added ``block`` column holds the index of the block's first class.
        """
        if self.classes <= self.width:
            return table.withColumn("block", lit(0))
        block_offsets = F.expr(
            f"explode(sequence(0, {self.classes - 1}, {self.width}))"
        )
        exploded = table.withColumn("block", block_offsets)
        return exploded.withColumn("class_idx", F.expr("class_idx - block"))

    def sums(self, count_expr: str = "row_count") -> list[str]:
        """Return SQL row counts over :meth:`spread` output, one per class in a block (0 if absent)."""
        return [
            f"sum(if(class_idx = {idx}, {count_expr}, 0))" for idx in range(self.width)
        ]

    def gather(self, table: DataFrame, *array_cols: str) -> DataFrame:
        """Concatenate each of ``array_cols`` in ``block`` order, grouping by all other columns."""
        group_cols, array_exprs = table.drop("block", *array_cols).columns, list(
            array_cols
        )
        if self.classes > self.width:
            sorted_blocks = sort_array(collect_list(struct("block", *array_cols)))
            table = table.groupBy(*group_cols).agg(sorted_blocks.alias("blocks"))
            array_exprs = [f"flatten(blocks.{name})" for name in array_cols]
        slices = [
            f"slice({expr}, 1, {self.classes}) AS {name}"
            for expr, name in zip(array_exprs, array_cols)
        ]
        return table.select(*group_cols, *map(F.expr, slices))


@dataclass(frozen=True)
class ClassDictionary:
    """Maps each ``label`` to its ``class_idx``, in ascending label order, and its ``class_rows``.

    Small dictionaries are inlined as an array literal. Larger ones are joined as a lookup table.
    """

    count: int
    entries: Column | LookupTable

    @classmethod
    def of(cls, observations: DataFrame) -> Self:
        """Build the dictionary from the ``label`` column."""
        return cls.of_counts(
            observations.groupBy("label").agg(F.count("*").alias("row_count"))
        )

    @classmethod
    def of_counts(cls, label_counts: DataFrame) -> Self:
        """Build the dictionary from a table with one ``row_count`` per ``label``."""
        classes = label_counts.filter("label IS NOT NULL").selectExpr(
            "label", "row_count AS class_rows"
        )
        limit = INLINE_CLASSES.of(label_counts.sparkSession)
        first_rows = classes.orderBy("label").take(limit + 1)
        if len(first_rows) > limit:
            indexed, count = number_rows(classes, ["label"], "class_idx")
            return cls(
                count,
                LookupTable.of(
                    indexed.withColumn("class_idx", F.expr("int(class_idx)"))
                ),
            )
        entries = arrays_zip(
            class_array(classes, [row.label for row in first_rows]).alias("label"),
            lit([row.class_rows for row in first_rows])
            .cast("array<bigint>")
            .alias("class_rows"),
            lit(list(range(len(first_rows)))).cast("array<int>").alias("class_idx"),
        )
        return cls(len(first_rows), entries)

    def with_idx(self, table: DataFrame) -> DataFrame:
        """Add the ``class_idx`` of each row's ``label``."""
        if isinstance(self.entries, LookupTable):
            return self.entries.join(table, ["label"], "left").drop("class_rows")
        position = array_position(self.entries["label"], table["label"])
        return table.withColumn("class_idx", position.cast("int") - 1)

    def with_label(self, table: DataFrame) -> DataFrame:
        """Add the ``label`` and ``class_rows`` of each row's ``class_idx``."""
        if isinstance(self.entries, LookupTable):
            return self.entries.join(table, ["class_idx"])
        class_cols = {
            name: self.entries[name][col("class_idx")]
            for name in ("label", "class_rows")
        }
        return table.withColumns(class_cols)

    def for_each(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per class, adding ``class_idx``, ``label`` and ``class_rows``."""
        class_indices = F.expr(
            f"explode(slice(sequence(0, {self.count}), 1, {self.count}))"
        )
        return self.with_label(table.withColumn("class_idx", class_indices))


def class_sizes(observations: DataFrame) -> dict[Any, int]:
    """Collect the row count per label, sorted by label, for models that list their classes."""
    label_counts = observations.filter("label IS NOT NULL").groupBy("label").count()
    return dict(sorted(label_counts.collect()))


def class_array(observations: DataFrame, labels: Sequence[Any]) -> Column:
    """Return ``labels`` as an array literal whose element type matches the ``label`` column."""
    return lit(list(labels)).cast(ArrayType(observations.schema["label"].dataType))


def label_index(observations: DataFrame) -> DataFrame:
    """Return each ``label`` with its ascending, zero-based ``class_idx`` and ``class_count``."""
    classes = ClassDictionary.of(observations)
    class_indices = observations.sparkSession.range(classes.count).selectExpr(
        "int(id) AS class_idx"
    )
    class_count = lit(classes.count).alias("class_count")
    return classes.with_label(class_indices).select("label", "class_idx", class_count)


def with_one_hot(observations: DataFrame) -> DataFrame:
    """Add a ``one_hot`` array that encodes the label, with classes in ascending order.

    The array is null when the label is null.
    """
    classes = ClassDictionary.of(observations)
    trailing_zeros = f"{classes.count - 1} - class_idx"
    one_hot = F.expr(
        f"concat(array_repeat(0, class_idx), array(1), array_repeat(0, {trailing_zeros}))"
    )
    return (
        classes.with_idx(observations).withColumn("one_hot", one_hot).drop("class_idx")
    )
