"""The result of a fit."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, StructType

from classbins.functions.bins import BIN_COUNT_EXPR, INTERVALS_EXPR
from classbins.operators.bins import aggregate_bin_terms
from classbins.plans.storage import store


def result_schema(
    groups_df: DataFrame, carried: Sequence[str], label_type: DataType
) -> StructType:
    """Build a schema of the ``carried`` columns of ``groups_df`` followed by the search results."""
    step_type = (
        StructType()
        .add("cut_point", "double")
        .add("score", "double")
        .add("accepted", "boolean")
    )
    class_count_type = (
        StructType()
        .add("bin_id", "integer")
        .add("label", label_type)
        .add("row_count", "long")
    )
    return (
        StructType([groups_df.schema[name] for name in carried])
        .add("start_score", "double")
        .add("score", "double")
        .add("trace", ArrayType(step_type))
        .add("tallies", ArrayType(class_count_type))
    )


@dataclass(frozen=True)
class Binning:
    """The fitted bins of any number of groups.

    ``table`` has one row per group: its keys, ``boundaries``, ``start_score``, final ``score``,
    search ``trace`` and ``tallies`` (row counts per bin and class). The methods return flattened
    views of it, each starting with the key columns.
    """

    table: DataFrame
    keys: Sequence[str]

    def stored(self) -> Self:
        """Return a materialized copy, which avoids recomputation when using multiple views."""
        return replace(self, table=store(self.table).table)

    def view(self, *exprs: str) -> DataFrame:
        """Select the key columns and the given SQL expressions from ``table``."""
        return self.table.select(*self.keys, *map(expr, exprs))

    def cut_points(self) -> DataFrame:
        """Return the minimum, cuts and maximum as ``cut_point`` rows with a 0-based ``cut_id``."""
        return self.view("posexplode(boundaries) AS (cut_id, cut_point)")

    def intervals(self) -> DataFrame:
        """Return each bin's 1-based ``bin_id`` and its ``lo`` and ``hi`` edges."""
        return self.view(f"inline({INTERVALS_EXPR})")

    def summary(self) -> DataFrame:
        """Return each group's ``bin_count`` and ``score``. Groups with no cuts score 0."""
        return self.view(f"{BIN_COUNT_EXPR} AS bin_count", "score")

    def trace(self) -> DataFrame:
        """Return the best ``cut_point``, its ``score`` and ``accepted`` per 1-based ``round_no``."""
        steps_df = self.view("posexplode(trace) AS (position, step)")
        return steps_df.select(*self.keys, expr("position + 1 AS round_no"), "step.*")

    def bins(self) -> DataFrame:
        """Return the intervals with ``row_count``, ``top_count``, ``term`` and ``class_count``.

        ``top_class`` is the bin's most frequent class, the smallest on ties.
        """
        counts_df = self.view("boundaries", "inline(tallies)").withColumns(
            {"lo": expr("boundaries[bin_id - 1]"), "hi": expr("boundaries[bin_id]")}
        )
        return aggregate_bin_terms(
            counts_df,
            [*self.keys, "bin_id", "lo", "hi"],
            "int(count(*)) AS class_count",
            "min_by(label, struct(-row_count, label)) AS top_class",
        )
