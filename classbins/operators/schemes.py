"""Evaluate and refine *schemes*: named, user-defined binnings of a single column.

All schemes are processed in a single scan, and rows are pre-aggregated to counts per bin and class
before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, expr, lit, sort_array

from classbins.functions.bins import (
    BIN_COUNT_EXPR,
    CUTS_EXPR,
    INTERVALS_EXPR,
    count_below,
    with_count_below,
)
from classbins.functions.scores import SUM_OF_TERMS_EXPR, term
from classbins.functions.sql import quoted
from classbins.functions.values import class_label
from classbins.operators.bins import aggregate_bin_terms, count_by_bin_and_label
from classbins.operators.classes import ClassDictionary
from classbins.operators.frequencies import count_classes
from classbins.operators.observations import unpivot_features
from classbins.plans.joins import LookupTable


@dataclass(frozen=True)
class BinningSchemes:
    """Binning schemes materialized as a lookup table for joining to the data."""

    lookup: LookupTable

    @classmethod
    def of(cls, definitions: DataFrame) -> Self:
        """Build the lookup from a table with one row per scheme.

        ``scheme`` is a unique name, ``feature`` is the name of the column to bin and ``bounds`` is
        an array of two or more numbers in any order. Additional columns are passed through.
        """
        prepared = (
            definitions.withColumn("boundaries", sort_array("bounds"))
            .drop("bounds")
            .selectExpr(
                "*",
                "monotonically_increasing_id() AS scheme_id",
                f"{CUTS_EXPR} AS cuts",
                f"{BIN_COUNT_EXPR} AS bin_count",
                "array_min(boundaries) AS lowest",
                "array_max(boundaries) AS highest",
            )
        )
        return cls(
            LookupTable.of(
                prepared, features="collect_set(feature)", cuts="max(size(cuts))"
            )
        )

    @property
    def table(self) -> DataFrame:
        """The schemes with ``boundaries``, ``cuts``, ``bin_count``, ``lowest`` and ``highest``.

        ``scheme_id`` is a surrogate key that is faster to group by than the name. It is not stable
        across runs.
        """
        return self.lookup.table

    @property
    def features(self) -> list[str]:
        """The sorted names of the feature columns referenced by the schemes."""
        return sorted(self.lookup.figures["features"])

    def bins(self) -> DataFrame:
        """Return ``bin_id``, ``lo`` and ``hi`` per ``scheme`` and bin, including empty bins."""
        return self.table.selectExpr("scheme_id", "scheme", f"inline({INTERVALS_EXPR})")

    def values(self, table: DataFrame, **keep: Column) -> DataFrame:
        """Return the scheme columns, feature ``value`` and ``keep`` per input row and scheme."""
        return self._join(self._unpivot(table, **keep))

    def entries(self, table: DataFrame, label_col: str) -> DataFrame:
        """Return the scheme columns and ``row_count`` per scheme, distinct ``value`` and ``label``.

        Each feature is aggregated only once, even if several schemes reference it.
        """
        return self._join(
            count_classes(self._unpivot(table, label=class_label(table, label_col)))
        )

    def locate(self, table: DataFrame, label_col: str, **keep: Column) -> DataFrame:
        """Assign ``label`` and ``bin_id`` to :meth:`values`, dropping rows that lack either."""
        return self.in_bins(
            self.values(table, label=class_label(table, label_col), **keep), *keep
        )

    def in_bins(self, values: DataFrame, *keep: str) -> DataFrame:
        """Assign ``bin_id`` to the output of :meth:`values` or :meth:`entries`.

        Rows with a null label or no matching bin are dropped.
        """
        binnable = values.filter("label IS NOT NULL AND value <= highest")
        max_cuts = self.lookup.figures["cuts"] or 0
        return with_count_below(
            binnable, "_below", "cuts", "value", max_cuts
        ).selectExpr(
            "scheme_id",
            "scheme",
            "bin_count",
            "_below + 1 AS bin_id",
            "value",
            "label",
            *keep,
        )

    def _unpivot(self, table: DataFrame, **keep: Column) -> DataFrame:
        if self.features:
            return unpivot_features(table, self.features, keep)
        # With no schemes, return an empty DataFrame that still has the expected schema.
        return unpivot_features(
            table.limit(0).withColumn("_none", lit(None)), ["_none"], keep
        )

    def _join(self, unpivoted: DataFrame) -> DataFrame:
        features = lit(self.features).cast("array<string>")
        feature_idx = array_position(features, self.table["feature"]).cast("int") - 1
        indexed_schemes = self.lookup.part(
            self.table.withColumn("feature_no", feature_idx)
        )
        return indexed_schemes.join(unpivoted, ["feature_no"])


def insert_cut(definitions: DataFrame, cut_col: str) -> DataFrame:
    """Append the cut in ``cut_col`` to ``bounds`` if ``min(bounds) <= cut < max(bounds)``."""
    cut_point = quoted(cut_col)
    in_range = f"{cut_point} >= array_min(bounds) AND {cut_point} < array_max(bounds)"
    bounds = f"if({in_range}, array_append(bounds, {cut_point}), bounds)"
    return definitions.withColumn("bounds", expr(bounds))


def bin_class_counts(
    table: DataFrame, label_col: str, schemes: BinningSchemes
) -> DataFrame:
    """Return the ``row_count`` per ``scheme``, ``bin_id`` and ``label``, including zeros."""
    classes = ClassDictionary.of(
        table.select(class_label(table, label_col).alias("label"))
    )
    keys = ["scheme_id", "bin_id"]
    return (
        classes.for_each(schemes.bins())
        .join(
            count_by_bin_and_label(schemes.locate(table, label_col), keys),
            [*keys, "label"],
            "left",
        )
        .selectExpr("scheme", "bin_id", "label", "coalesce(row_count, 0) AS row_count")
    )


def bin_scores(table: DataFrame, label_col: str, schemes: BinningSchemes) -> DataFrame:
    """Return :meth:`BinningSchemes.bins` with ``row_count``, ``top_count`` and ``term``.

    All three metrics are 0 for empty bins.
    """
    keys = ["scheme_id", "bin_id"]
    bin_metrics = aggregate_bin_terms(
        count_by_bin_and_label(schemes.locate(table, label_col), keys), keys
    )
    all_bins = schemes.bins().join(bin_metrics, keys, "left").fillna(0)
    return all_bins.select(
        "scheme", "bin_id", "lo", "hi", "row_count", "top_count", "term"
    )


def scheme_scores(
    table: DataFrame, label_col: str, schemes: BinningSchemes
) -> DataFrame:
    """Return the ``feature``, ``bin_count``, ``row_count`` and ``score`` of each ``scheme``."""
    class_counts = count_by_bin_and_label(
        schemes.locate(table, label_col), ["scheme_id", "bin_count", "bin_id"]
    )
    scored = schemes.table.join(
        score_bin_counts(class_counts, ["scheme_id"]), "scheme_id", "left"
    )
    return scored.select("scheme", "feature", "bin_count", "row_count", "score").fillna(
        0
    )


def score_bin_counts(class_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``score`` per key.

    ``class_counts`` must have one row per bin and class, and a ``bin_count`` column.
    """
    score = expr(f"{SUM_OF_TERMS_EXPR} / max(bin_count) AS score")
    bin_metrics = aggregate_bin_terms(class_counts, [*keys, "bin_count", "bin_id"])
    return bin_metrics.groupBy(*keys).agg(expr("sum(row_count) AS row_count"), score)


def evaluate_cut(
    table: DataFrame, label_col: str, schemes: BinningSchemes, cut_col: str
) -> DataFrame:
    """Compute the row count and score term on both sides of each scheme's cut in ``cut_col``.

    Schemes whose cut does not fall in a bin are omitted.
    """
    cut_point = quoted(cut_col)
    cut_bins = schemes.table.filter(f"{cut_point} <= highest").withColumn(
        "bin_id", expr(f"{count_below('cuts', cut_point)} + 1")
    )
    bin_edges = cut_bins.selectExpr(
        "scheme_id",
        "feature",
        cut_point,
        "get(cuts, bin_id - 2) AS lo",
        "boundaries[bin_id] AS hi",
    )
    sides = {"left": f"value <= {cut_point}", "right": f"value > {cut_point}"}
    split_metrics = (
        BinningSchemes(schemes.lookup.part(bin_edges))
        .values(table, label=class_label(table, label_col))
        .filter("label IS NOT NULL AND (lo IS NULL OR value > lo) AND value <= hi")
        .groupBy("scheme_id", "label")
        .agg(
            *[
                expr(f"count_if({predicate}) AS {side}")
                for side, predicate in sides.items()
            ]
        )
        .groupBy("scheme_id")
        .agg(
            *[expr(f"sum({side}) AS {side}_rows") for side in sides],
            *[
                expr(f"{term(f'max({side})', f'sum({side})')} AS {side}_term")
                for side in sides
            ],
        )
    )
    scheme_cuts = cut_bins.select("scheme_id", "scheme", cut_point, "bin_id")
    return (
        scheme_cuts.join(split_metrics, "scheme_id", "left").drop("scheme_id").fillna(0)
    )


def out_of_range_audit(table: DataFrame, schemes: BinningSchemes) -> DataFrame:
    """Count null, NaN, out-of-range and in-range values per scheme.

    ``would_fail`` flags the schemes for which strict binning would fail.
    """
    predicates = {
        "null_values": "value IS NULL",
        "nan_values": "isnan(value)",
        "below_rows": "value < lowest",
        "above_rows": "value > highest AND NOT isnan(value)",
        "inside_rows": "value BETWEEN lowest AND highest",
    }
    count_exprs = [
        expr(f"count_if({predicate}) AS {name}")
        for name, predicate in predicates.items()
    ]
    counts = schemes.values(table).groupBy("scheme_id").agg(*count_exprs)
    all_schemes = schemes.table.select("scheme_id", "scheme")
    audit = all_schemes.join(counts, "scheme_id", "left").drop("scheme_id").fillna(0)
    return audit.withColumn("would_fail", expr("nan_values + above_rows > 0"))
