"""Class statistics and association rule mining for combinations of bins."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    sort_array,
)

from classbins.fitting.columns import discretize_columns
from classbins.functions.values import class_label, named
from classbins.plans.joins import LookupTable
from classbins.plans.sizing import estimate_task_count
from classbins.plans.storage import MaterializedTable, store

# A pattern holds two string arrays, so it uses about as much memory as this many plain rows.
_PATTERN_WEIGHT = 4


def aggregate_by_bins(
    table: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Aggregate the labelled rows by combination of fitted bins. Null and NaN map to bin 0.

    Returns each combination's ``row_count``, ``top_class`` (the smallest on ties) and
    ``conflict_rows``, the number of rows in other classes. No model on these bins can misclassify
    fewer rows than that.
    """
    bin_cols = [coalesce(named(name), lit(0)).alias(name) for name in features]
    counts_df = (
        _bin_labelled_rows(table, features, label)
        .groupBy(*bin_cols, "_label")
        .agg(expr("count(*) AS _rows"))
    )
    return counts_df.groupBy(*map(named, features)).agg(
        expr("sum(_rows) AS row_count"),
        expr("min_by(_label, struct(-_rows, _label)) AS top_class"),
        expr("sum(_rows) - max(_rows) AS conflict_rows"),
    )


def mine_rules(
    table: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine all minimal class association rules that meet the support and confidence thresholds.

    ``conditions`` are sorted and formatted like 'wear=2'; null and NaN match no condition.
    ``covered_rows`` counts the matching rows and ``hit_rows`` those that also have the rule's
    ``label``. Hits must make up at least ``min_support`` of the labelled rows and
    ``min_confidence`` of the covered rows. A rule is dropped if a proper subset of its conditions
    meets both thresholds for the same class.
    """
    if not 0 <= min_support <= 1:
        raise ValueError(f"min_support is a share from 0 to 1, not {min_support}")
    conditions = [concat(lit(f"{name}="), named(name)) for name in features]
    grouped = _bin_labelled_rows(table, features, label).groupBy(
        *map(named, features), "_label"
    )
    patterns = _store_patterns(
        grouped.agg(expr("count(*) AS _rows")).select(
            expr("cast(array() AS array<string>) AS conditions"),
            sort_array(array_compact(array(*conditions))).alias("further"),
            expr("_label AS label"),
            expr("_rows AS row_count"),
        )
    )
    is_frequent = _meets_threshold(min_support, lit(patterns.figures["total"] or 0))
    is_confident = _meets_threshold(min_confidence, col("covered_rows"))
    rules = store(
        reduce(
            DataFrame.union,
            _generate_rules_by_length(patterns, is_frequent, is_confident),
        )
    ).table
    return rules.join(_with_shorter_rule(rules), ["conditions", "label"], "left_anti")


def _bin_labelled_rows(
    table: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    selected_df = table.select(
        *map(named, features), class_label(table, label).alias("_label")
    )
    binned_df, _ = discretize_columns(
        selected_df.filter("_label IS NOT NULL"), features, "_label"
    )
    return binned_df


def _store_patterns(patterns_df: DataFrame) -> MaterializedTable:
    """Materialize the patterns along with their total row count and number of extensions.

    A pattern counts the rows of one class that match ``conditions`` and share the same candidate
    extensions in ``further``. Extensions sort after all existing conditions, so each set of
    conditions is generated in only one order.
    """
    return store(patterns_df, total="sum(row_count)", extensions="sum(size(further))")


def _generate_rules_by_length(
    patterns: MaterializedTable, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Yield frequent, confident rules by increasing length, including all minimal rules.

    Only frequent rules below the confidence threshold are extended: extensions of any other rule
    would be infrequent or non-minimal.
    """
    frontier_df = patterns.table
    while True:
        patterns = _store_patterns(
            _extend_patterns(frontier_df, patterns.figures["extensions"] or 0)
        )
        hits_df = patterns.table.groupBy("conditions", "label").agg(
            expr("sum(row_count) AS hit_rows")
        )
        covered_rows = (
            F.sum("hit_rows")
            .over(Window.partitionBy("conditions"))
            .alias("covered_rows")
        )
        frequent_df = hits_df.select(
            "conditions", "label", covered_rows, "hit_rows"
        ).filter(is_frequent)
        rules = LookupTable.of(
            frequent_df.withColumn("reliable", is_confident),
            open="count_if(NOT reliable)",
        )
        yield rules.table.filter("reliable").drop("reliable")
        if not (rules.figures["open"] and patterns.figures["extensions"]):
            return
        low_confidence_rules = rules.part(
            rules.table.filter("NOT reliable").select("conditions")
        )
        frontier_df = low_confidence_rules.join(
            patterns.table, ["conditions"], "left_semi"
        )


def _extend_patterns(patterns_df: DataFrame, max_extensions: int) -> DataFrame:
    """Extend each pattern by each of its ``further`` conditions, summing counts of duplicates."""
    extended_df = patterns_df.selectExpr(
        "*", "posexplode(further) AS (at, added)"
    ).selectExpr(
        "concat(conditions, array(added)) AS conditions",
        "slice(further, at + 2, size(further)) AS further",
        "label",
        "row_count",
    )
    keys = ["conditions", "further", "label"]
    num_partitions = estimate_task_count(
        patterns_df.sparkSession, _PATTERN_WEIGHT * max_extensions
    )
    grouped = extended_df.repartition(num_partitions, *keys).groupBy(*keys)
    return grouped.agg(expr("sum(row_count) AS row_count"))


def _meets_threshold(min_fraction: float, rows: Column) -> Column:
    numerator, denominator = (
        Fraction(min_fraction).limit_denominator().as_integer_ratio()
    )
    return col("hit_rows") * denominator >= rows.cast("long") * numerator


def _with_shorter_rule(rules: DataFrame) -> DataFrame:
    """Return the rules that are subsumed by a shorter rule for the same class.

    A rule is compared only with rules whose first and last conditions it contains.
    """
    endpoint_exprs = "array_min(conditions) AS first", "array_max(conditions) AS last"
    shorter_df = rules.selectExpr("label", "conditions AS fewer", *endpoint_exprs)
    exploded_df = rules.withColumn("first", explode("conditions"))
    exploded_df = exploded_df.withColumn("last", explode("conditions"))
    return exploded_df.join(shorter_df, ["label", "first", "last"]).filter(
        "fewer != conditions AND size(array_except(fewer, conditions)) = 0"
    )
