"""Approximate fitting for a single high-cardinality feature.

An exact fit shuffles every distinct value once. These functions instead scan the input a few times
with minimal shuffling and find near-optimal cuts. Both return one row per bin, with exact
statistics over all rows: ``bin_id``, ``lo``, ``hi``, ``row_count``, ``term`` and ``total_rows``.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, when

from classbins.fitting.columns import get_single_group_boundaries
from classbins.fitting.greedy import Rules
from classbins.fitting.search import NothingToFit, fit
from classbins.functions.bins import bin_by_cuts
from classbins.operators.bins import (
    aggregate_bin_terms,
    count_by_bin_and_label,
    with_bin_edges,
)
from classbins.operators.frequencies import ClassCounts
from classbins.operators.observations import from_columns
from classbins.plans.ordering import ValueGrid
from classbins.plans.storage import store

# The approximate distinct count is off by a few percent, well within this factor.
_ESTIMATE_SAFETY_FACTOR = 1.3


def fit_on_grid(
    table: DataFrame, feature: str, label: str, candidates: int = 1_024
) -> DataFrame:
    """Fit on all rows, evaluating at most ``candidates`` observed values spaced by quantile."""
    observations_df, stats = _summarize_observations(table, feature, label)
    if stats.about_distinct * _ESTIMATE_SAFETY_FACTOR <= candidates:
        return _build_bin_report(fit(observations_df).bins(), stats)
    # Put the minimum in its own cell so it remains the first boundary and a candidate cut.
    grid = ValueGrid.sample(observations_df, stats.rows, candidates)
    cell = when(col("value") > stats.minimum, col("cell")).otherwise(-1)
    cell_counts_df = store(
        grid.with_cell(observations_df)
        .groupBy("feature_no", cell.alias("cell"), "label")
        .agg(
            *map(
                expr,
                [
                    "min(value) AS lowest",
                    "max(value) AS value",
                    "count(*) AS row_count",
                ],
            )
        )
        .withColumn("value", F.max("value").over(Window.partitionBy("cell")))
    ).table
    # If any cell has several distinct values, values outnumber cells and each cell may become a bin.
    num_values_sql = "count(DISTINCT cell) + int(bool_or(lowest < value))"
    [bin_limit] = cell_counts_df.selectExpr(
        f"least(count(DISTINCT label), {num_values_sql} - 1)"
    ).first()
    rules = Rules(max_cuts=max(bin_limit - 1, 0), limit_bins=False)
    return _build_bin_report(
        fit(ClassCounts.of_files(cell_counts_df.drop("cell", "lowest")), rules).bins(),
        stats,
    )


def fit_on_sample(
    table: DataFrame, feature: str, label: str, rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Fit on a uniform sample of about ``rows`` rows and compute bin statistics on all rows."""
    observations_df, stats = _summarize_observations(table, feature, label)
    sample_df = observations_df.sample(min(1.0, rows / stats.rows), seed)
    cuts = get_single_group_boundaries(fit(sample_df))[1:-1]
    binned_df = observations_df.withColumn("bin_id", bin_by_cuts("value", cuts))
    bin_stats_df = aggregate_bin_terms(
        count_by_bin_and_label(binned_df, ["bin_id"]), ["bin_id"]
    )
    return _build_bin_report(
        with_bin_edges(bin_stats_df, [stats.minimum, *cuts, stats.maximum]), stats
    )


def _build_bin_report(bins_df: DataFrame, stats: Row) -> DataFrame:
    total_rows_expr = f"{stats.rows}L AS total_rows"
    return bins_df.selectExpr(
        "bin_id", "lo", "hi", "row_count", "term", total_rows_expr
    )


def _summarize_observations(
    table: DataFrame, feature: str, label: str
) -> tuple[DataFrame, Row]:
    observations_df = from_columns(table, [feature], label)
    stats = observations_df.agg(
        count("*").alias("rows"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        approx_count_distinct("value").alias("about_distinct"),
    ).first()
    if not stats.rows:
        raise NothingToFit(feature, label)
    return observations_df, stats
