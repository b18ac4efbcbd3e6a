"""Compare fitted bins with unsupervised and manually defined baselines."""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, stack

from classbins.fitting.columns import (
    compute_class_counts,
    fit_columns,
    get_single_group_boundaries,
)
from classbins.fitting.search import fit
from classbins.functions.bins import bin_by_cuts
from classbins.functions.scores import SUM_OF_TERMS_EXPR
from classbins.operators.bins import aggregate_bin_terms, count_by_bin_and_label
from classbins.operators.frequencies import ClassCounts
from classbins.operators.schemes import BinningSchemes, scheme_scores
from classbins.plans.ordering import ValueGrid, running_sum_sql


def values_at_ranks(counts: ClassCounts, ranks: Sequence[int]) -> list[float]:
    """Return the exact values of a single group at the given 1-based ascending ``ranks``.

    Only the grid cells that contain a requested rank are sorted.
    """
    if not ranks:
        return []
    grid = ValueGrid.sample(counts.table, counts.entries, math.isqrt(counts.entries))
    entries_df = grid.with_cell(counts.table)
    ranks_sql = f"array({', '.join(map(str, ranks))})"
    rank_cells_df = (
        entries_df.groupBy("cell")
        .agg(expr("sum(row_count) AS in_cell"))
        .withColumn(
            "before", expr(f"{running_sum_sql('in_cell', [], 'cell')} - in_cell")
        )
        .filter(
            f"exists({ranks_sql}, rank -> rank > before AND rank <= before + in_cell)"
        )
    )
    running_count = expr(f"before + {running_sum_sql('row_count', ['cell'], 'value')}")
    ranked_df = entries_df.join(broadcast(rank_cells_df), "cell").withColumn(
        "reached", running_count
    )
    value_exprs = [f"min(value) FILTER (WHERE reached >= {rank})" for rank in ranks]
    return list(ranked_df.selectExpr(*value_exprs).first())


def compare_methods(df: DataFrame, feature: str, label: str) -> DataFrame:
    """Score 'fitted', 'equal_width' and 'equal_frequency' binning with the same number of bins.

    Returns one row per ``method`` with ``bin_count``, ``score`` and ``purity``, the fraction of
    rows that belong to their bin's most frequent class.
    """
    counts = compute_class_counts(df, feature, label)
    minimum, *fitted_cuts, maximum = get_single_group_boundaries(fit(counts))
    num_bins = len(fitted_cuts) + 1
    ranks = [-(-i * counts.rows // num_bins) for i in range(1, num_bins)]
    cuts_by_method = {
        "fitted": fitted_cuts,
        "equal_width": [
            minimum + i * (maximum - minimum) / num_bins for i in range(1, num_bins)
        ],
        "equal_frequency": values_at_ranks(counts, ranks),
    }
    method_bins = [
        (lit(name), bin_by_cuts("value", cuts)) for name, cuts in cuts_by_method.items()
    ]
    keys = ["method", "bin_id"]
    stack_expr = stack(lit(len(method_bins)), *chain(*method_bins)).alias(*keys)
    bin_counts_df = count_by_bin_and_label(
        counts.table.select(stack_expr, "label", "row_count"), keys
    )
    return (
        aggregate_bin_terms(bin_counts_df, keys)
        .groupBy("method")
        .agg(
            expr(f"{num_bins} AS bin_count"),
            expr(f"{SUM_OF_TERMS_EXPR} / {num_bins} AS score"),
            expr("sum(top_count) / sum(row_count) AS purity"),
        )
    )


def compare_schemes(df: DataFrame, label: str, schemes: BinningSchemes) -> DataFrame:
    """Compare each ``scheme`` with the fitted bins of its ``feature``.

    Returns the scheme's ``bin_count`` and ``score``, the ``fitted_bin_count`` and ``fitted_score``,
    and the score ratio ``share_of_fitted``, which is null if the fit has no cuts.
    """
    summary_df = fit_columns(df, schemes.features, label).summary()
    fitted_df = summary_df.withColumnsRenamed(
        {"bin_count": "fitted_bin_count", "score": "fitted_score"}
    )
    joined_df = scheme_scores(df, label, schemes).join(fitted_df, "feature", "left")
    return joined_df.selectExpr(
        "scheme",
        "feature",
        "bin_count",
        "score",
        "fitted_bin_count",
        "fitted_score",
        "try_divide(score, fitted_score) AS share_of_fitted",
    )
