"""Compute left and right class counts and scores for every candidate cut in the given bins.

A bin's candidates are its distinct values except the largest; values equal to the cut go left.
These operators enumerate all candidates, which requires sorting the values. To find only the best
cut without a full sort, see :mod:`classbins.fitting.schemes`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode

from classbins.functions.bins import bin_by_cuts
from classbins.functions.scores import SUM_OF_TERMS_EXPR, score_after_split, term
from classbins.operators.bins import aggregate_bin_terms, count_by_bin_and_label
from classbins.operators.classes import ClassBlocks, ClassDictionary
from classbins.operators.frequencies import ClassCounts
from classbins.plans.joins import LookupTable
from classbins.plans.ordering import ValueGrid, with_running_totals
from classbins.plans.sizing import estimate_task_count


def split_histograms(observations: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Compute the class counts on both sides of each candidate cut in the bins defined by ``cuts``.

    Returns ``left_count`` and ``right_count`` per group, ``bin_id``, ``cut_point`` and ``label``.
    """
    counts, classes = _count_in_bins(observations, cuts)
    exploded_counts = posexplode(arrays_zip("left", "right")).alias(
        "class_idx", "sides"
    )
    candidates = _candidates(counts, classes).select(
        *counts.keys, "cut_point", exploded_counts
    )
    count_cols = [
        col("sides")[side].alias(f"{side}_count") for side in ("left", "right")
    ]
    return classes.with_label(candidates).select(
        *counts.keys, "cut_point", "label", *count_cols
    )


def split_scores(observations: DataFrame, cuts: Sequence[float]) -> DataFrame:
    """Compute the ``score`` that would result from adding each candidate cut to ``cuts``.

    Returns one row per group, ``bin_id`` and ``cut_point``, with ``candidate_no`` (one-based within
    the bin), ``left_term`` and ``right_term``.
    """
    counts, classes = _count_in_bins(observations, cuts)
    group_keys = [key for key in counts.keys if key != "bin_id"]
    bin_metrics = aggregate_bin_terms(
        count_by_bin_and_label(counts.table, counts.keys), counts.keys
    )
    totals = LookupTable.of(
        bin_metrics.groupBy(*group_keys).agg(
            F.expr(f"{SUM_OF_TERMS_EXPR} AS all_terms")
        )
    )
    bin_count = str(len(cuts) + 1)
    score = score_after_split(
        "left_term", "right_term", "all_terms - whole_term", bin_count
    )
    terms = {
        f"{part}_term": F.expr(term(f"array_max({part})", f"{part}_rows"))
        for part in ("left", "right", "whole")
    }
    return (
        totals.join(_candidates(counts, classes), group_keys)
        .withColumns(terms)
        .withColumn("score", F.expr(score))
        .select(
            *counts.keys,
            "candidate_no",
            "cut_point",
            "left_term",
            "right_term",
            "score",
        )
    )


def _count_in_bins(
    observations: DataFrame, cuts: Sequence[float]
) -> tuple[ClassCounts, ClassDictionary]:
    counts = ClassCounts.of(
        observations.withColumn("bin_id", bin_by_cuts("value", sorted(cuts)))
    )
    return counts, ClassDictionary.of(counts.table)


def _candidates(counts: ClassCounts, classes: ClassDictionary) -> DataFrame:
    """Return each candidate's class and row counts for ``left``, ``right`` and the ``whole`` bin."""
    blocks = ClassBlocks.of(counts.table, classes.count)
    keys = [*counts.keys, "block"]
    class_cols = [f"class_{idx}" for idx in range(blocks.width)]
    sum_exprs = [f"{expr} AS {name}" for name, expr in zip(class_cols, blocks.sums())]
    grid = ValueGrid.sample(counts.table, counts.entries, math.isqrt(counts.entries))
    value_counts = (
        blocks.spread(classes.with_idx(grid.with_cell(counts.table)))
        .repartition(
            estimate_task_count(counts.table.sparkSession, counts.entries),
            *keys,
            "cell",
        )
        .groupBy(*keys, "cell", "value")
        .agg(
            *map(
                F.expr, [*sum_exprs, "sum(row_count) AS row_count", "1 AS candidate_no"]
            )
        )
    )
    count_templates = {"left": "{0}", "right": "{0}_total - {0}", "whole": "{0}_total"}
    select_exprs = ["candidate_no", "value AS cut_point"]
    for part, template in count_templates.items():
        select_exprs.append(
            f"array({', '.join(map(template.format, class_cols))}) AS {part}"
        )
        select_exprs.append(f"{template.format('row_count')} AS {part}_rows")
    running_totals = with_running_totals(
        value_counts, keys, [*class_cols, "row_count", "candidate_no"]
    )
    candidates = running_totals.filter("candidate_no < candidate_no_total")
    block_counts = candidates.select(*keys, *map(F.expr, select_exprs))
    return blocks.gather(block_counts, *count_templates)
