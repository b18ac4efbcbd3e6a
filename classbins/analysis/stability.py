"""Estimate the sampling variability of fitted cut points by bootstrapping."""

import math
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    percentile,
    shiftrightunsigned,
    stddev_pop,
    struct,
    xxhash64,
)

from classbins.fitting.columns import compute_class_counts, get_single_group_boundaries
from classbins.fitting.search import fit
from classbins.functions.bins import CUTS_EXPR, bin_by_cuts, with_count_below
from classbins.functions.sql import nested_double_array_sql
from classbins.operators.frequencies import ClassCounts
from classbins.plans.fences import with_pushdown_barrier
from classbins.plans.sizing import estimate_task_count

# Poisson draws with a mean up to this are exact; above it, they use the normal approximation.
_MAX_EXACT_POISSON_MEAN = 48
_MAX_EXACT_POISSON_DRAW = 127


def resample(counts: ClassCounts, resamples: int, seed: int) -> ClassCounts:
    """Return the class counts of ``resamples`` Poisson bootstrap samples, keyed by ``resample``.

    Each row is drawn Poisson(1) times, so an entry of n rows is drawn Poisson(n) times and the
    source rows are not needed. Draws are derived from hashes, so they are deterministic regardless
    of partitioning or task retries.
    """
    num_partitions = estimate_task_count(
        counts.table.sparkSession, counts.entries * resamples
    )
    resample_ids = expr(f"explode(sequence(1, {resamples}))")
    replicated_df = counts.table.repartition(num_partitions).withColumn(
        "resample", resample_ids
    )
    uniform_cols = {
        name: (shiftrightunsigned(xxhash64(lit(f"{name}{seed}"), "*"), 12) + 0.5)
        / 2.0**52
        for name in ("chance", "angle")
    }
    cdf_table_sql = nested_double_array_sql(
        _poisson_cdf(mean) for mean in range(_MAX_EXACT_POISSON_MEAN + 1)
    )
    cdf_sql = f"get({cdf_table_sql}, int(least(row_count, {_MAX_EXACT_POISSON_MEAN})))"
    draws_df = with_count_below(
        replicated_df.withColumns(uniform_cols),
        "exact",
        cdf_sql,
        "chance",
        _MAX_EXACT_POISSON_DRAW,
    )
    normal_sql = "sqrt(-2 * ln(chance)) * cos(2 * pi() * angle)"
    approx_count_sql = f"bigint(rint(row_count + sqrt(row_count) * {normal_sql}))"
    sampled_count = expr(
        f"if(row_count <= {_MAX_EXACT_POISSON_MEAN}, exact, {approx_count_sql})"
    )
    entries_df = with_pushdown_barrier(draws_df, "row_count", sampled_count).filter(
        "row_count > 0"
    )
    return ClassCounts.of_entries(entries_df.select(replicated_df.columns))


def _poisson_cdf(mean: int) -> list[float]:
    counts = range(1, _MAX_EXACT_POISSON_DRAW)
    pmf = accumulate(counts, lambda prob, k: prob * mean / k, initial=math.exp(-mean))
    return list(accumulate(pmf))


def cut_stability(
    df: DataFrame, feature: str, label: str, resamples: int = 50, seed: int = 0
) -> DataFrame:
    """Refit on bootstrap samples in a single search and compare with the original fit.

    Returns one row per original cut, with ``cut_id`` and ``cut_point``. Each resampled cut is
    matched to the nearest original cut. ``found_share`` is the fraction of ``resamples`` with a
    match; ``low``, ``median`` and ``high`` are the 5th, 50th and 95th percentiles of the closest
    match per resample, and ``spread`` is the standard deviation.
    """
    counts = compute_class_counts(df, feature, label)
    original_binning = fit(counts).stored()
    cuts = get_single_group_boundaries(original_binning)[1:-1]
    midpoints = [lo / 2 + hi / 2 for lo, hi in pairwise(cuts)]

    sample_cut = col("moved")
    resampled_df = (
        fit(resample(counts, resamples, seed))
        .view(f"explode({CUTS_EXPR}) AS moved")
        .withColumn("cut_id", bin_by_cuts("moved", midpoints))
    )
    nearest_df = (
        original_binning.cut_points()
        .filter(col("cut_id").between(1, len(cuts)))
        .join(resampled_df, "cut_id", "left")
        .groupBy("cut_id", "cut_point", "resample")
        .agg(
            min_by(
                sample_cut, struct(F.abs(sample_cut - col("cut_point")), sample_cut)
            ).alias("moved")
        )
    )
    percentiles = {"low": 0.05, "median": 0.5, "high": 0.95}
    return nearest_df.groupBy("cut_id", "cut_point").agg(
        lit(resamples).alias("resamples"),
        (count(sample_cut) / resamples).alias("found_share"),
        *[
            percentile(sample_cut, quantile).alias(name)
            for name, quantile in percentiles.items()
        ],
        stddev_pop(sample_cut).alias("spread"),
    )
