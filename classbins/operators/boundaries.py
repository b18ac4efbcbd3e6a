"""Binning with per-key boundaries, where the boundary table can itself be large."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from classbins.functions.bins import CUTS_EXPR, range_status, with_count_below
from classbins.functions.values import as_double, class_label, feature_value
from classbins.operators.bins import aggregate_bin_terms, count_by_bin_and_label
from classbins.plans.fences import with_pushdown_barrier
from classbins.plans.joins import LookupTable
from classbins.plans.limits import PAGE_BOUNDARIES, TASK_ENTRIES
from classbins.plans.ordering import number_rows
from classbins.plans.storage import store


def cut_point_table(bounds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign a 0-based ``cut_id`` to each key's ``cut_point`` values in ascending order.

    Duplicates are kept. Rows with a null or NaN key or cut point are dropped.
    """
    points_df = _valid_cut_points(bounds_df, keys)
    return _number_cut_points(
        points_df, keys, _max_points_per_key(points_df, keys)
    ).drop("_count")


def interval_table(bounds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build bins (1-based ``bin_id``, ``lo``, ``hi``) from each key's unordered cut points."""
    # Each boundary ends one bin and starts the next. Grouping avoids the per-key sort of lag().
    return (
        cut_point_table(bounds_df, keys)
        .withColumn("bin_id", expr("explode(array(cut_id, cut_id + 1))"))
        .groupBy(*keys, "bin_id")
        .agg(
            expr("max(cut_point) FILTER (WHERE cut_id < bin_id) AS lo"),
            expr("max(cut_point) FILTER (WHERE cut_id = bin_id) AS hi"),
        )
        .dropna(subset=["lo", "hi"])
    )


def assign_bins_by_key(
    df: DataFrame,
    feature: str,
    bounds_df: DataFrame,
    keys: Sequence[str],
    *,
    bin_col: str = "bin_id",
    status_col: str = "status",
) -> DataFrame:
    """Bin each row using the unordered ``cut_point`` values for its key in ``bounds_df``.

    Adds ``status_col``, which is 'no_bounds' if the key has fewer than two boundaries and otherwise
    the :func:`~classbins.functions.bins.range_status`, and ``bin_col``, which is null unless the
    status is 'below' or 'inside'. Neither column may already exist in ``df``.

    Boundaries are joined to the rows as sorted pages of bounded length. Keys that exceed one page
    use a multi-level index, where each upper-level page holds every n-th boundary and points to
    the next level. Only rows with those keys need additional joins.
    """
    _require_columns_absent(df, bin_col, status_col)
    points_df = _valid_cut_points(bounds_df, keys)
    max_points = _max_points_per_key(points_df, keys)
    page_size = max(2, PAGE_BOUNDARIES.of(df.sparkSession))
    max_page_length = min(max_points, page_size + 1)
    strides = [1]
    while strides[-1] * page_size < max_points:
        strides.append(strides[-1] * page_size)
    max_stride = array_max(
        F.filter(lit(strides), lambda stride: stride < col("_count"))
    )
    numbered_df = _number_cut_points(points_df, keys, max_points).withColumn(
        "_stride", coalesce(max_stride, lit(1))
    )

    # Each level refines ``_page`` until it is the index of the last boundary below the value, or 0.
    pending_df = df.withColumn("_page", lit(0))
    resolved_dfs = []
    for level in strides:
        page_lookup = LookupTable.of(
            _build_boundary_pages(numbered_df, keys, level, page_size)
        )
        joined_df = page_lookup.join(pending_df, [*keys, "_page"], "left")
        joined_df = with_count_below(
            joined_df, "_below", "_points", as_double(feature), max_page_length
        )
        next_page = expr(f"_page * {page_size} + greatest(_below - 1, 0)")
        joined_df = with_pushdown_barrier(joined_df, "_page", next_page).withColumns(
            _page_bounds()
        )
        joined_df = joined_df.drop("_points", "_below")
        if level < strides[-1]:
            joined_df = store(joined_df, columnar=True).table
            pending_df = joined_df.filter("_stride > 1").drop(
                "_stride", *_page_bounds()
            )
            joined_df = joined_df.filter("_stride IS NULL OR _stride = 1")
        resolved_dfs.append(joined_df)

    status = range_status(feature_value(df, feature), col("_first"), col("_last"))
    status = when(isnotnull("_last"), status).otherwise("no_bounds")
    bin_id = when(status.isin("below", "inside"), col("_page") + 1)
    joined_df = reduce(DataFrame.unionByName, resolved_dfs)
    binned_df = joined_df.withColumns({status_col: status, bin_col: bin_id})
    return binned_df.drop("_page", "_stride", *_page_bounds())


def score_by_key(
    df: DataFrame, feature: str, label: str, bounds_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score how well each key's ``cut_point`` values separate the classes in that key's rows.

    Returns one row per key with at least one bin: ``bin_count``, the ``row_count`` across its bins
    and the ``score``, averaged over bins with empty bins counted as 0.
    """
    value_and_label = feature_value(df, feature).alias("value"), class_label(
        df, label
    ).alias("label")
    observations_df = df.select(*keys, *value_and_label)
    binned_df = assign_bins_by_key(
        observations_df.dropna(), "value", bounds_df, keys
    ).filter("bin_id IS NOT NULL")
    bin_stats_df = aggregate_bin_terms(
        count_by_bin_and_label(binned_df, [*keys, "bin_id"]), [*keys, "bin_id"]
    )
    points_df = _valid_cut_points(bounds_df, keys).select(
        *keys, lit(True).alias("is_boundary")
    )
    return (
        bin_stats_df.unionByName(points_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            expr("int(count(is_boundary) - 1) AS bin_count"),
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("coalesce(sum(term), 0) AS score"),
        )
        .filter("bin_count > 0")
        .withColumn("score", expr("score / bin_count"))
    )


def join_fitted_bins(
    df: DataFrame,
    feature: str,
    fitted_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``fitted_df`` on ``keys`` and add the ``bin_id`` for column ``feature``.

    ``fitted_df`` has one sorted ``boundaries`` array per key; its other columns are passed through.
    Out-of-range values are clamped to the end bins. ``bin_id`` is null for null or NaN values and
    for keys without boundaries.
    """
    _require_columns_absent(df, "bin_id", *fitted_df.drop("boundaries", *keys).columns)
    cuts_df = fitted_df.withColumn("_cuts", expr(CUTS_EXPR)).drop("boundaries")
    lookup = LookupTable.of(cuts_df, longest="max(size(_cuts))")
    value_sql = as_double(feature)
    joined_df = with_count_below(
        lookup.join(df, keys, how),
        "_below",
        "_cuts",
        value_sql,
        lookup.figures["longest"] or 0,
    )
    has_bin_sql = (
        f"_cuts IS NOT NULL AND {value_sql} IS NOT NULL AND NOT isnan({value_sql})"
    )
    bin_id = expr(f"if({has_bin_sql}, _below + 1, NULL)")
    return with_pushdown_barrier(joined_df, "bin_id", bin_id).drop("_cuts", "_below")


def _require_columns_absent(df: DataFrame, *names: str) -> None:
    if conflicts := sorted(
        {name.lower() for name in df.columns} & set(map(str.lower, names))
    ):
        raise ValueError(
            f"The table already has the columns {conflicts}, which would be overwritten"
        )


def _valid_cut_points(bounds_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return bounds_df.select(*keys, "cut_point").dropna()


def _max_points_per_key(points_df: DataFrame, keys: Sequence[str]) -> int:
    return points_df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _number_cut_points(
    points_df: DataFrame, keys: Sequence[str], max_points: int
) -> DataFrame:
    """Add each cut point's ``cut_id`` and ``_count``, the number of cut points for its key."""
    if max_points <= TASK_ENTRIES.of(points_df.sparkSession):
        key_window = Window.partitionBy(*keys)
        cut_id = row_number().over(key_window.orderBy("cut_point")) - 1
        with_counts_df = points_df.withColumn("_count", count("*").over(key_window))
    else:
        ordered_df, _ = number_rows(points_df, [*keys, "cut_point"], "position")
        key_aggs = F.min("position").alias("first"), count("*").alias("_count")
        cut_id = (col("position") - col("first")).cast("int")
        with_counts_df = LookupTable.of(ordered_df.groupBy(*keys).agg(*key_aggs)).join(
            ordered_df, keys
        )
    return with_counts_df.select(*keys, cut_id.alias("cut_id"), "cut_point", "_count")


def _build_boundary_pages(
    numbered_df: DataFrame, keys: Sequence[str], level: int, page_size: int
) -> DataFrame:
    """Sample each key's boundaries at stride ``_stride / level`` and group them into pages.

    Each page holds up to ``page_size`` boundaries plus the first boundary of the next page.
    """
    index_sql = "(cut_id div _stride)"
    page_ids_sql = f"sequence(int(({index_sql} - 1) div {page_size}), int({index_sql} div {page_size}))"
    return (
        numbered_df.withColumn("_stride", expr(f"_stride div {level}"))
        .filter("try_mod(cut_id, _stride) = 0")
        .withColumn("_page", expr(f"explode({page_ids_sql})"))
        .groupBy(*keys, "_stride", "_page")
        .agg(expr("sort_array(collect_list(cut_point)) AS _points"))
    )


def _page_bounds() -> dict[str, Column]:
    """Return a page's first and last boundary; the last is null if the key has fewer than two."""
    last_sql = (
        "if(array_size(_points) >= 2 OR _page > 0, element_at(_points, -1), NULL)"
    )
    return {"_first": expr("_points[0]"), "_last": expr(last_sql)}
