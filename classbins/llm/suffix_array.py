"""Build a generalized suffix array by prefix doubling and use it to find repeated substrings.

The input has one row per symbol: ``doc``, ``pos`` and ``symbol``, a 64-bit integer. Positions may
have gaps; a suffix ends at the next gap. Suffixes whose rank is final are discarded from later
iterations (Dementiev et al., "Better external memory suffix array construction", 2008).
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from classbins.llm.frames import skew_join_aggregate
from classbins.plans.ordering import with_running_totals
from classbins.plans.storage import store

# Running totals for ranks are computed in buckets of keys that differ only in this many low bits.
_SYMBOL_CELL_BITS = 50
_RANK_CELL_BITS = 18
# Once no interval has more suffixes than this, each interval is sorted in a single task.
_SMALL_INTERVAL = 1_000


def suffix_array(symbols_df: DataFrame, required_depth: int = 1) -> DataFrame:
    """Return each suffix's ``doc``, ``pos``, ``stop`` and ``rank`` (the count of smaller suffixes).

    After each iteration, suffixes of equal rank form an interval whose common prefix is as long as
    the current depth. ``source`` is the earliest member of the deepest such interval that contains
    an earlier suffix, and ``shared`` is the length of that interval's common prefix. The depth
    doubles each iteration, except that a step is shortened to avoid skipping ``required_depth``.
    """
    island_id = col("pos") - row_number().over(_document_window())
    initial_df = symbols_df.withColumn("island", island_id).select(
        "doc",
        "pos",
        (F.max("pos").over(Window.partitionBy("doc", "island")) + 1).alias("stop"),
        lit(0).cast("long").alias("rank"),
        col("symbol").alias("value"),
        when(lit(False), struct("doc", "pos")).alias("source"),
        lit(0).alias("shared"),
        lit(None).cast("int").alias("placed_at"),
    )
    ranked_df = _rank_by_counts(store(initial_df).table, _SYMBOL_CELL_BITS)
    depth = 1
    resolved_dfs = []
    while True:
        step = min(depth, required_depth - depth) if depth < required_depth else depth
        stored = store(
            _look_ahead(_split_intervals(ranked_df, depth), step),
            largest="max(if(placed_at IS NULL, size, 0))",
        )
        resolved_dfs.append(stored.table.filter(col("placed_at") == depth))
        suffixes_df = stored.table.filter("needed").drop("size")
        max_interval_size = stored.figures["largest"]
        if not max_interval_size:
            return reduce(DataFrame.union, resolved_dfs).drop(
                "value", "size", "placed_at", "needed"
            )
        if max_interval_size <= _SMALL_INTERVAL:
            ranked_df = _rank_by_sorting(suffixes_df)
        else:
            ranked_df = _rank_by_counts(suffixes_df, _RANK_CELL_BITS)
        depth += step


def find_maximal_repeats(symbols_df: DataFrame, suffixes_df: DataFrame) -> DataFrame:
    """Return each repeat's ``doc``, ``pos``, ``length`` and ``source``, an earlier occurrence.

    Each repeat extends as far as it matches its source, and none is contained in another. Together
    they cover every symbol with an earlier occurrence. Those at least as long as the suffix array's
    ``required_depth`` cover every repeated substring of that length.
    """
    expected_location = lag(expr("struct(pos + 1, source.doc, source.pos + 1)")).over(
        _document_window()
    )
    is_continuation = expected_location.eqNullSafe(
        expr("struct(pos, source.doc, source.pos)")
    )
    # The source is not in the suffix's next interval, so they diverge before twice the depth.
    run_starts_df = store(
        suffixes_df.filter("source IS NOT NULL")
        .withColumn("continues", is_continuation)
        .filter("NOT continues")
        .selectExpr(
            "doc",
            "pos",
            "source",
            "shared",
            "least(2 * shared - 1, stop - pos) AS most",
        )
    ).table
    runs_df = run_starts_df.join(
        _find_first_mismatches(run_starts_df, symbols_df), ["doc", "pos"], "left"
    ).select("doc", "pos", coalesce("mismatch", "most").alias("length"), "source")
    preceding_window = _document_window().rowsBetween(Window.unboundedPreceding, -1)
    max_previous_stop = coalesce(
        F.max(expr("pos + length")).over(preceding_window), lit(0)
    )
    return (
        runs_df.withColumn("reached", max_previous_stop)
        .filter("pos + length > reached")
        .drop("reached")
    )


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc").orderBy("pos")


def _rank_by_sorting(suffixes_df: DataFrame) -> DataFrame:
    """Add aggregates for each group of suffixes with equal ``value`` in an unresolved interval.

    These are the group's ``size``, its ``earliest`` suffix and ``so_far``, the running count.
    """
    interval_window = Window.partitionBy("rank").orderBy("value")
    value_window = Window.partitionBy("rank", "value")
    aggregates = {
        "size": count("*").over(value_window),
        "earliest": F.min(struct("doc", "pos")).over(value_window),
        "so_far": count("*").over(interval_window),
    }
    ranked_df = suffixes_df.filter("placed_at IS NULL").withColumns(aggregates)
    return ranked_df.unionByName(
        suffixes_df.filter("placed_at IS NOT NULL"), allowMissingColumns=True
    )


def _rank_by_counts(suffixes_df: DataFrame, cell_bits: int) -> DataFrame:
    """Like :func:`_rank_by_sorting`, but sort only per-value counts to handle any interval size."""
    counts_df = (
        suffixes_df.filter("placed_at IS NULL")
        .groupBy("rank", "value")
        .agg(count("*").alias("size"), F.min(struct("doc", "pos")).alias("earliest"))
        .withColumns({"cell": shiftright("value", cell_bits), "so_far": col("size")})
    )
    intervals_df = with_running_totals(counts_df, ["rank"], ["so_far"])
    return skew_join_aggregate(suffixes_df, intervals_df, "rank", "value", how="left")


def _split_intervals(ranked_df: DataFrame, depth: int) -> DataFrame:
    """Split intervals by value so that ranks reflect the first ``depth`` symbols."""
    has_earlier_match = col("earliest") != struct("doc", "pos")
    length = col("stop") - col("pos")
    is_resolved = (col("size") == 1) | (length < depth)
    return ranked_df.select(
        "doc",
        "pos",
        "stop",
        "size",
        expr("rank + coalesce(so_far - size, 0) AS rank"),
        when(has_earlier_match, col("earliest"))
        .otherwise(col("source"))
        .alias("source"),
        when(has_earlier_match, least(length, lit(depth)))
        .otherwise(col("shared"))
        .alias("shared"),
        coalesce("placed_at", when(is_resolved, depth)).alias("placed_at"),
    )


def _look_ahead(suffixes_df: DataFrame, step: int) -> DataFrame:
    """Add ``value``, the rank ``step`` symbols ahead; flag rows ``needed`` by unresolved suffixes."""
    lead_rank = when(
        col("pos") + step < col("stop"), lead("rank", step).over(_document_window())
    )
    running_window = _document_window().rowsBetween(Window.unboundedPreceding, 0)
    unresolved_stop = F.max(when(isnull("placed_at"), col("stop"))).over(running_window)
    return suffixes_df.withColumns(
        {"value": lead_rank.otherwise(-1), "needed": unresolved_stop > col("pos")}
    )


def _find_first_mismatches(
    run_starts_df: DataFrame, symbols_df: DataFrame
) -> DataFrame:
    """Return the first offset in [``shared``, ``most``) where each run differs from its source."""
    offsets_df = run_starts_df.filter("most > shared").selectExpr(
        "doc AS run_doc",
        "pos AS run_pos",
        "source",
        "explode(sequence(shared, most - 1)) AS ahead",
    )
    for symbol_col, doc_col, pos_col in (
        ("own", "run_doc", "run_pos"),
        ("copied", "source.doc", "source.pos"),
    ):
        keyed_df = offsets_df.withColumns(
            {"doc": col(doc_col), "pos": col(pos_col) + col("ahead")}
        )
        offsets_df = keyed_df.join(
            symbols_df.withColumnRenamed("symbol", symbol_col), ["doc", "pos"], "left"
        )
    return (
        offsets_df.filter("NOT own <=> copied")
        .groupBy(col("run_doc").alias("doc"), col("run_pos").alias("pos"))
        .agg(F.min("ahead").alias("mismatch"))
    )
