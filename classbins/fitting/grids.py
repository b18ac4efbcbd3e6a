"""Per-group grids that bucket the values of groups too large for a single task."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, rand

from classbins.fitting.start import InitialState
from classbins.functions.bins import with_compiled_count_below
from classbins.functions.sql import double
from classbins.operators.frequencies import ClassCounts
from classbins.plans.joins import LookupTable
from classbins.plans.limits import TASK_ENTRIES
from classbins.plans.ordering import MAX_CELLS

# Limit on cells times classes. A histogram with this many counts takes about 50 MB.
_MAX_HISTOGRAM_COUNTS = 1_000_000
_ENTRIES_PER_CELL = 1_000
_SAMPLES_PER_CELL = 8
# Beyond this many ranges, evaluating the predicates is slower than looking up every entry's cell.
_MAX_SCANNED_RANGES = 64

# A finer grid leaves fewer candidate values to check, but makes the histogram larger.
_CELL_COUNT_EXPR = f"""
    least(greatest(2 * sqrt(entries), entries / {_ENTRIES_PER_CELL}),
          {_MAX_HISTOGRAM_COUNTS} / classes, {MAX_CELLS})
"""
# Value range of each run of consecutive cells in ``to_open``. The outermost cells are unbounded.
_RANGES_TO_EXPAND_EXPR = """
    inline(zip_with(
        filter(to_open, (cell, at) -> NOT get(to_open, at - 1) <=> cell - 1),
        filter(to_open, (cell, at) -> NOT get(to_open, at + 1) <=> cell + 1),
        (low, high) -> struct(
            coalesce(get(edges, low - 1), double('-inf')) AS lo,
            coalesce(get(edges, high), double('inf')) AS hi)))
"""


@dataclass(frozen=True)
class Grids:
    """The ``bin_limit`` and ``edges`` of each large group. Each edge is a cell's upper bound."""

    counts: ClassCounts
    lookup: LookupTable
    entries: int
    """Total number of entries across all large groups."""
    classes: int
    """Maximum number of classes in any large group."""

    @classmethod
    def of(cls, counts: ClassCounts, initial_state: InitialState) -> Self | None:
        """Build grids with roughly equal entries per cell, or return None if no group is large."""
        groups = _find_large_groups(counts, initial_state)
        if groups is None:
            return None
        sample_rate = f"least(1D, {_SAMPLES_PER_CELL} / per_cell)"
        sampled = counts.table.withColumn("draw", rand(0))
        sampled = sampled.filter(
            col("draw") < _SAMPLES_PER_CELL / groups.figures["per_cell"]
        )
        samples = (
            groups.part(groups.table.select(*counts.keys, "per_cell"))
            .join(sampled, counts.keys)
            .filter(f"draw < {sample_rate}")
            .groupBy(*counts.keys)
            .agg(expr("sort_array(collect_list(value)) AS sample"))
        )
        # Include the initial cuts as edges so that no cell spans two bins.
        stride = f"greatest(1, int(round({sample_rate} * per_cell)))"
        quantiles = (
            f"filter(coalesce(sample, array()), (value, at) -> (at + 1) % {stride} = 0)"
        )
        grids = (
            _with_bin_limit(groups, counts)
            .join(samples, counts.keys, "left")
            .selectExpr(
                *counts.keys,
                "bin_limit",
                f"sort_array(array_union({quantiles}, cuts)) AS edges",
            )
        )
        lookup = LookupTable.of(grids, longest="max(size(edges))")
        return cls(counts, lookup, groups.figures["entries"], groups.figures["classes"])

    def entries_in_cells(self, to_open: DataFrame | None = None) -> DataFrame:
        """Return the entries of the large groups with a ``cell`` column added.

        If given groups with ``edges`` and ``to_open`` columns, filter the scan to the value ranges
        of those cells, unless there are too many ranges.
        """
        entries = self.counts.table
        if to_open is not None:
            ranges = (
                to_open.selectExpr(_RANGES_TO_EXPAND_EXPR)
                .orderBy("lo")
                .take(_MAX_SCANNED_RANGES + 1)
            )
            if len(ranges) <= _MAX_SCANNED_RANGES:
                filters = [
                    f"value >= {double(lo)} AND value <= {double(hi)}"
                    for lo, hi in ranges
                ]
                entries = entries.filter(" OR ".join(filters))
        joined = self.lookup.join(entries, self.counts.keys)
        max_edges = self.lookup.figures["longest"]
        bucketed = with_compiled_count_below(
            joined, "cell", "edges", "value", max_edges
        )
        return bucketed.select(*entries.columns, "cell")


def _find_large_groups(
    counts: ClassCounts, initial_state: InitialState
) -> LookupTable | None:
    limit = TASK_ENTRIES.of(counts.table.sparkSession)
    if counts.group_bound <= limit:
        return None
    large_groups = (
        counts.table.groupBy(*counts.keys, "label")
        .count()
        .groupBy(*counts.keys)
        .agg(
            *map(
                expr,
                [
                    "sum(count) AS entries",
                    "count(*) AS classes",
                    "max(count) AS values",
                ],
            )
        )
        .filter(f"entries > {limit}")
        .withColumn("per_cell", expr(f"entries / {_CELL_COUNT_EXPR}"))
    )
    lookup = LookupTable.of(
        initial_state.attach(large_groups),
        entries="sum(entries)",
        classes="max(classes)",
        per_cell="min(per_cell)",
        unsure="count_if(values <= classes)",
    )
    return lookup if lookup.figures["entries"] else None


def _with_bin_limit(groups: LookupTable, counts: ClassCounts) -> DataFrame:
    """Add a ``bin_limit`` column equal to ``min(classes, distinct values - 1)``.

    The distinct count is skipped for groups where a single class already has more values than
    there are classes.
    """
    if not groups.figures["unsure"]:
        return groups.table.withColumn("bin_limit", col("classes"))
    groups_to_count = groups.part(groups.table.filter("values <= classes"))
    distinct_counts = (
        groups_to_count.join(counts.table, counts.keys, "left_semi")
        .groupBy(*counts.keys)
        .agg(expr("count(DISTINCT value) AS distinct_values"))
    )
    joined = groups.table.join(distinct_counts, counts.keys, "left")
    return joined.withColumn("bin_limit", expr("least(classes, distinct_values - 1)"))
