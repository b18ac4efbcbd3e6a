"""Greedy cut point search that scales to any number of groups of any size.

A fit starts with one bin and a score of 0. In each round, every observed value that splits a bin
into two nonempty bins is a candidate. The highest-scoring candidate is selected, with ties broken
by the smallest value, and is accepted if it strictly improves the score. The search stops when the
score no longer improves, or at ``min(classes, distinct values - 1)`` bins.

The input is scanned once and aggregated into class counts per distinct value. Groups with few
enough entries are searched within a single task (:mod:`~classbins.fitting.greedy`). Larger groups
use a distributed search (:mod:`~classbins.fitting.outlines`). Both paths produce bit-identical cuts
and scores.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from classbins.fitting import tasks
from classbins.fitting.binning import Binning, result_schema
from classbins.fitting.greedy import Rules
from classbins.fitting.grids import Grids
from classbins.fitting.outlines import CumulativeHistograms
from classbins.fitting.start import DEFAULT_INITIAL_STATE, InitialState
from classbins.functions.sql import quoted
from classbins.operators.frequencies import ClassCounts
from classbins.plans.sizing import estimate_task_count
from classbins.plans.storage import store

DEFAULT_RULES = Rules()

_ADDED_CUTS_EXPR = "filter(trace, step -> step.accepted).cut_point"
_BOUNDARIES_EXPR = (
    f"sort_array(concat(array(minimum, maximum), cuts, {_ADDED_CUTS_EXPR}))"
)


class NothingToFit(ValueError):
    """Raised when no row has both a feature value and a class label."""

    def __init__(self, feature: str, label: str):
        super().__init__(
            f"No row has both a number in {feature!r} and a class in {label!r}"
        )


def fit(
    observations: DataFrame | ClassCounts,
    rules: Rules = DEFAULT_RULES,
    start: InitialState = DEFAULT_INITIAL_STATE,
) -> Binning:
    """Fit bins for each group in ``observations``. Groups with no valid rows are omitted."""
    counts = (
        observations
        if isinstance(observations, ClassCounts)
        else ClassCounts.of(observations)
    )
    return CutSearch(counts, start).run(rules)


class CutSearch:
    """Cut point search over class counts. Use :func:`fit` unless searching incrementally."""

    def __init__(
        self,
        counts: ClassCounts,
        start: InitialState = DEFAULT_INITIAL_STATE,
        *,
        stepwise: bool = False,
    ):
        # Alias the caller's group keys to avoid collisions with the search's internal columns.
        self._names = {key: f"_key_{index}" for index, key in enumerate(counts.keys)}
        counts = replace(counts, table=counts.table.withColumnsRenamed(self._names))
        self._counts, self._start = counts, start
        self._small: DataFrame | None = None
        self._outlines: CumulativeHistograms | None = None

        large_group_grids = Grids.of(counts, start.with_keys_renamed(self._names))
        if large_group_grids is None:
            self._small = self._packed(counts.table, counts.entries)
        else:
            self._outlines = CumulativeHistograms(counts, large_group_grids, stepwise)
            if small_entry_count := counts.entries - large_group_grids.entries:
                small_groups_df = large_group_grids.lookup.join(
                    counts.table, counts.keys, "left_anti"
                )
                self._small = self._packed(small_groups_df, small_entry_count)
        if stepwise and self._small is not None:
            self._small = store(self._small).table

    def run(
        self, rules: Rules = DEFAULT_RULES, start: InitialState | None = None
    ) -> Binning:
        """Search from the initial state, or resume from a ``start`` reached by earlier runs."""
        start = (start or self._start).with_keys_renamed(self._names)
        result_dfs = []
        if self._small is not None:
            result_dfs.append(self._search_in_tasks(start.attach(self._small), rules))
        if self._outlines is not None:
            result_dfs.append(self._outlines.search(start, rules))
        key_exprs = [f"{alias} AS {quoted(key)}" for key, alias in self._names.items()]
        result_exprs = [
            f"{_BOUNDARIES_EXPR} AS boundaries",
            "start_score",
            "score",
            "trace",
            "tallies",
        ]
        fitted_df = reduce(
            DataFrame.union,
            [df.selectExpr(*key_exprs, *result_exprs) for df in result_dfs],
        )
        return Binning(fitted_df, list(self._names))

    def _packed(self, entries_df: DataFrame, entry_count: int) -> DataFrame:
        """Collect entries into one row per group. Only for groups :class:`Grids` considers small.

        ``collect_list`` buffers cannot spill as they grow, so the partition count scales with the
        number of entries.
        """
        keys = self._counts.keys
        grouped = entries_df.repartition(
            estimate_task_count(entries_df.sparkSession, entry_count), *keys
        ).groupBy(*keys)
        return grouped.agg(
            expr("min(value) AS minimum"),
            expr("max(value) AS maximum"),
            expr("collect_list(struct(value, label, row_count)) AS entries"),
        )

    def _search_in_tasks(self, groups_df: DataFrame, rules: Rules) -> DataFrame:
        passthrough_cols = [*self._counts.keys, "minimum", "maximum", "cuts"]
        fit_batches = partial(tasks.fit_groups, carried=passthrough_cols, rules=rules)
        label_type = self._counts.table.schema["label"].dataType
        return groups_df.mapInArrow(
            fit_batches, result_schema(groups_df, passthrough_cols, label_type)
        )
