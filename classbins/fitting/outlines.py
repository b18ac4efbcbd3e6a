"""Exact fits for groups that are too large for a single task, without a full sort.

Each large group is summarized as a *cumulative histogram*: its cumulative class counts at a bounded
number of *points*, initially the maximum value in each grid cell. Two steps then alternate.

1. A task computes a draft of the whole fit from the histogram. For each round it bounds the score
   of any cut between two points, and lists the *candidate cells* that could improve on the draft.
2. Spark reads those cells. If they fit in a task, they are *expanded*: all their values become
   points. Otherwise Spark sorts them within partitions and scores every value, and only each
   round's *best candidate* becomes a point, provided that it improves on the draft.

When no candidate can improve on the draft, it is the exact fit. Every pass expands a cell or
finalizes a round, so the loop terminates, usually in one to three passes regardless of the number
of cuts. A feature that separates its classes has a clear best cut and few candidate cells. For pure
noise, every cell is a candidate once.
"""

from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, inline, lit, struct
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from classbins.fitting.binning import result_schema
from classbins.fitting.drafts import DOUBT, draft_groups
from classbins.fitting.greedy import MARGIN, Rules, exact_gain
from classbins.fitting.grids import Grids
from classbins.fitting.start import InitialState
from classbins.functions.scores import score_after_split, term
from classbins.operators.classes import ClassBlocks
from classbins.operators.frequencies import ClassCounts
from classbins.plans.joins import LookupTable
from classbins.plans.limits import TASK_ENTRIES
from classbins.plans.ordering import running_sum_sql
from classbins.plans.sizing import estimate_task_count
from classbins.plans.storage import MaterializedTable, store

_BEST_CANDIDATE_SCHEMA = "struct<cell: int, value: double, in_cell: array<bigint>>"
# Number of class counts that take about as much memory as a plain row.
_COUNTS_PER_ROW = 8

# The largest class count and the row count on each side of a cut within a candidate cell.
# ``in_cell`` holds the cell's cumulative class counts up to the cut value.
_LEFT_COUNT_EXPRS = (
    "array_max(zip_with(left, in_cell, (a, b) -> a + b))",
    "left_rows + rows_in_cell",
)
_RIGHT_COUNT_EXPRS = (
    "array_max(zip_with(right, in_cell, (a, b) -> a - b))",
    "right_rows - rows_in_cell",
)
_TOP_COUNT_EXPR = "array_max(zip_with(left, right, (a, b) -> a + b))"
_SPLIT_SCORE_EXPR = score_after_split(
    term(*_LEFT_COUNT_EXPRS), term(*_RIGHT_COUNT_EXPRS), "other_terms", "bin_count"
)


class CumulativeHistograms:
    """Cumulative histograms of the large groups. Points added by a search are reused by the next."""

    def __init__(self, counts: ClassCounts, grids: Grids, stepwise: bool):
        self._keys = counts.keys
        self._task_entries = TASK_ENTRIES.of(counts.table.sparkSession)
        self._look_ahead = self._task_entries if stepwise else 0
        self._label_type = counts.table.schema["label"].dataType
        self._blocks = ClassBlocks.of(counts.table, grids.classes)
        self._grids = grids
        entries = grids.entries_in_cells()
        entry_schema = entries.select("cell", "value", "label", "row_count").schema
        self._outlines = (
            entries.groupBy(*self._keys, "cell", "label")
            .agg(
                F.expr("min(value) AS minimum"),
                F.expr("max(value) AS value"),
                F.expr("sum(row_count) AS row_count"),
                F.expr("count(*) AS entries"),
            )
            .groupBy(*self._keys)
            .agg(
                F.expr("min(minimum) AS minimum"),
                F.expr("max(value) AS maximum"),
                F.expr(
                    "collect_list(struct(cell, value, label, row_count, entries)) AS cells"
                ),
                F.expr(
                    f"cast(array() AS array<{entry_schema.simpleString()}>) AS opened"
                ),
                F.expr(f"cast(array() AS array<{_BEST_CANDIDATE_SCHEMA}>) AS winners"),
            )
            .join(grids.lookup.hinted(), self._keys)
        )

    def search(self, initial_state: InitialState, rules: Rules) -> DataFrame:
        """Run the search and return one result row per group."""
        pending = initial_state.attach(self._outlines).withColumn("settled", lit(0))
        finished = []
        while True:
            drafts = self._draft(pending, rules)
            finished.append(drafts.table.where("size(doubts) = 0"))
            if not drafts.figures["doubts"]:
                break
            unresolved = replace(drafts, table=drafts.table.where("size(doubts) > 0"))
            if unresolved.figures["open_entries"] <= self._task_entries:
                refined = self._open_cells(unresolved)
            else:
                refined = self._add_winners(unresolved, rules)
            pending = refined.select(pending.columns)
        results = reduce(DataFrame.unionByName, finished)
        self._outlines = results.select(self._outlines.columns)
        return results

    def _draft(self, histograms: DataFrame, rules: Rules) -> MaterializedTable:
        """Materialize each group's draft fit and measure the tables needed to verify the drafts."""
        schema = (
            result_schema(histograms, histograms.columns, self._label_type)
            .add("classes", ArrayType(self._label_type))
            .add("doubts", ArrayType(from_arrow_type(DOUBT)))
            .add("doubt_bytes", "long")
            .add("to_open", ArrayType(IntegerType()))
            .add("open_bytes", "long")
            .add("open_entries", "long")
        )
        draft_partition = partial(
            draft_groups, rules=rules, look_ahead=self._look_ahead
        )
        return store(
            histograms.mapInArrow(draft_partition, schema),
            doubts="sum(size(doubts))",
            doubt_bytes="sum(doubt_bytes)",
            open_bytes="sum(open_bytes)",
            open_entries="max(open_entries)",
            doubted_entries="sum(if(size(doubts) > 0, open_entries, 0))",
        )

    def _entries_of(self, drafts: MaterializedTable, cells_expr: str) -> DataFrame:
        """Return the entries in a subset of the ``to_open`` cells, with their group's ``classes``."""
        cells = drafts.table.selectExpr(
            *self._keys, "classes", f"explode({cells_expr}) AS cell"
        )
        lookup = LookupTable(cells, drafts.figures["open_bytes"])
        entries = self._grids.entries_in_cells(to_open=drafts.table)
        return entries.join(lookup.hinted(), [*self._keys, "cell"])

    def _open_cells(self, drafts: MaterializedTable) -> DataFrame:
        """Expand each draft's ``to_open`` cells by appending their entries to ``opened``."""
        fetched = (
            self._entries_of(drafts, "to_open")
            .groupBy(*self._keys)
            .agg(
                F.expr("collect_list(struct(cell, value, label, row_count)) AS fetched")
            )
        )
        joined = drafts.table.join(fetched.hint("merge"), self._keys)
        return joined.withColumn("opened", concat("opened", "fetched"))

    def _add_winners(self, drafts: MaterializedTable, rules: Rules) -> DataFrame:
        """Append each round's best candidate to the draft's ``winners``.

        ``settled`` advances to the first round that has one, or else to the last round checked.
        """
        candidates = self._candidates(drafts)
        if not rules.min_is_candidate:
            candidates = candidates.where("value > minimum")
        candidates = candidates.withColumn("winner", struct("cell", "value", "in_cell"))
        select_best = (
            _select_best_candidates_exact if rules.exact else _select_best_candidates
        )
        best_per_round = select_best(candidates, [*self._keys, "round_no"])
        updates = best_per_round.groupBy(*self._keys).agg(
            F.expr("collect_list(winner) AS found"),
            F.expr("min(round_no) AS overturned"),
        )
        return drafts.table.join(updates.hint("merge"), self._keys, "left").withColumns(
            {
                "winners": F.expr("concat(winners, coalesce(found, array()))"),
                "settled": F.expr("coalesce(overturned, array_max(doubts.round_no))"),
            }
        )

    def _candidates(self, drafts: MaterializedTable) -> DataFrame:
        """Return one row per ``doubts`` record and value in its cell that splits its bin."""
        cell_keys = [*self._keys, "cell"]
        cells = drafts.table.select(
            *self._keys, "minimum", inline("doubts")
        ).withColumns(
            {
                f"{side}_rows": F.expr(f"aggregate({side}, 0L, (a, b) -> a + b)")
                for side in ("left", "right")
            }
        )
        block_keys = [*cell_keys, "block"]
        cumsums = ", ".join(
            running_sum_sql(expr, block_keys, "value") for expr in self._blocks.sums()
        )
        entries = self._entries_of(drafts, "array_distinct(doubts.cell)")
        indexed = entries.withColumn(
            "class_idx", F.expr("array_position(classes, label) - 1")
        )
        weight = 2 + self._blocks.classes // _COUNTS_PER_ROW
        num_partitions = estimate_task_count(
            entries.sparkSession, weight * drafts.figures["doubted_entries"]
        )
        block_counts = (
            self._blocks.spread(indexed.repartition(num_partitions, *cell_keys))
            .groupBy(*block_keys, "value")
            .agg(
                F.expr(f"array({cumsums}) AS in_cell"),
                F.expr(
                    f"{running_sum_sql('sum(row_count)', block_keys, 'value')} AS rows_in_cell"
                ),
            )
        )
        return (
            self._blocks.gather(block_counts, "in_cell")
            .join(LookupTable(cells, drafts.figures["doubt_bytes"]).hinted(), cell_keys)
            .where("left_rows + rows_in_cell > 0 AND right_rows - rows_in_cell > 0")
        )


def _select_best_candidates(candidates: DataFrame, round_keys: list[str]) -> DataFrame:
    """Select each round's best candidate, if it improves on the draft."""
    return (
        candidates.withColumn("merit", F.expr(f"array({_SPLIT_SCORE_EXPR}, -value)"))
        .where("merit > array(score_to_beat, -cut_to_beat)")
        .groupBy(*round_keys)
        .agg(F.expr("max_by(winner, merit) AS winner"))
    )


def _select_best_candidates_exact(
    candidates: DataFrame, round_keys: list[str]
) -> DataFrame:
    """Select each round's best candidate by exact gain, unless it is clearly worse than the draft.

    Candidates are reduced per cell first, so that no single task receives all of a group's ties.
    """

    def select_best_row(ties: pa.Table) -> pa.Table:
        ties = ties.sort_by("value")
        gains = list(map(exact_gain, ties["counts"].to_pylist()))
        return ties.slice(gains.index(max(gains)), 1)

    cell_keys = [*round_keys, "cell"]
    counts_sql = ", ".join([*_LEFT_COUNT_EXPRS, *_RIGHT_COUNT_EXPRS, _TOP_COUNT_EXPR])
    # If the draft has no cut, ``cut_to_beat`` is negative infinity, which is also a valid value.
    near_ties = (
        candidates.withColumn("score", F.expr(_SPLIT_SCORE_EXPR))
        .where("value != cut_to_beat OR value = double('-inf')")
        .where(col("score") * MARGIN >= col("score_to_beat"))
        .withColumn("highest", F.max("score").over(Window.partitionBy(*cell_keys)))
        .where(col("score") * MARGIN >= col("highest"))
        .selectExpr(*cell_keys, "value", "winner", f"array({counts_sql}) AS counts")
    )
    best_per_cell = near_ties.groupBy(*cell_keys).applyInArrow(
        select_best_row, near_ties.schema
    )
    return best_per_cell.groupBy(*round_keys).applyInArrow(
        select_best_row, near_ties.schema
    )
