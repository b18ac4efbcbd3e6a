"""Minimum redundancy maximum relevance (mRMR) selection on binned vectors (Peng et al., 2005).

Relevance and redundancy are measured as mutual information, in bits. Vectors stay sparse: a row
lists only the dimensions whose value is outside the bin containing zero, and the remaining cells of
each contingency table are derived by subtraction.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from classbins.fitting.search import fit
from classbins.functions.bins import CUTS_EXPR, count_below
from classbins.functions.values import Classes, class_label, named
from classbins.operators.boundaries import join_fitted_bins
from classbins.operators.vectors import LabelledVectors, explode_vectors
from classbins.plans.storage import scratch, store

# The class label is treated as an extra dimension.
_LABEL_DIMENSION = -1
_TIE_TOLERANCE = 1e-12
_SELECTION_SCHEMA = "pick_no int, dimension int, relevance double, redundancy double"

# Contingency table adjustments for ``n`` rows with states ``x`` and ``y``.
_JOINT_COUNTS_EXPR = "stack(4, x, y, n, x, 0, -n, 0, y, -n, 0, 0, n) AS (x, y, n)"
# Each cell contributes to the joint entropy and to both marginal entropies.
_MARGINALS_EXPR = "stack(3, 1, x, y, -1, x, NULL, -1, NULL, y) AS (sign, x, y)"


def select_dimensions(
    table: DataFrame, vector_col: str, label: str, count: int
) -> DataFrame:
    """Greedily select up to ``count`` dimensions of the labelled vectors using mRMR.

    Only dimensions with at least one cut are considered. Each step maximizes ``relevance`` (mutual
    information with the class) minus ``redundancy`` (mean mutual information with the dimensions
    already selected); ties go to the lowest ``dimension``. Each pass computes mutual information
    for a selected dimension and the likely next candidates, returning one value per dimension pair.
    """
    selected: list[tuple[int, int, float, float]] = []
    with scratch(table.sparkSession):
        states = _SparseBinStates(table, vector_col, label)
        mi_cache = states.information([_LABEL_DIMENSION])
        relevance = {
            dim: mi
            for dim, mi in mi_cache[_LABEL_DIMENSION].items()
            if dim != _LABEL_DIMENSION
        }
        while relevance and len(selected) < count:
            selected_mi = [mi_cache[dim] for _, dim, _, _ in selected]
            redundancy = {
                dim: fmean([mi[dim] for mi in selected_mi] or [0]) for dim in relevance
            }
            scores = {dim: relevance[dim] - redundancy[dim] for dim in relevance}
            max_score = max(scores.values())
            best_dim = min(
                dim for dim in scores if scores[dim] >= max_score - _TIE_TOLERANCE
            )
            selected.append(
                (
                    len(selected) + 1,
                    best_dim,
                    relevance.pop(best_dim),
                    redundancy[best_dim],
                )
            )
            if best_dim not in mi_cache and relevance and len(selected) < count:
                candidates = sorted(
                    relevance.keys() - mi_cache.keys(), key=scores.get, reverse=True
                )
                mi_cache |= states.information(
                    [best_dim, *candidates[: 2 * (count - len(selected))]]
                )
    return table.sparkSession.createDataFrame(selected, _SELECTION_SCHEMA).coalesce(1)


class _SparseBinStates:
    """Sparse encoding of labelled vectors that stores only dimensions with a nonzero *state*.

    The state is 0 for the bin containing zero, -1 for NaN and the bin ID otherwise.
    """

    def __init__(self, table: DataFrame, vector_col: str, label: str):
        label_expr = class_label(table, label, Classes.EXACT).alias("label")
        valid_df = table.select(named(vector_col).alias("vector"), label_expr).dropna()
        points = store(valid_df.withColumn("point", monotonically_increasing_id()))
        vectors = LabelledVectors.of(points.table, "vector", "label")
        fitted_df = fit(vectors.observations()).view(
            "boundaries", f"{count_below(CUTS_EXPR, '0D')} + 1 AS zero_bin"
        )
        entries_df = explode_vectors(points.table, "vector", ["point"])
        multi_bin_df = fitted_df.filter("size(boundaries) > 2")
        classes_df = vectors.classes.with_idx(points.table)
        states_df = (
            join_fitted_bins(entries_df, "value", multi_bin_df, ["dimension"], "inner")
            .filter("NOT bin_id <=> zero_bin")
            .selectExpr("point", "dimension", "coalesce(bin_id, -1) AS x")
            .union(
                classes_df.selectExpr("point", f"{_LABEL_DIMENSION}", "class_idx + 1")
            )
        )
        self._rows = points.rows
        point_states_df = states_df.groupBy("point").agg(
            expr("collect_list(struct(dimension, x)) AS states")
        )
        self._points = store(point_states_df).table
        marginals_df = (
            self._points.select(inline("states")).groupBy("dimension", "x").count()
        )
        self._margins = store(marginals_df.withColumnRenamed("count", "n")).table

    def information(self, dimensions: Sequence[int]) -> dict[int, dict[int, float]]:
        """Return the mutual information between each of ``dimensions`` and every dimension."""
        pair_keys = ["other", "dimension"]
        dimensions_sql = ", ".join(map(str, dimensions))
        other_states_expr = f"inline(filter(states, state -> state.dimension IN ({dimensions_sql}))) AS (other, y)"
        joint_counts_df = (
            self._points.selectExpr("states", other_states_expr)
            .selectExpr("other", "y", "inline(states)")
            .groupBy(*pair_keys, "x", "y")
            .agg(expr("count(*) AS n"))
            .selectExpr(*pair_keys, _JOINT_COUNTS_EXPR)
        )
        mutual_info_df = (
            joint_counts_df.unionByName(self._as_if_disjoint(dimensions))
            .selectExpr(*pair_keys, "n", _MARGINALS_EXPR)
            .groupBy(*pair_keys, "sign", "x", "y")
            .agg(expr(f"sum(n) / {self._rows} AS share"))
            .groupBy(*pair_keys)
            .agg(expr("greatest(sum(sign * share * log2(share)), 0D)"))
        )
        mutual_info: dict[int, dict[int, float]] = {other: {} for other in dimensions}
        for other, dim, mi in mutual_info_df.collect():
            mutual_info[other][dim] = mi
        return mutual_info

    def _as_if_disjoint(self, dimensions: Sequence[int]) -> DataFrame:
        """Build the contingency tables assuming no row has a nonzero state in both dimensions."""
        marginals = self._margins.filter(col("dimension").isin(*dimensions)).collect()
        cells = [(other, 0, self._rows) for other in dimensions]
        cells += [
            cell
            for other, y, n in marginals
            for cell in ((other, y, n), (other, 0, -n))
        ]
        cells_sql = ", ".join(f"({other}, {y}, {n}L)" for other, y, n in cells)
        first_row_df = (
            self._margins.select("dimension")
            .distinct()
            .selectExpr(
                "dimension", "0 AS x", f"inline(array({cells_sql})) AS (other, y, n)"
            )
        )
        first_column_df = self._margins.withColumn(
            "other", explode(lit(list(dimensions)))
        ).selectExpr("other", "dimension", "0 AS y", "stack(2, x, n, 0, -n) AS (x, n)")
        return first_row_df.unionByName(first_column_df)
