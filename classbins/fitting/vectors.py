"""Fit and apply bins for each dimension of labelled vectors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from classbins.fitting.binning import Binning
from classbins.fitting.greedy import Rules
from classbins.fitting.search import fit
from classbins.functions.bins import CUTS_EXPR, bisect, count_below
from classbins.functions.sql import nested_double_array_sql
from classbins.functions.values import is_number
from classbins.functions.vectors import to_padded_array, vector_parts
from classbins.operators.boundaries import join_fitted_bins
from classbins.operators.vectors import LabelledVectors, explode_vectors
from classbins.plans.joins import LookupTable
from classbins.plans.storage import store

VECTOR_RULES = Rules(min_is_candidate=False)


def fit_vectors(
    df: DataFrame, vector_col: str, label_col: str, dimensions: int | None = None
) -> Binning:
    """Fit bins for the leading ``dimensions`` (default: all). A dimension's minimum is never a cut."""
    return fit(
        LabelledVectors.of(df, vector_col, label_col, dimensions).observations(),
        VECTOR_RULES,
    )


def fit_dense_cuts(
    df: DataFrame, vector_col: str, label_col: str, dimensions: int | None = None
) -> list[list[float]]:
    """Fit and return one list of cuts per dimension, in dimension order, as models store them."""
    vectors = LabelledVectors.of(df, vector_col, label_col, dimensions)
    return _collect_cuts(_fit_dimension_boundaries(vectors), vectors.width)


def discretize_dense(
    df: DataFrame, vector_col: str, label_col: str, output: str
) -> DataFrame:
    """Fit all dimensions and add an ``output`` column with each vector's :func:`dense_bins`.

    Cuts that are small enough to broadcast are applied in a projection. Otherwise the vectors are
    exploded and joined to the fitted boundaries by dimension.
    """
    vectors = LabelledVectors.of(df, vector_col, label_col)
    boundary_lookup = LookupTable.of(_fit_dimension_boundaries(vectors))
    if boundary_lookup.small:
        cuts = _collect_cuts(boundary_lookup.table, vectors.width)
        return df.withColumn(output, dense_bins(df, vector_col, cuts))
    indexed_df = store(
        df.withColumn("_row", monotonically_increasing_id()), columnar=True
    ).table
    padded_array = to_padded_array(
        vector_parts(indexed_df, vector_col), vectors.width
    ).cast("array<float>")
    elements_df = indexed_df.select(
        "_row", posexplode(padded_array).alias("dimension", "value")
    )
    bin_id = when(is_number(col("value")), coalesce("bin_id", lit(1))).alias("bin_id")
    ordered_bin_ids = sort_array(collect_list(struct("dimension", bin_id)))["bin_id"]
    binned_df = join_fitted_bins(
        elements_df, "value", boundary_lookup.table, ["dimension"]
    )
    joined_df = indexed_df.join(
        binned_df.groupBy("_row").agg(ordered_bin_ids.alias("_bins")), "_row", "left"
    )
    return joined_df.withColumn(output, col("_bins")).drop("_row", "_bins")


def _fit_dimension_boundaries(vectors: LabelledVectors) -> DataFrame:
    binning = fit(vectors.observations(), VECTOR_RULES)
    return binning.view("boundaries").filter("size(boundaries) > 2")


def _collect_cuts(boundaries_df: DataFrame, width: int) -> list[list[float]]:
    cuts_by_dimension = dict(boundaries_df.selectExpr("dimension", CUTS_EXPR).collect())
    return [cuts_by_dimension.get(dimension, []) for dimension in range(width)]


def dense_bins(
    df: DataFrame,
    vector_col: str,
    cuts: Sequence[Sequence[float]],
    missing: int | None = None,
) -> Column:
    """Map a vector to an array of bin numbers, one per dimension. Null and NaN map to ``missing``."""

    def find_bin(element: Column, dimension_cuts: Column) -> Column:
        num_cuts_below = bisect(
            dimension_cuts, element.cast("float"), max(map(len, cuts), default=0)
        )
        return when(is_number(element), num_cuts_below + 1).otherwise(missing)

    elements = to_padded_array(vector_parts(df, vector_col), len(cuts))
    return zip_with(elements, expr(nested_double_array_sql(cuts)), find_bin)


def bin_sparse_entries(
    df: DataFrame, vector_col: str, binning: Binning, keep: Sequence[str]
) -> DataFrame:
    """Bin wide vectors sparsely, returning one row per stored entry outside the bin containing 0.

    The output columns are ``keep``, ``dimension``, ``bin_id`` and that dimension's ``zero_bin``.
    """
    boundaries_df = binning.view(
        "boundaries", f"{count_below(CUTS_EXPR, '0D')} + 1 AS zero_bin"
    )
    with_cuts_df = boundaries_df.filter("size(boundaries) > 2")
    entries_df = explode_vectors(df, vector_col, keep)
    binned_df = join_fitted_bins(
        entries_df, "value", with_cuts_df, ["dimension"], "inner"
    )
    return binned_df.filter("bin_id != zero_bin").select(
        *keep, "dimension", "bin_id", "zero_bin"
    )
