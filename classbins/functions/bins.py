"""Expressions that map values to bin numbers.

*Boundaries* are ascending, may repeat and are indexed from 0. Bin ``i`` spans boundary ``i - 1``
(exclusive) to boundary ``i`` (inclusive), and bin 1 also includes all lower values. The *cuts* are
the interior boundaries, that is, all but the first and the last.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, expr, get, isnull, lit, when

from classbins.functions.sql import double, double_array_sql, quoted
from classbins.functions.values import as_double
from classbins.plans.fences import with_pushdown_barrier

AboveRangePolicy = Literal["error", "null", "clamp"]
NanPolicy = Literal["error", "null"]

# SQL expressions over an array column named ``boundaries``.
CUTS_EXPR = "slice(boundaries, 2, array_size(boundaries) - 2)"
BIN_COUNT_EXPR = "(array_size(boundaries) - 1)"
INTERVALS_EXPR = f"""
    transform(
        sequence(1, {BIN_COUNT_EXPR}),
        id -> named_struct('bin_id', id, 'lo', boundaries[id - 1], 'hi', boundaries[id]))
"""

# Spark generates one method for a whole projection, and the JVM does not JIT-compile very long
# methods. Above this many comparisons in total, a loop is faster than inlining them.
_MAX_INLINE_COMPARISONS = 100

# Pushing a filter through an unrolled search doubles the expression at each step, so longer
# searches use a loop.
_MAX_UNROLLED_STEPS = 10


def bin_by_cuts(feature: str, cuts: Sequence[float]) -> Column:
    """Return the bin number of ``feature``: 1 plus the number of ``cuts`` below its value.

    ``cuts`` must be ascending, and the column must contain doubles with no nulls or NaNs.
    """
    build_search = (
        _inline_search if len(cuts) <= _MAX_INLINE_COMPARISONS else _looped_search
    )
    return expr(build_search(quoted(feature), cuts))


def bin_number(
    feature: str,
    boundaries: Sequence[float],
    *,
    above: AboveRangePolicy = "error",
    nan: NanPolicy = "error",
) -> Column:
    """Return the 1-based bin number of column ``feature``. Nulls are preserved.

    ``above`` controls how values above the last boundary are handled: fail the job, return null or
    clamp to the last bin. ``nan`` controls whether NaN fails the job or returns null.
    """
    return bin_numbers({feature: boundaries}, above=above, nan=nan)[feature]


def bin_numbers(
    boundaries_by_feature: Mapping[str, Sequence[float]],
    *,
    above: AboveRangePolicy,
    nan: NanPolicy,
) -> dict[str, Column]:
    """Build :func:`bin_number` expressions for multiple features binned in a single projection."""
    if above not in get_args(AboveRangePolicy) or nan not in get_args(NanPolicy):
        raise ValueError(f"Unknown treatment of values without a bin: {above=}, {nan=}")
    num_comparisons = sum(
        len(boundaries) + 2 for boundaries in boundaries_by_feature.values()
    )
    build_search = (
        _inline_search if num_comparisons <= _MAX_INLINE_COMPARISONS else _looped_search
    )
    bin_exprs = {}
    for feature, boundaries in boundaries_by_feature.items():
        _validate_boundaries(boundaries)
        value = as_double(feature)
        upper_bound = float(boundaries[-1])
        error_message_sql = (
            f"'Value ' || {value} || ' has no bin; the last boundary is {upper_bound}'"
        )
        policy_exprs = {
            "error": f"raise_error({error_message_sql})",
            "null": "NULL",
            "clamp": len(boundaries) - 1,
        }
        bin_exprs[feature] = expr(f"""
            CASE WHEN {value} <= {double(upper_bound)} THEN {build_search(value, boundaries[1:-1])}
                 WHEN isnan({value}) THEN {policy_exprs[nan]}
                 WHEN {value} IS NOT NULL THEN {policy_exprs[above]} END
        """)
    return bin_exprs


def _inline_search(value: str, cuts: Sequence[float], first_bin: int = 1) -> str:
    if len(cuts) == 0:
        return str(first_bin)
    middle = len(cuts) // 2
    lower_sql = _inline_search(value, cuts[:middle], first_bin)
    upper_sql = _inline_search(value, cuts[middle + 1 :], first_bin + middle + 1)
    return f"if({value} <= {double(cuts[middle])}, {lower_sql}, {upper_sql})"


def _looped_search(value: str, cuts: Sequence[float]) -> str:
    return f"{_looped_count(double_array_sql(cuts), value, _binary_search_steps(len(cuts)))} + 1"


def _validate_boundaries(boundaries: Sequence[float]) -> None:
    if len(boundaries) < 2:
        raise ValueError("A binning needs at least two boundaries")
    if any(map(math.isnan, boundaries)) or any(
        lo > hi for lo, hi in pairwise(boundaries)
    ):
        raise ValueError(f"Boundaries must be ascending numbers: {list(boundaries)}")


def range_status(
    value: Column, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    """Classify a value as 'missing', or 'above', 'below' or 'inside' the bounds. NaN is 'above'."""
    return (
        when(isnull(value), "missing")
        .when(value > upper_bound, "above")
        .when(value < lower_bound, "below")
        .otherwise("inside")
    )


def count_below(array: str, value: str) -> str:
    """Return SQL counting the elements below a value. For many rows, see :func:`with_count_below`."""
    return f"array_size(filter({array}, element -> element < {value}))"


def with_count_below(
    df: DataFrame, output_col: str, array: str, value: str, max_length: int
) -> DataFrame:
    """Add ``output_col`` with the number of elements in an ascending array strictly below a value.

    ``array`` and ``value`` are SQL expressions, and ``max_length`` bounds the array's length. A
    null array or value yields 0. Up to ``_MAX_UNROLLED_STEPS``, the binary search is unrolled into
    one projection per step so that Spark can use codegen; a lambda would be interpreted and would
    copy the array for every row. Before filtering on the result, pass it through
    :func:`~classbins.plans.fences.with_pushdown_barrier`.
    """
    steps = _binary_search_steps(max_length)
    if len(steps) > _MAX_UNROLLED_STEPS:
        return df.withColumn(output_col, expr(_looped_count(array, value, steps)))
    return _with_unrolled_count(df, output_col, array, value, steps)


def with_compiled_count_below(
    df: DataFrame, output_col: str, array: str, value: str, max_length: int
) -> DataFrame:
    """Like :func:`with_count_below`, but always unrolled and with a predicate pushdown barrier."""
    counted_df = _with_unrolled_count(
        df, output_col, array, value, _binary_search_steps(max_length)
    )
    return with_pushdown_barrier(counted_df, output_col, output_col)


def bisect(array: Column, value: Column, max_length: int) -> Column:
    """Compute :func:`with_count_below` as a loop over Columns, which may be lambda arguments."""

    def search_step(offset: Column, step: Column) -> Column:
        return when(get(array, offset + step - 1) < value, offset + step).otherwise(
            offset
        )

    return aggregate(lit(_binary_search_steps(max_length)), lit(0), search_step)


def _with_unrolled_count(
    df: DataFrame, output_col: str, array: str, value: str, steps: Sequence[int]
) -> DataFrame:
    df = df.withColumn(output_col, lit(0))
    for step in steps:
        df = df.withColumn(
            output_col, expr(_search_step_sql(array, value, output_col, step))
        )
    return df


def _binary_search_steps(length: int) -> list[int]:
    """Return the binary search step sizes for an array length, as descending powers of two."""
    return [1 << power for power in reversed(range(max(length, 1).bit_length()))]


def _search_step_sql(array: str, value: str, offset: str, step: int | str) -> str:
    return f"{offset} + if(get({array}, {offset} + ({step} - 1)) < {value}, {step}, 0)"


def _looped_count(array: str, value: str, steps: Sequence[int]) -> str:
    step_sql = _search_step_sql(array, value, "_found", "_step")
    return f"aggregate(array({', '.join(map(str, steps))}), 0, (_found, _step) -> {step_sql})"
