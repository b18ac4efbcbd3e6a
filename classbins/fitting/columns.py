"""Fit and apply bins for the scalar columns of a DataFrame."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from classbins.fitting.binning import Binning
from classbins.fitting.greedy import Rules
from classbins.fitting.search import DEFAULT_RULES, NothingToFit, fit
from classbins.functions.bins import BIN_COUNT_EXPR, NanPolicy, bin_numbers
from classbins.functions.values import Classes
from classbins.operators.bins import assign_bins
from classbins.operators.boundaries import join_fitted_bins
from classbins.operators.frequencies import ClassCounts
from classbins.operators.observations import Nulls, from_columns, with_feature_names

SINGLE_BIN_BOUNDARIES = [-math.inf, math.inf]


class CutPoint(NamedTuple):
    """A bin boundary and its index."""

    cut_id: int
    cut_point: float


class Discretized(NamedTuple):
    """A binned DataFrame and the boundaries used: the minimum, the cuts and the maximum."""

    table: DataFrame
    cut_points: list[CutPoint]

    @property
    def boundaries(self) -> list[float]:
        """The cut point values without their indices."""
        return [point.cut_point for point in self.cut_points]


def fit_columns(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    by: Sequence[str] = (),
    classes: Classes = Classes.AUTO,
    nulls: Nulls = Nulls.SKIP,
    rules: Rules = DEFAULT_RULES,
) -> Binning:
    """Fit each feature separately for each segment of the ``by`` columns, in a single scan."""
    observations_df = from_columns(
        df, features, label, by=by, classes=classes, nulls=nulls
    )
    return Binning(
        with_feature_names(fit(observations_df, rules).table, features),
        [*by, "feature"],
    )


def compute_class_counts(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    classes: Classes = Classes.AUTO,
    nulls: Nulls = Nulls.SKIP,
) -> ClassCounts:
    """Compute the class counts of one feature. Raises :class:`NothingToFit` if there are none."""
    counts = ClassCounts.of(
        from_columns(df, [feature], label, classes=classes, nulls=nulls)
    )
    if not counts.entries:
        raise NothingToFit(feature, label)
    return counts


def fit_column(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    classes: Classes = Classes.AUTO,
    nulls: Nulls = Nulls.SKIP,
) -> Binning:
    """Fit one feature. Raises :class:`NothingToFit` if there are no valid rows."""
    counts = compute_class_counts(df, feature, label, classes=classes, nulls=nulls)
    return Binning(with_feature_names(fit(counts).table, [feature]), ["feature"])


def get_single_group_boundaries(binning: Binning) -> list[float]:
    """Collect the boundaries of a single-group fit, defaulting to one bin for an empty group."""
    rows = binning.table.select("boundaries").collect()
    return rows[0].boundaries if rows else SINGLE_BIN_BOUNDARIES


def boundaries_by_feature(
    binning: Binning, features: Sequence[str]
) -> dict[str, list[float]]:
    """Collect the boundaries of an unsegmented fit. Features with no valid rows get one bin."""
    if list(binning.keys) != ["feature"]:
        raise ValueError(
            "A binning per segment can be large; join it with join_fitted_bins()"
        )
    boundaries = dict(binning.view("boundaries").collect())
    return {
        feature: boundaries.get(feature, SINGLE_BIN_BOUNDARIES) for feature in features
    }


def discretize(
    df: DataFrame,
    feature: str,
    label: str,
    *,
    classes: Classes = Classes.AUTO,
    nulls: Nulls = Nulls.SKIP,
    nan: NanPolicy = "error",
) -> Discretized:
    """Fit ``feature`` against class column ``label`` and replace its values with bin IDs.

    All rows are kept. Unlabelled rows do not affect the fit, and values outside the fitted range
    are clamped to the first or last bin. Nulls are preserved. NaN fails the job unless ``nan`` is
    "null".
    """
    boundaries = get_single_group_boundaries(
        fit_column(df, feature, label, classes=classes, nulls=nulls)
    )
    binned_df = assign_bins(df, feature, boundaries, above="clamp", nan=nan)
    return Discretized(
        binned_df, [CutPoint(*indexed_cut) for indexed_cut in enumerate(boundaries)]
    )


def discretize_columns(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    classes: Classes = Classes.AUTO,
) -> tuple[DataFrame, Binning]:
    """Fit all ``features`` together and replace their values with bin IDs.

    Values outside the fitted range are clamped to the first or last bin; null and NaN map to null.
    """
    binning = fit_columns(df, features, label, classes=classes).stored()
    bin_cols = bin_numbers(
        boundaries_by_feature(binning, features), above="clamp", nan="null"
    )
    return df.withColumns(bin_cols), binning


def discretize_by(
    df: DataFrame,
    feature: str,
    label: str,
    by: Sequence[str],
    *,
    classes: Classes = Classes.AUTO,
) -> DataFrame:
    """Fit and apply one binning per segment, for any number of segments.

    Adds the segment's ``bin_count`` and the row's ``bin_id``, both null for segments with no fit.
    """
    binning = fit_columns(df, [feature], label, by=by, classes=classes)
    boundaries_df = binning.view("boundaries", f"{BIN_COUNT_EXPR} AS bin_count").drop(
        "feature"
    )
    return join_fitted_bins(df, feature, boundaries_df, by)
