"""Supervised discretization on Spark: bin numeric features to maximize class separation."""

from classbins.file_job import discretize_files
from classbins.fitting.binning import Binning
from classbins.fitting.columns import (
    discretize,
    discretize_by,
    discretize_columns,
    fit_column,
    fit_columns,
)
from classbins.fitting.greedy import Rules
from classbins.fitting.search import NothingToFit, fit
from classbins.fitting.vectors import fit_vectors
from classbins.functions.values import Classes
from classbins.ml.estimators import (
    ColumnBinner,
    ColumnBinnerModel,
    VectorBinner,
    VectorBinnerModel,
)
from classbins.operators.bins import assign_bins
from classbins.operators.observations import Nulls

__all__ = [
    "Binning",
    "Classes",
    "ColumnBinner",
    "ColumnBinnerModel",
    "NothingToFit",
    "Nulls",
    "Rules",
    "VectorBinner",
    "VectorBinnerModel",
    "assign_bins",
    "discretize",
    "discretize_by",
    "discretize_columns",
    "discretize_files",
    "fit",
    "fit_column",
    "fit_columns",
    "fit_vectors",
]
