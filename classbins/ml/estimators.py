"""Estimators and models for ``pyspark.ml`` that can be saved, loaded and used in a ``Pipeline``."""

from collections.abc import Callable
from typing import Any, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from classbins.fitting.columns import fit_columns
from classbins.fitting.search import NothingToFit
from classbins.fitting.vectors import dense_bins, fit_dense_cuts
from classbins.functions.bins import bin_numbers
from classbins.functions.values import named


def _param(name: str, doc: str, converter: Callable = TypeConverters.toString) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=converter)


class _Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base pipeline stage that accepts its params as keyword arguments and persists only those."""

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        """Set any of the stage's parameters."""
        return self._set(**params)


class _ColumnParams(_Stage, HasInputCols, HasOutputCols):
    above = _param(
        "above", "for a value over the fitted maximum: 'error', 'null' or 'clamp'"
    )
    nan = _param("nan", "for NaN: 'error' or 'null'")

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(above="clamp", nan="error")


class ColumnBinnerModel(_ColumnParams, Model):
    """Writes the bin numbers of ``inputCols`` to ``outputCols``, or in place if those are unset."""

    boundaries = _param(
        "boundaries",
        "the boundaries of each input column",
        TypeConverters.toListListFloat,
    )

    def getBoundaries(self) -> dict[str, list[float]]:
        """Return the minimum, cut points and maximum for each input column."""
        return dict(
            zip(self.getInputCols(), self.getOrDefault("boundaries"), strict=True)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = (
            self.getOutputCols()
            if self.isDefined("outputCols")
            else self.getInputCols()
        )
        above = self.getOrDefault("above")
        nan = self.getOrDefault("nan")
        bin_exprs = bin_numbers(self.getBoundaries(), above=above, nan=nan).values()
        return dataset.withColumns(dict(zip(output_cols, bin_exprs, strict=True)))


class ColumnBinner(_ColumnParams, HasLabelCol, Estimator):
    """Fits bins for each of ``inputCols`` that separate the classes in ``labelCol``.

    Raises :class:`NothingToFit` if an input column has no valid rows, since its range is undefined.
    """

    classes = _param("classes", "how labels become classes: 'auto', 'whole' or 'exact'")
    nulls = _param("nulls", "for null values and labels in the fit: 'skip' or 'zero'")

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(classes="auto", nulls="skip")

    def _fit(self, dataset: DataFrame) -> ColumnBinnerModel:
        features = self.getInputCols()
        classes = self.getOrDefault("classes")
        nulls = self.getOrDefault("nulls")
        binning = fit_columns(
            dataset, features, self.getLabelCol(), classes=classes, nulls=nulls
        )
        boundaries = dict(binning.view("boundaries").collect())
        if unfitted := [feature for feature in features if feature not in boundaries]:
            raise NothingToFit(unfitted[0], self.getLabelCol())
        return self._copyValues(
            ColumnBinnerModel(boundaries=[boundaries[name] for name in features])
        )


class VectorBinnerModel(_Stage, HasInputCol, HasOutputCol, Model):
    """Converts ``inputCol`` to an ML vector of bin numbers, with 0 for null or NaN elements."""

    cuts = _param("cuts", "the cuts of each dimension", TypeConverters.toListListFloat)

    def getCuts(self) -> list[list[float]]:
        """Return the cut points for each dimension, in order."""
        return self.getOrDefault("cuts")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins = dense_bins(dataset, self.getInputCol(), self.getCuts(), missing=0)
        vector = when(isnotnull(named(self.getInputCol())), array_to_vector(bins))
        return dataset.withColumn(self.getOutputCol(), vector)


class VectorBinner(_Stage, HasInputCol, HasOutputCol, HasLabelCol, Estimator):
    """Fits bins for the dimensions of ``inputCol`` that separate the classes in ``labelCol``."""

    dimensions = _param(
        "dimensions",
        "how many leading dimensions to keep; all if unset",
        TypeConverters.toInt,
    )

    def _fit(self, dataset: DataFrame) -> VectorBinnerModel:
        dimensions = (
            self.getOrDefault("dimensions") if self.isDefined("dimensions") else None
        )
        cuts = fit_dense_cuts(
            dataset, self.getInputCol(), self.getLabelCol(), dimensions
        )
        return self._copyValues(VectorBinnerModel(cuts=cuts))
