"""Weight of evidence (WoE) encoding of binned features for a given event class."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_if, expr, lit

from classbins.fitting.columns import SINGLE_BIN_BOUNDARIES, fit_columns
from classbins.functions.bins import bin_numbers
from classbins.functions.sql import double_array_sql
from classbins.functions.values import class_label

_REPORT_SCHEMA = """feature string, bin_id int, event_rows bigint, other_rows bigint, weight double,
             information_value double"""


@dataclass(frozen=True)
class WeightOfEvidenceEncoder:
    """Holds each feature's boundaries and its event and non-event counts per bin.

    Bin 0 holds the null and NaN values.
    """

    boundaries: dict[str, list[float]]
    counts: dict[str, np.ndarray]

    @classmethod
    def train(
        cls, df: DataFrame, features: Sequence[str], label: str, event: Any
    ) -> Self:
        """Fit the bins using all classes. Labelled rows skipped by the fit are counted in bin 0."""
        is_event = class_label(df, label) == event
        totals = df.select(count_if(is_event), count_if(~is_event)).first()
        fitted_rows = (
            fit_columns(df, features, label).view("boundaries", "tallies").collect()
        )
        fit_by_feature = {row.feature: row[1:] for row in fitted_rows}
        boundaries, counts = {}, {}
        for feature in features:
            boundaries[feature], class_counts = fit_by_feature.get(
                feature, (SINGLE_BIN_BOUNDARIES, [])
            )
            bin_counts = counts[feature] = np.zeros(
                (len(boundaries[feature]) if class_counts else 1, 2), int
            )
            for entry in class_counts:
                bin_counts[entry.bin_id, int(entry.label != event)] += entry.row_count
            bin_counts[0] = totals - bin_counts.sum(axis=0)
        return cls(boundaries, counts)

    def weights(self, feature: str) -> np.ndarray:
        """Return each bin's WoE: log(fraction of events / fraction of non-events)."""
        event_dist, non_event_dist = self._shares(feature)
        return np.log(event_dist / non_event_dist)

    def information_value(self, feature: str) -> float:
        """Return the divergence between the event and non-event bin distributions (0 if equal)."""
        event_dist, non_event_dist = self._shares(feature)
        return float((event_dist - non_event_dist) @ self.weights(feature))

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` and ``bin_id`` with counts, WoE and information value."""
        records = []
        for feature, bin_counts in self.counts.items():
            weights = self.weights(feature).tolist()
            info_value = self.information_value(feature)
            for bin_id, row_counts in enumerate(bin_counts.tolist()):
                records.append(
                    (feature, bin_id, *row_counts, weights[bin_id], info_value)
                )
        return spark.createDataFrame(records, _REPORT_SCHEMA).coalesce(1)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its bin's WoE, clamping out-of-range values to the end bins.

        If a feature had no numeric values in training, its numeric values are encoded as 0.
        """
        bin_exprs = bin_numbers(self.boundaries, above="clamp", nan="null")
        return df.withColumns(
            {
                feature: expr(double_array_sql([*self.weights(feature), 0]))[
                    coalesce(bin_id, lit(0))
                ]
                for feature, bin_id in bin_exprs.items()
            }
        )

    def _shares(self, feature: str) -> np.ndarray:
        """Return the event and non-event distributions over the bins.

        Adds 0.5 to every count so that empty bins have a finite WoE.
        """
        smoothed = self.counts[feature] + 0.5
        return (smoothed / smoothed.sum(axis=0)).T
