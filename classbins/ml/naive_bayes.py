"""Naive Bayes on binned features, with support for missing values.

Spark's built-in ``NaiveBayes`` has no categorical model and cannot skip a missing feature per row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, element_at, expr, lit

from classbins.fitting.columns import fit_columns
from classbins.functions.bins import bin_numbers
from classbins.functions.sql import double_array_sql, nested_double_array_sql
from classbins.functions.values import class_label
from classbins.operators.classes import class_sizes


@dataclass(frozen=True)
class BinnedNaiveBayes:
    """A categorical naive Bayes model whose size depends on features and classes, not row count."""

    class_rows: dict[Any, int]
    """Training row count per class, in ascending class order."""
    boundaries: dict[str, list[float]]
    log_likelihoods: dict[str, list[list[float]]]
    """Indexed by feature, bin and class, with Laplace (add-one) smoothing."""

    @classmethod
    def train(cls, df: DataFrame, features: Sequence[str], label: str) -> Self:
        """Fit the bins and reuse their per-class counts to estimate the likelihoods."""
        class_counts = class_sizes(df.select(class_label(df, label).alias("label")))
        if not class_counts:
            raise ValueError(f"No row has a class in {label!r}")
        class_to_index = {
            class_value: index for index, class_value in enumerate(class_counts)
        }
        boundaries, log_likelihoods = {}, {}
        fitted_df = fit_columns(df, features, label).view("boundaries", "tallies")
        for row in sorted(
            fitted_df.collect(), key=lambda row: features.index(row.feature)
        ):
            smoothed = np.ones((len(row.boundaries) - 1, len(class_counts)))
            for entry in row.tallies:
                smoothed[
                    entry.bin_id - 1, class_to_index[entry.label]
                ] += entry.row_count
            boundaries[row.feature] = row.boundaries
            log_likelihoods[row.feature] = np.log(
                smoothed / smoothed.sum(axis=0)
            ).tolist()
        return cls(class_counts, boundaries, log_likelihoods)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, the most likely class (smallest on ties), and its ``probability``."""
        bin_cols, likelihood_cols = {}, {}
        bin_exprs = bin_numbers(self.boundaries, above="clamp", nan="null")
        for index, (feature, bin_id) in enumerate(bin_exprs.items()):
            bin_cols[f"_bin_{index}"] = bin_id
            missing_log_likelihoods = [0.0] * len(self.class_rows)
            lookup_sql = nested_double_array_sql(
                [missing_log_likelihoods, *self.log_likelihoods[feature]]
            )
            likelihood_cols[f"_evidence_{index}"] = expr(
                f"get({lookup_sql}, coalesce(_bin_{index}, 0))"
            )

        log_priors_sql = double_array_sql(map(math.log, self.class_rows.values()))
        log_score_sql = " + ".join(
            ["prior", *[f"{name}[idx]" for name in likelihood_cols]]
        )
        log_scores = expr(
            f"transform({log_priors_sql}, (prior, idx) -> {log_score_sql})"
        )
        argmax_position = expr("int(array_position(_weights, _heaviest))")
        probability_sql = "1 / aggregate(_weights, 0D, (sum, weight) -> sum + exp(weight - _heaviest))"
        return (
            df.withColumns(bin_cols)
            .withColumns(likelihood_cols)
            .withColumn("_weights", log_scores)
            .withColumn("_heaviest", array_max("_weights"))
            .withColumn(
                "predicted", element_at(lit(list(self.class_rows)), argmax_position)
            )
            .withColumn("probability", expr(probability_sql))
            .drop("_weights", "_heaviest", *bin_cols, *likelihood_cols)
        )
