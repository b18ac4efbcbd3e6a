"""A single-feature classifier that predicts the majority class of each bin."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    pmod,
)

from classbins.fitting.columns import fit_column
from classbins.fitting.search import fit
from classbins.functions.bins import bin_number
from classbins.functions.values import class_label, feature_value, is_number
from classbins.operators.bins import count_by_bin_and_label
from classbins.operators.boundaries import join_fitted_bins
from classbins.operators.frequencies import ClassCounts
from classbins.operators.observations import unpivot_features


@dataclass(frozen=True)
class MajorityClassifier:
    """Fitted boundaries and each bin's class. Out-of-range values are clamped to the end bins."""

    feature: str
    label: str
    boundaries: list[float]
    predictions: list[Any]

    @classmethod
    def train(cls, df: DataFrame, feature: str, label: str) -> Self:
        """Fit bins for ``feature`` against ``label``. Ties in a bin go to the smallest class."""
        bins = fit_column(df, feature, label).bins().collect()
        bins.sort(key=lambda row: row.bin_id)
        boundaries = [bins[0].lo, *[row.hi for row in bins]]
        return cls(feature, label, boundaries, [row.top_class for row in bins])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``bin_id`` and ``predicted``, both null where the feature is null or NaN."""
        bin_id = bin_number(self.feature, self.boundaries, above="clamp", nan="null")
        predicted = element_at(lit(self.predictions), col("bin_id"))
        return df.withColumn("bin_id", bin_id).withColumn("predicted", predicted)

    def confusion(self, df: DataFrame) -> DataFrame:
        """Return the confusion matrix: ``row_count`` per observed (``label``, ``predicted``)."""
        grouped = self._checked(df).groupBy("label", "predicted")
        return grouped.agg(count("*").alias("row_count"))

    def drift(self, df: DataFrame, period: Column) -> DataFrame:
        """Report drift in the bin distribution and per-bin accuracy over time.

        Returns one row per ``period`` and ``bin_id`` with ``row_count``, its ``share`` of the
        period's rows, and ``agreement``, the fraction of rows whose label matches the bin's class.
        """
        agreement = expr("count_if(label = predicted) / count(*) AS agreement")
        bin_stats_df = (
            self._checked(df, period.alias("period"))
            .groupBy("period", "bin_id")
            .agg(count("*").alias("row_count"), agreement)
        )
        share = col("row_count") / F.sum("row_count").over(Window.partitionBy("period"))
        return bin_stats_df.select(
            "period", "bin_id", "row_count", share.alias("share"), "agreement"
        )

    def _checked(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return predictions for the rows that have both a valid feature value and a label."""
        label = class_label(df, self.label)
        valid_df = df.filter(
            label.isNotNull() & is_number(feature_value(df, self.feature))
        )
        return self.predict(valid_df).select(
            *extra_cols, label.alias("label"), "bin_id", "predicted"
        )


def cross_validate(
    df: DataFrame, feature: str, label: str, row_id: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation, testing on each fold after training on the others.

    A row's fold is the integer ``row_id`` modulo ``folds``, which keeps duplicates in one fold.
    The input is scanned once and all folds are fitted in one search. Returns ``bin_count``,
    ``train_score``, ``test_rows`` and ``accuracy`` for each ``fold`` with training and test rows.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    extra_cols = {
        "fold": pmod(row_id, lit(folds)).cast("int"),
        "label": class_label(df, label),
    }
    fold_counts_df = ClassCounts.of(
        unpivot_features(df, [feature], extra_cols).drop("feature_no")
    ).table
    other_folds = array(
        *[expr(f"(fold + {shift}) % {folds}") for shift in range(1, folds)]
    )
    binning = fit(fold_counts_df.withColumn("fold", explode(other_folds))).stored()

    binned_df = join_fitted_bins(
        fold_counts_df, "value", binning.view("boundaries"), ["fold"], "inner"
    )
    predictions_df = binning.bins().select("fold", "bin_id", "top_class")
    accuracy = expr(
        "sum(if(label = top_class, row_count, 0)) / sum(row_count) AS accuracy"
    )
    test_metrics_df = (
        count_by_bin_and_label(binned_df, ["fold", "bin_id"])
        .join(predictions_df, ["fold", "bin_id"])
        .groupBy("fold")
        .agg(F.sum("row_count").alias("test_rows"), accuracy)
    )
    return (
        binning.summary()
        .withColumnRenamed("score", "train_score")
        .join(test_metrics_df, "fold")
    )
