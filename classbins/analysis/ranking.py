"""Rank features by how well their fitted bins separate the classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, posexplode, row_number

from classbins.fitting.binning import Binning
from classbins.fitting.search import fit
from classbins.functions.values import class_label
from classbins.operators.observations import (
    feature_index_table,
    stack_columns,
    unpivot_features,
    with_feature_names,
)


def rank_features(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Fit and rank every feature against every target class column in a single scan.

    Returns one row per ``target`` and ``feature`` with ``bin_count``, ``score`` and a 1-based
    ``rank_no``.
    """
    labels = {
        f"label_{i}": label
        for i, label in enumerate(_cast_labels_to_common_type(df, targets))
    }
    stacked_labels = stack_columns([col(name) for name in labels]).alias(
        "target_no", "label"
    )
    unpivoted_df = unpivot_features(df, features, labels)
    summary_df = fit(
        unpivoted_df.select("feature_no", "value", stacked_labels)
    ).summary()

    exploded_targets = posexplode(lit(list(targets))).alias("target_no", "target")
    pairs_df = feature_index_table(df, features).select(exploded_targets, "feature_no")
    scored_df = pairs_df.join(summary_df, ["target_no", "feature_no"], "left")
    rank_no = row_number().over(
        Window.partitionBy("target").orderBy(desc("score"), "feature")
    )
    return (
        with_feature_names(scored_df, features)
        .fillna({"bin_count": 1, "score": 0.0})
        .select("target", "feature", "bin_count", "score", rank_no.alias("rank_no"))
    )


def _cast_labels_to_common_type(df: DataFrame, targets: Sequence[str]) -> list[Column]:
    """Return the targets' class labels for stacking, cast to string if their types differ."""
    labels = [class_label(df, target) for target in targets]
    if len({dtype for _, dtype in df.select(labels).dtypes}) == 1:
        return labels
    return [label.cast("string") for label in labels]


def top_groups(binning: Binning, count: int) -> DataFrame:
    """Return the top ``count`` groups by score with their ``rank_no``, breaking ties by key."""
    sort_cols = [desc("score"), *binning.keys]
    top_df = binning.summary().orderBy(*sort_cols).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"), "*"
    )
