"""Update fits as new batches, label corrections and monthly data arrive."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    isnull,
    lit,
    max_by,
    posexplode,
    stack,
    struct,
    trunc,
    when,
)

from classbins.fitting.binning import Binning
from classbins.fitting.search import fit
from classbins.functions.values import class_label, feature_value, named
from classbins.operators.frequencies import count_classes
from classbins.operators.observations import from_columns
from classbins.plans.joins import LookupTable
from classbins.plans.storage import store
from classbins.sources.versions import VersionedTable


class CountStore:
    """Incrementally updated class counts per value, for refitting without the historical rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = VersionedTable(spark, folder)

    def merge(self, observations: DataFrame, batch_id: int | date | str) -> None:
        """Append a batch's counts without rewriting the others. Duplicate batches are ignored."""
        counts = count_classes(observations)
        counts = counts.withColumns(
            {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
        )
        self._versions.append(counts, tag=str(batch_id), condense=_merge_counts)

    def read(self) -> DataFrame | None:
        """Return each count with the ``first_batch`` and ``last_batch`` that contributed to it."""
        stored = self._versions.read()
        return None if stored is None else _merge_counts(stored)

    def fit(self) -> Binning:
        """Fit a binning on all batches merged so far."""
        if (stored := self._versions.read()) is None:
            raise ValueError("No batch has been merged yet")
        return fit(stored.drop("first_batch", "last_batch"))


def _merge_counts(counts: DataFrame) -> DataFrame:
    key_columns = counts.columns[: counts.columns.index("row_count")]
    return counts.groupBy(*map(named, key_columns)).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )


def with_corrected_label(
    df: DataFrame, corrections: DataFrame, key: str, label: str, order: Sequence[str]
) -> DataFrame:
    """Add a ``corrected`` column: the key's latest correction by ``order``, or the row's ``label``.

    A null correction clears the label. Corrections never add or duplicate rows.
    """
    latest_label = max_by(struct(named(label).alias("label")), struct(*order))
    lookup = LookupTable.of(
        corrections.groupBy(key).agg(latest_label.alias("_correction"))
    )
    corrected = when(isnull("_correction"), named(label)).otherwise(
        col("_correction.label")
    )
    return (
        lookup.join(df, [key], "left")
        .withColumn("corrected", corrected)
        .drop("_correction")
    )


def fit_before_and_after(
    df: DataFrame, feature: str, before: str, after: str
) -> Binning:
    """Fit a feature against the old and new label columns in one scan, keyed by ``stage``."""
    labels = (
        lit("before"),
        class_label(df, before),
        lit("after"),
        class_label(df, after),
    )
    stages = stack(lit(2), *labels).alias("stage", "label")
    return fit(df.select(feature_value(df, feature).alias("value"), stages))


class MonthlyCuts:
    """A stored table of boundaries with one set per month, each fitted on a trailing window."""

    def __init__(self, spark: SparkSession, folder: str, window_months: int = 3):
        self._versions = VersionedTable(spark, folder)
        self._window = window_months

    def refit(
        self,
        df: DataFrame,
        feature: str,
        label: str,
        time_column: str,
        month: date | None = None,
    ) -> list[date]:
        """Fit one ``month``, or all months with data, in one job and return their start dates.

        Results are upserted: a refitted month's boundaries are replaced; others are unchanged.
        """
        dated = df.withColumn(
            "month_start", trunc(named(time_column).cast("date"), "month")
        )
        if month:
            month = month.replace(day=1)
            start, end = (
                add_months(lit(month), offset) for offset in (1 - self._window, 1)
            )
            dated = dated.filter(
                (named(time_column) >= start) & (named(time_column) < end)
            )
        monthly_counts = store(
            count_classes(from_columns(dated, [feature], label, by=["month_start"])),
            months="collect_set(month_start)",
        )
        months_to_fit = sorted(
            m for m in monthly_counts.figures["months"] if month in (None, m)
        )

        window_ends = array(
            *[add_months("month_start", i) for i in range(self._window)]
        )
        windows = monthly_counts.table.withColumn("month_start", explode(window_ends))
        fitted = fit(windows.filter(col("month_start").isin(months_to_fit))).table
        if month and not months_to_fit:
            # A month that no longer has any rows is stored with null boundaries.
            empty_month = df.sparkSession.range(1).select(
                lit(month).alias("month_start")
            )
            fitted = fitted.unionByName(empty_month, allowMissingColumns=True)
        self._versions.upsert(
            fitted.select("month_start", "boundaries"),
            ["month_start"],
            tag=uuid.uuid4().hex,
        )
        return months_to_fit

    def read(self) -> DataFrame:
        """Return one row per ``month_start`` and boundary, with ``cut_id`` and ``cut_point``."""
        if (stored := self._versions.read()) is None:
            raise ValueError("No month has been fitted yet")
        return stored.select(
            "month_start", posexplode("boundaries").alias("cut_id", "cut_point")
        )
