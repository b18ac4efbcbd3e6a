"""Class counts per distinct value: the sufficient statistics for fitting."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, posexplode

from classbins.functions.sql import quoted
from classbins.operators.classes import ClassBlocks, ClassDictionary
from classbins.operators.observations import (
    feature_index_table,
    from_columns,
    key_columns,
    row_count_sql,
    filter_valid_observations,
    with_feature_names,
)
from classbins.plans.limits import COLUMNAR_BYTES
from classbins.plans.sizing import (
    estimated_bytes,
    group_size_sketch,
    largest_group_bound,
    tasks_by_input,
)
from classbins.plans.storage import MaterializedTable, collect_metrics, store


def count_classes(observations: DataFrame) -> DataFrame:
    """Aggregate to one *entry* per observed group, value and class, with its ``row_count``.

    Partial aggregation runs before the shuffle, so a frequent value costs one row per task.
    """
    return (
        filter_valid_observations(observations)
        .groupBy(*key_columns(observations), "value", "label")
        .agg(expr(f"sum({row_count_sql(observations)}) AS row_count"))
        .filter("row_count > 0")
    )


@dataclass(frozen=True)
class ClassCounts:
    """Materialized class counts, so that multi-pass algorithms scan their input only once."""

    table: DataFrame
    entries: int
    rows: int
    group_bound: int
    """Upper bound on the number of entries in any group."""
    checksum: int
    """Order-independent hash of all entries."""

    @classmethod
    def of(cls, observations: DataFrame) -> Self:
        """Aggregate ``observations`` and materialize the counts."""
        return cls.of_entries(count_classes(observations))

    @classmethod
    def of_entries(cls, entries: DataFrame) -> Self:
        """Materialize pre-aggregated entries in the format returned by :func:`count_classes`."""
        if not key_columns(entries):
            entries = entries.withColumn("feature_no", lit(0))
        use_columnar = estimated_bytes(entries) > COLUMNAR_BYTES.of(
            entries.sparkSession
        )
        with tasks_by_input(entries):
            return cls._from(
                store(entries, columnar=use_columnar, **_entry_metrics(entries))
            )

    @classmethod
    def of_files(cls, entries: DataFrame) -> Self:
        """Wrap entries read directly from files, without materializing them again."""
        return cls._from(collect_metrics(entries, **_entry_metrics(entries)))

    @classmethod
    def _from(cls, materialized: MaterializedTable) -> Self:
        bound = (
            largest_group_bound(materialized.figures["groups"], materialized.rows)
            if materialized.rows
            else 0
        )
        total_rows, checksum = (
            materialized.figures[name] or 0 for name in ("total", "checksum")
        )
        return cls(materialized.table, materialized.rows, total_rows, bound, checksum)

    @property
    def keys(self) -> list[str]:
        """The grouping key columns."""
        return key_columns(self.table)


def _entry_metrics(entries: DataFrame) -> dict[str, str]:
    return {
        "total": "sum(row_count)",
        "groups": group_size_sketch(key_columns(entries)),
        "checksum": f"bit_xor(xxhash64({', '.join(map(quoted, entries.columns))}))",
    }


def build_histograms(observations: DataFrame, classes: ClassDictionary) -> DataFrame:
    """Return one row per group and value, with the per-class row counts in a ``counts`` array."""
    blocks = ClassBlocks.of(observations, classes.count)
    source = (
        count_classes(observations)
        if classes.count > blocks.width
        else filter_valid_observations(observations)
    )
    block_counts = (
        blocks.spread(classes.with_idx(source))
        .groupBy(*key_columns(observations), "value", "block")
        .agg(expr(f"array({', '.join(blocks.sums(row_count_sql(source)))}) AS counts"))
    )
    return blocks.gather(block_counts, "counts").filter("array_max(counts) > 0")


def frequency_table(observations: DataFrame) -> DataFrame:
    """Return the ``row_count`` per group, distinct ``value`` and ``label``, including zeros."""
    classes = ClassDictionary.of(filter_valid_observations(observations))
    keys = [*key_columns(observations), "value"]
    exploded_counts = posexplode("counts").alias("class_idx", "row_count")
    frequencies = build_histograms(observations, classes).select(*keys, exploded_counts)
    return classes.with_label(frequencies).select(*keys, "label", "row_count")


def feature_range(
    table: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Return each feature's minimum, maximum, exact distinct count and maximum number of cuts."""
    distinct_values = (
        from_columns(table, features, label_col)
        .select("feature_no", "value")
        .distinct()
    )
    ranges = (
        distinct_values.unionByName(
            feature_index_table(table, features), allowMissingColumns=True
        )
        .groupBy("feature_no")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            count("value").alias("distinct_values"),
            greatest(count("value") - 2, lit(0)).alias("cut_budget"),
        )
    )
    return with_feature_names(ranges, features)
