"""Lookup joins that choose a broadcast or salted strategy based on the measured table size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from classbins.functions.sql import quoted
from classbins.plans.limits import BROADCAST_BYTES
from classbins.plans.storage import store

_WORD_BYTES = 8
_KEY_SAMPLE_FRACTION = 0.01
_STREAM_SALTS = 16


@dataclass(frozen=True)
class LookupTable:
    """A table of known size that is broadcast only if it fits within the broadcast threshold."""

    table: DataFrame
    size_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, table: DataFrame, **metrics: str) -> Self:
        """Materialize ``table``, computing its size and any SQL aggregates in ``metrics``."""
        materialized = store(
            table, size=f"sum({_row_size_sql(table.schema)})", **metrics
        )
        return cls(
            materialized.table, materialized.figures["size"] or 0, materialized.figures
        )

    @property
    def small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def part(self, table: DataFrame) -> Self:
        """Return a lookup for ``table`` that reuses this lookup's size and metrics.

        ``table`` must be derived from this lookup's table and be no larger.
        """
        return replace(self, table=table)

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast or sort-merge hint, for joins without key skew."""
        return broadcast(self.table) if self.small else self.table.hint("merge")

    def join(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``left``, whose keys may be skewed, to the lookup (inner, left, semi or anti)."""
        if self.small:
            return left.join(self.hinted(), list(keys), how)
        if left.isStreaming:
            return _evenly_salted_join(left, self.table, keys, how)
        return _salted_join(left, self.table, keys, how)


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        _value_size_sql(prefix + quoted(col.name), col.dataType) for col in schema
    )


def _value_size_sql(value_expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of a value within a row, in bytes."""
    if isinstance(data_type, StructType):
        return _row_size_sql(data_type, f"{value_expr}.")
    if isinstance(data_type, ArrayType):
        element_size = _value_size_sql("item", data_type.elementType)
        payload_size = (
            f"aggregate({value_expr}, 0L, (total, item) -> total + {element_size})"
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({value_expr})"
    else:
        return str(_WORD_BYTES)
    return f"coalesce({payload_size}, 0) + {2 * _WORD_BYTES}"


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a sort-merge join, salting each skewed key in proportion to its frequency.

    The salt is derived from the input partition ID, so it is stable across task retries. Unlike a
    row hash, it also distributes exact duplicate rows across tasks.
    """
    skewed_keys = broadcast(_find_skewed_keys(left, keys))
    join_condition = [F.col(key).eqNullSafe(F.col("_frequent")[key]) for key in keys]
    num_salts = coalesce("_salts", lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = table.join(skewed_keys, join_condition, "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_frequent", "_salts")

    salted = add_salt(left, spark_partition_id() % num_salts)
    replicated = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _evenly_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with all keys salted uniformly, as a stream's skewed keys are not known in advance."""
    salted = left.withColumn("_salt", spark_partition_id() % _STREAM_SALTS)
    replicated = right.withColumn(
        "_salt", expr(f"explode(sequence(0, {_STREAM_SALTS - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_skewed_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent sampled keys, up to two per shuffle partition, with salt counts."""
    num_buckets = 2 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = table.select(struct(*keys).alias("_frequent")).sample(
        _KEY_SAMPLE_FRACTION, seed=0
    )
    top_keys = (
        sample.groupBy("_frequent").count().orderBy(desc("count")).limit(num_buckets)
    )
    fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    return store(
        top_keys.select(
            "_frequent", ceil(fraction * num_buckets).cast("int").alias("_salts")
        )
    ).table
