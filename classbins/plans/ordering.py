"""Running sums and row numbers computed without sorting an entire group in a single task."""

import math
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from classbins.functions.sql import quoted
from classbins.plans.storage import store

MAX_CELLS = 65_536
_SAMPLES_PER_CELL = 8


class _ArrayBucketizer(Bucketizer):
    """Bucketizer that sends its splits to the JVM as one array, avoiding a call per split."""

    splits = Param(Params._dummy(), "splits", Bucketizer.splits.doc)


@dataclass(frozen=True)
class ValueGrid:
    """Ordered value ranges (cells) with approximately equal row counts.

    Each edge is the inclusive lower bound of its cell.
    """

    edges: tuple[float, ...]

    @classmethod
    def sample(cls, df: DataFrame, row_count: int, num_cells: int) -> Self:
        """Build a grid of at most ``num_cells`` cells from a sample of the ``value`` column."""
        num_cells = min(num_cells, MAX_CELLS)
        if num_cells < 2 or not row_count:
            return cls(())
        sample_df = df.select("value").sample(
            min(1.0, _SAMPLES_PER_CELL * num_cells / row_count), seed=0
        )
        values = np.sort(sample_df.toArrow()["value"].to_numpy())
        if not values.size:
            return cls(())
        return cls(
            tuple(
                np.unique(
                    values[np.arange(1, num_cells) * values.size // num_cells]
                ).tolist()
            )
        )

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add a ``cell`` index column that is non-decreasing in ``value``."""
        inner_edges = [edge for edge in self.edges if math.isfinite(edge)] or [0.0]
        bucketizer = _ArrayBucketizer(
            splits=array("d", [-math.inf, *inner_edges, math.inf]),
            inputCol="value",
            outputCol="cell",
            handleInvalid="keep",
        )
        # Make the column non-nullable so joins do not repeat the bucket lookup in a null check.
        return bucketizer.transform(df).withColumn(
            "cell", expr("coalesce(int(cell), -1)")
        )


def running_sum_sql(sum_expr: str, keys: Sequence[str], order_by: str) -> str:
    """Return a SQL window expression for a running sum per group. Group size must be bounded."""
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))}" if keys else ""
    return f"sum({sum_expr}) OVER ({partition_clause} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def with_running_totals(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running sum per group, ordered by ``value``.

    Group totals are added as ``<column>_total``. ``df`` must have the ``cell`` column from a
    :class:`ValueGrid`. Rows are sorted only within a cell, then offset by the totals of the
    preceding cells. The number of cells per group is bounded.
    """
    cell_keys = [*keys, "cell"]
    offset_exprs = {
        f"{name}_before": f"{running_sum_sql(name, keys, 'cell')} - {name}"
        for name in sum_cols
    }
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        df.groupBy(*cell_keys)
        .agg(*[expr(f"sum({name}) AS {name}") for name in sum_cols])
        .withColumns({name: expr(sql) for name, sql in offset_exprs.items()})
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
        )
        .drop(*sum_cols)
    )
    cell_running_sums = {
        name: expr(running_sum_sql(name, cell_keys, "value")) for name in sum_cols
    }
    return (
        df.withColumns(cell_running_sums)
        .join(offsets_df.hint("merge"), cell_keys)
        .withColumns({name: expr(f"{name}_before + {name}") for name in sum_cols})
        .drop("cell", *[f"{name}_before" for name in sum_cols])
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Sort globally and add zero-based row numbers. Return the result and its row count.

    Ties are broken by input partition ID, which spreads skewed sort keys across tasks.
    """
    sort_cols = [*order_by, "_origin"]
    materialized = store(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # IDs are consecutive within a partition, so one offset per partition removes all gaps.
    partition_stats = (
        materialized.table.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number_sql = f"_id + array({offsets_sql})[_part] AS {output_col}"
    return (
        materialized.table.selectExpr(*map(quoted, df.columns), row_number_sql),
        materialized.rows,
    )
