"""Data quality checks to run before an expensive fit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    when,
)

from classbins.functions.sql import nested_double_array_sql, quoted
from classbins.functions.values import Classes, as_double, class_label, is_decimal_text
from classbins.operators.observations import (
    feature_index_table,
    unpivot_features,
    with_feature_names,
)
from classbins.plans.fences import with_pushdown_barrier
from classbins.sources.delimited import Dialect

# Reasons for rejecting a line, in the order they are checked.
LINE_ERROR_TYPES = (
    "empty_line",
    "wrong_width",
    "missing_feature",
    "bad_feature",
    "bad_class",
)

_VERDICT_SQL = """
    CASE WHEN usable_rows = 0 THEN 'empty' WHEN class_count = 1 THEN 'one_class'
         WHEN inner_rows = 0 THEN 'too_few_values' ELSE 'ok' END
"""


def validate_features(
    table: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Count the rows a fit would drop per feature, with a ``verdict`` on whether it can be split.

    A split needs three distinct values. To avoid the shuffle of a distinct count, one scan finds
    the minimum and maximum and a second checks for values strictly between them.
    """
    is_usable = "value IS NOT NULL AND NOT isnan(value) AND label IS NOT NULL"
    predicates = {
        "null_values": "value IS NULL",
        "nan_values": "isnan(value)",
        "ungraded": "value IS NOT NULL AND NOT isnan(value) AND label IS NULL",
        "usable_rows": is_usable,
        "infinite_values": f"{is_usable} AND abs(value) = double('inf')",
        "inner_rows": f"{is_usable} AND value > extremes[0] AND value < extremes[1]",
    }
    class_counts = (
        unpivot_features(table, features, {"label": class_label(table, label_col)})
        .withColumn("extremes", _feature_min_max(table, features, label_col))
        .groupBy("feature_no", "label")
        .agg(
            *[
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in predicates.items()
            ]
        )
    )
    report = (
        class_counts.unionByName(
            feature_index_table(table, features), allowMissingColumns=True
        )
        .groupBy("feature_no")
        .agg(
            *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in predicates],
            F.expr("int(count_if(usable_rows > 0)) AS class_count"),
        )
        .withColumn("verdict", F.expr(_VERDICT_SQL))
        .drop("inner_rows")
    )
    return with_feature_names(report, features)


def _feature_min_max(
    table: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Return a column with the ``[min, max]`` of each ``feature_no`` over the labelled rows."""
    value_exprs = [f"nanvl({as_double(name)}, NULL)" for name in features]
    min_max_exprs = [
        f"array(coalesce(min({expr}), 0), coalesce(max({expr}), 0))"
        for expr in value_exprs
    ]
    [min_max_row] = (
        table.filter(isnotnull(class_label(table, label_col)))
        .selectExpr(*min_max_exprs)
        .collect()
    )
    return F.expr(f"{nested_double_array_sql(min_max_row)}[feature_no]")


def find_invalid_vectors(
    table: DataFrame, vector_col: str, label_col: str, length: int
) -> DataFrame:
    """Return the rows that lack a label or an array of exactly ``length`` finite numbers.

    Adds ``element_count`` and the ``reason`` for the first failed check.
    """
    array_col = quoted(vector_col)
    all_finite = F.expr(
        f"forall({array_col}, element -> (abs(element) < double('inf')) IS TRUE)"
    )
    reason = (
        when(isnull("element_count"), "no_vector")
        .when(col("element_count") != length, "wrong_length")
        .when(~all_finite, "bad_element")
        .when(isnull(class_label(table, label_col, Classes.EXACT)), "no_label")
    )
    with_element_count = table.withColumn("element_count", array_size(array_col))
    return with_element_count.withColumn("reason", reason).filter("reason IS NOT NULL")


def find_invalid_lines(
    lines: DataFrame,
    header_cols: Sequence[str],
    dialect: Dialect,
    feature_col: str,
    label_col: str,
) -> DataFrame:
    """Return the ``raw_line`` records that are invalid for fitting, with a rejection ``reason``.

    Header lines, identified by ``header_cols``, are skipped. Lines are parsed with the same CSV
    parser that reads the files.
    """
    records = lines.filter(col("raw_line") != dialect.delimiter.join(header_cols))
    fields_ddl = ", ".join(f"field_{index} string" for index in range(len(header_cols)))
    options = dialect.options | {"columnNameOfCorruptRecord": "malformed"}
    record = from_csv("raw_line", f"{fields_ddl}, malformed string", options)
    value, label = (
        col(f"_record.field_{header_cols.index(name)}")
        for name in (feature_col, label_col)
    )
    error_conditions = (
        col("raw_line") == "",
        col("_record.malformed").isNotNull(),
        value.isNull(),
        ~is_decimal_text(value),
        label.isNull() | ~is_decimal_text(label),
    )
    reason = coalesce(*map(when, error_conditions, LINE_ERROR_TYPES))
    parsed = with_pushdown_barrier(records, "_record", record)
    return (
        parsed.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .drop("_record")
    )


def line_report(lines: DataFrame, invalid_lines: DataFrame) -> DataFrame:
    """Count total, invalid (by reason) and valid lines per ``file_name``, excluding the header."""
    combined = lines.select("file_name").unionByName(
        invalid_lines.select("file_name", "reason"), allowMissingColumns=True
    )
    line_count = count_if(col("reason").isNull()) - 1
    return combined.groupBy("file_name").agg(
        line_count.alias("line_count"),
        *[count_if(col("reason") == name).alias(name) for name in LINE_ERROR_TYPES],
        (line_count - count("reason")).alias("clean_lines"),
    )
