"""Batch job that reads delimited files and writes the binned table and its cut points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import DoubleType, StringType

from classbins.fitting.columns import Discretized, discretize
from classbins.functions.values import Classes, is_decimal_text, named, get_column_type
from classbins.operators.bins import assign_bins
from classbins.operators.observations import Nulls
from classbins.sources import files
from classbins.sources.cut_files import write_cut_file
from classbins.sources.delimited import Dialect, read_delimited, write_delimited

_INFINITY_PATTERN = r"^[+-]?Inf(inity)?\z"


def discretize_files(
    spark: SparkSession,
    *,
    delimiter: str,
    input_path: str,
    table_output: str,
    cuts_output: str,
    label: str,
    feature: str,
    classes: Classes = Classes.WHOLE,
    nulls: Nulls = Nulls.SKIP,
) -> Discretized:
    """Bin column ``feature`` of the files at ``input_path`` against class column ``label``.

    The output has a header and keeps the input's delimiter and column order; non-numeric feature
    values are written as empty fields. Fails before any processing if either output path already
    exists. The returned table is read back from the written files.
    """
    required_options = {
        "delimiter": delimiter,
        "input_path": input_path,
        "table_output": table_output,
        "cuts_output": cuts_output,
        "label": label,
        "feature": feature,
    }
    if missing := [name for name, value in required_options.items() if not value]:
        raise ValueError(f"Missing option: {', '.join(missing)}")
    files.require_absent(spark, table_output)
    files.require_absent(spark, cuts_output)

    dialect = Dialect(delimiter)
    df = _read_with_validated_feature(spark, input_path, dialect, feature)
    label_expr = (
        _nullify_non_numeric(df, label) if classes == Classes.WHOLE else named(label)
    )
    labelled_df = df.withColumn(label, label_expr)
    result = discretize(labelled_df, feature, label, classes=classes, nulls=nulls)
    binned_df = assign_bins(df, feature, result.boundaries, above="clamp", nan="null")
    write_delimited(binned_df, table_output, dialect)
    write_cut_file(spark, cuts_output, result.boundaries)
    return result._replace(
        table=read_delimited(spark, table_output, dialect, binned_df.schema)
    )


def _read_with_validated_feature(
    spark: SparkSession, path: str, dialect: Dialect, feature: str
) -> DataFrame:
    """Read delimited files, replacing non-numeric ``feature`` values with null.

    Schema inference also accepts values like '7d' as doubles, so a feature inferred as double is
    re-read as a string and validated.
    """
    df = read_delimited(spark, path, dialect)
    feature_expr = named(feature)
    if not isinstance(get_column_type(df, feature), DoubleType):
        return df.withColumn(feature, _nullify_non_numeric(df, feature))
    read_schema = df.withColumn(feature, feature_expr.cast("string")).schema
    validated_expr = when(
        is_decimal_text(feature_expr) | feature_expr.rlike(_INFINITY_PATTERN),
        feature_expr,
    )
    return read_delimited(spark, path, dialect, read_schema).withColumn(
        feature, validated_expr
    )


def _nullify_non_numeric(df: DataFrame, col_name: str) -> Column:
    """Return the column with non-decimal strings set to null. Other column types are unchanged."""
    if isinstance(get_column_type(df, col_name), StringType):
        return when(is_decimal_text(named(col_name)), named(col_name))
    return named(col_name)
