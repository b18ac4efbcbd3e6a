"""Cast input columns to feature values and class labels."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnan, isnotnull
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
)

from classbins.functions.sql import quoted

_CASTS_TO_DOUBLE = (NumericType, StringType, BooleanType, TimestampType, NullType)
_DECIMAL_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


class Classes(StrEnum):
    """Strategy for converting the values of a label column to classes."""

    WHOLE = "whole"
    """Truncate to an integer; values that cannot be cast to a 32-bit integer have no class."""
    EXACT = "exact"
    """Every distinct value is a class, except null and NaN."""
    AUTO = "auto"
    """``WHOLE`` for numeric columns and ``EXACT`` for all others."""


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return expr(quoted(name))


def get_column_type(table: DataFrame, name: str) -> DataType:
    """Return a column's data type, following the session's name resolution rules."""
    if name in table.columns:
        return table.schema[name].dataType
    return table.select(named(name)).schema[0].dataType


def is_number(value: Column) -> Column:
    """Check that a value is neither null nor NaN. Infinities count as numbers."""
    return isnotnull(value) & ~isnan(value)


def is_decimal_text(text: Column) -> Column:
    """Check whether a string is a decimal number. A cast would also accept '7d', '2f' and 'inf'."""
    return text.rlike(_DECIMAL_NUMBER)


def as_double(name: str) -> str:
    """Return SQL that casts a column to the nearest double. Non-numeric strings become null.

    Adding zero normalizes -0 to 0.
    """
    return f"(try_cast({quoted(name)} AS double) + 0D)"


def feature_value(table: DataFrame, name: str) -> Column:
    """Cast a feature column of ``table`` to double. Raise ``TypeError`` for unsupported types."""
    data_type = get_column_type(table, name)
    if not isinstance(data_type, _CASTS_TO_DOUBLE):
        raise TypeError(
            f"Feature {name!r} is a {data_type.simpleString()}; make it a number first"
        )
    return expr(as_double(name))


def class_label(table: DataFrame, name: str, classes: Classes = Classes.AUTO) -> Column:
    """Convert a column of ``table`` to class labels, with null for rows that have no valid class."""
    column_sql = quoted(name)
    data_type = get_column_type(table, name)
    classes = Classes(classes)
    is_numeric = isinstance(data_type, NumericType)
    if classes is Classes.WHOLE or (classes is Classes.AUTO and is_numeric):
        return expr(f"try_cast({column_sql if is_numeric else as_double(name)} AS int)")
    if isinstance(data_type, FloatType | DoubleType):
        return expr(f"if(isnan({column_sql}), NULL, {column_sql})")
    return expr(column_sql)
