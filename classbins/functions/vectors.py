"""A common representation for the supported vector column types."""

from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    concat,
    get,
    lit,
    map_keys,
    map_values,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from classbins.functions.values import named, get_column_type


class VectorParts(NamedTuple):
    """The size, indices and values of a dense or sparse vector column.

    ``entries[i]`` is the value of dimension ``positions[i]``, or of ``i`` if ``positions`` is null.
    ``width`` is null for a null vector. ``positions`` is None if the type is always dense.
    """

    width: Column
    positions: Column | None
    entries: Column


def vector_parts(df: DataFrame, vector_col: str) -> VectorParts:
    """Unpack an array, an ML vector, a map or a ``(width, positions, entries)`` struct."""
    vector = named(vector_col)
    data_type = get_column_type(df, vector_col)
    if isinstance(data_type, ArrayType):
        return VectorParts(array_size(vector), None, vector)
    if isinstance(data_type, VectorUDT):
        fields = unwrap_udt(vector)
        width = coalesce(fields["size"], array_size(fields["values"]))
        return VectorParts(width, fields["indices"], fields["values"])
    if isinstance(data_type, MapType):
        width = array_max(array_append(map_keys(vector), -1)) + 1
        return VectorParts(width, map_keys(vector), map_values(vector))
    if isinstance(data_type, StructType) and set(VectorParts._fields) <= set(
        data_type.names
    ):
        return VectorParts(vector["width"], vector["positions"], vector["entries"])
    raise TypeError(
        f"Column {vector_col!r} is a {data_type.simpleString()}, not a vector"
    )


def to_padded_array(parts: VectorParts, width: int) -> Column:
    """Return the first ``width`` dimensions as an array of doubles, filling absent entries with 0."""
    entries = parts.entries.cast("array<double>")
    zeros = array_repeat(lit(0.0), width)
    dense = F.slice(concat(entries, zeros), 1, width)
    if parts.positions is None:
        return dense

    def get_or_default(default: Column, dimension: Column) -> Column:
        position = array_position(parts.positions, dimension).cast("int")
        return when(position > 0, get(entries, position - 1)).otherwise(default)

    return when(parts.positions.isNull(), dense).otherwise(
        transform(zeros, get_or_default)
    )
