"""Lossless serialization of typed values to and from CSV fields.

Arrays, maps and structs are written as JSON, binary as hex, and timestamps with microsecond
precision. By default, Spark's CSV writer rejects nested types and truncates timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, from_json, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowrinse.functions.columns import JSON_TIMESTAMP_OPTIONS

_NESTED_TYPES = (ArrayType, MapType, StructType)
_JSON_OPTIONS = {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}


def to_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return to_json(value.cast(_with_string_map_keys(data_type)), _JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, TimestampType):
        return date_format(value, JSON_TIMESTAMP_OPTIONS["timestampFormat"])
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Deserialize a string produced by ``to_text`` back to ``data_type``."""
    if isinstance(data_type, _NESTED_TYPES):
        return from_json(text, _with_string_map_keys(data_type), _JSON_OPTIONS).cast(
            data_type
        )
    if isinstance(data_type, BinaryType):
        return unhex(text)
    return text.cast(data_type)


def _with_string_map_keys(data_type: DataType) -> DataType:
    """Recursively replace map key types with strings, as JSON requires."""
    match data_type:
        case ArrayType():
            return ArrayType(_with_string_map_keys(data_type.elementType))
        case MapType():
            return MapType(StringType(), _with_string_map_keys(data_type.valueType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_string_map_keys(field.dataType))
                    for field in data_type
                ]
            )
    return data_type
