"""Type conversion for the arguments and return values of user-defined functions.

Conversion follows standard PySpark UDF semantics, so existing UDFs run unchanged: structs are
passed as ``Row``, and a result of the wrong Python type is never coerced. A mismatch raises for a
date, timestamp or struct, and otherwise becomes null. Two cases that fail in a standard UDF are
allowed: NumPy scalars are treated as Python values, and a decimal that overflows becomes null.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Row
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import from_arrow_type

Converter = Callable[[Any], Any]


def to_python_values(values: pa.Array) -> list:
    """Convert an Arrow array to Python UDF inputs. Timestamps become naive UTC datetimes."""
    if pa.types.is_string(values.type):
        # Several times faster than ``to_pylist``, which first creates an Arrow scalar per value.
        return values.to_numpy(zero_copy_only=False).tolist()
    if not pa.types.is_nested(values.type) and not pa.types.is_timestamp(values.type):
        return values.to_pylist()
    data_type = from_arrow_type(values.type, prefer_timestamp_ntz=True)
    return [_to_python_value(value, data_type) for value in values.to_pylist()]


def make_result_converter(data_type: DataType) -> Converter:
    """Build a function that converts a UDF result to a value of ``data_type``, or to None."""
    match data_type:
        case StringType():
            return _to_string
        case BooleanType():
            return _convert_or_none((bool, np.bool_), bool)
        case IntegralType():
            return _convert_or_none(
                (int, np.integer), _make_integer_converter(data_type)
            )
        case FloatType() | DoubleType():
            return _convert_or_none((float, np.floating), float)
        case DecimalType():
            return _convert_or_none(Decimal, _make_decimal_converter(data_type))
        case DateType():
            return _convert_or_raise(
                date, lambda value: date(value.year, value.month, value.day)
            )
        case TimestampType() | TimestampNTZType():
            return _convert_or_raise(datetime, lambda value: value)
        case BinaryType():
            return _convert_or_none((str, bytes, bytearray), _to_bytes)
        case ArrayType():
            convert_value = make_result_converter(data_type.elementType)
            return _convert_or_none(
                (list, tuple), lambda items: [convert_value(value) for value in items]
            )
        case MapType():
            convert_key, convert_value = make_result_converter(
                data_type.keyType
            ), make_result_converter(data_type.valueType)
            return _convert_or_none(
                dict,
                lambda mapping: [
                    (convert_key(k), convert_value(v)) for k, v in mapping.items()
                ],
            )
        case StructType():
            return _convert_or_raise(
                (dict, list, tuple), _make_struct_converter(data_type)
            )
        case NullType():
            return lambda value: None
    raise ValueError(f"A Python function can't return {data_type.simpleString()}")


def _to_python_value(value: Any, data_type: DataType) -> Any:
    if value is None:
        return None
    match data_type:
        case TimestampType():
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        case ArrayType():
            return [_to_python_value(item, data_type.elementType) for item in value]
        case MapType():
            return {
                key: _to_python_value(item, data_type.valueType) for key, item in value
            }
        case StructType():
            return Row(
                **{
                    f.name: _to_python_value(value[f.name], f.dataType)
                    for f in data_type
                }
            )
    return value


def _convert_or_none(
    python_types: type | tuple[type, ...], convert: Converter
) -> Converter:
    return lambda value: convert(value) if isinstance(value, python_types) else None


def _convert_or_raise(
    python_types: type | tuple[type, ...], convert: Converter
) -> Converter:
    def validate_and_convert(value: Any) -> Any:
        if value is not None and not isinstance(value, python_types):
            raise TypeError(
                f"A result of type {type(value).__name__} doesn't fit the returnType"
            )
        return None if value is None else convert(value)

    return validate_and_convert


def _to_string(value: Any) -> str | None:
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def _to_bytes(value: str | bytes | bytearray) -> bytes:
    return value.encode() if isinstance(value, str) else bytes(value)


def _make_integer_converter(data_type: IntegralType) -> Converter:
    """Build an integer converter that wraps around on overflow, like a cast."""
    bits = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}[type(data_type)]
    offset = 2 ** (bits - 1)
    return lambda value: (
        None if type(value) is bool else (int(value) + offset) % (2 * offset) - offset
    )


def _make_decimal_converter(data_type: DecimalType) -> Converter:
    """Build a decimal converter that rounds half away from zero and returns None on overflow."""
    quantum = Decimal(1).scaleb(-data_type.scale)
    context = Context(prec=data_type.precision, rounding=ROUND_HALF_UP, traps=[])

    def convert(value: Decimal) -> Decimal | None:
        rounded = context.quantize(value, quantum)
        return rounded if rounded.is_finite() else None

    return convert


def _make_struct_converter(data_type: StructType) -> Converter:
    """Build a struct converter that maps a dict by name, and a tuple, list or ``Row`` by position."""
    converters = {
        field.name: make_result_converter(field.dataType) for field in data_type
    }

    def convert(values: dict | list | tuple) -> dict:
        values_by_name = (
            values
            if isinstance(values, dict)
            else dict(zip(converters, values, strict=True))
        )
        return {
            name: converter(values_by_name.get(name))
            for name, converter in converters.items()
        }

    return convert
