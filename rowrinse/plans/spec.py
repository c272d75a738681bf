"""Parse and validate the YAML spec that defines a source, column transforms and a destination."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import yaml
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    NullType,
    StringType,
    TimestampType,
)

from rowrinse import storage
from rowrinse.sources.readers import validate_format

# Scalar type names accepted by ``returnType`` (case-sensitive).
SCALAR_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "decimal": DecimalType(10, 0),
    "null": NullType(),
}
_PARAMETERIZED_TYPE_PREFIXES = ("array<", "map<", "struct<", "decimal(")
_REQUIRED = object()


class SpecError(ValueError):
    """Raised when a spec is invalid. The message identifies the offending key."""


@dataclass(frozen=True)
class Dataset:
    """A source or destination, with options for Spark's reader or writer."""

    location: str
    format: str
    options: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Entry:
    """An entry in ``transformSpecs``. Refers to a built-in function if ``package`` is None."""

    function_name: str
    package: str | None
    return_type: DataType
    features: tuple[str, ...]
    deterministic: bool = False


class Spec:
    """A parsed spec. Unknown keys are ignored.

    Each section is validated on first access, so a spec for a single job needs only that job's
    keys. An end-to-end run validates all sections before reading any data.
    """

    def __init__(self, text: str):
        self.digest = hashlib.sha256(text.encode()).hexdigest()
        try:
            self._document = yaml.safe_load(text)
        except (yaml.YAMLError, ValueError, RecursionError) as error:
            raise SpecError(f"The spec is not valid YAML: {error}") from error

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Spec:
        return cls(storage.read_text(spark, path))

    @cached_property
    def source(self) -> Dataset:
        return self._dataset("sourceLocation", "sourceDataType", "sourceOptions")

    @cached_property
    def destination(self) -> Dataset:
        return self._dataset("destinationLocation", "targetDataType", "targetOptions")

    @cached_property
    def entries(self) -> tuple[Entry, ...]:
        return tuple(map(_entry, _value(self._document, "transformSpecs", list)))

    @cached_property
    def owners(self) -> tuple[str, ...]:
        """The owners to notify about this spec's runs."""
        owners = _value(self._document, "dataSource", dict).get("owner") or []
        return tuple(map(_text, owners if isinstance(owners, list) else [owners]))

    def _dataset(self, location_key: str, format_key: str, options_key: str) -> Dataset:
        section = _value(self._document, "dataSource", dict)
        location = _value(section, location_key, str)
        format_name = _value(section, format_key, str)
        try:
            file_format = validate_format(format_name)
        except ValueError as error:
            raise SpecError(f"{format_key}: {error}") from error
        return Dataset(
            location, file_format, _value(section, options_key, dict, default={})
        )


def parse_return_type(raw_type: object) -> DataType:
    """Parse a ``returnType``, given as a scalar type name or a DDL string, into a Spark data type.

    Examples of DDL strings are ``array<string>``, ``struct<a:int>`` and ``decimal(12,2)``.
    """
    # YAML parses an unquoted null as None.
    type_name = "null" if raw_type is None else _text(raw_type)
    if type_name in SCALAR_TYPES:
        return SCALAR_TYPES[type_name]
    if type_name.replace(" ", "") in ("array", "map", "struct", "struct<>"):
        raise SpecError(
            f"returnType {type_name!r} needs the types of its parts, as in array<string>"
        )
    if not type_name.startswith(_PARAMETERIZED_TYPE_PREFIXES):
        raise SpecError(
            f"Unknown returnType {type_name!r}: use one of {', '.join(SCALAR_TYPES)}"
        )
    try:
        return DataType.fromDDL(type_name)
    except PySparkException as error:
        raise SpecError(f"returnType {type_name!r} is not a valid type") from error


def _entry(item: object) -> Entry:
    function_name = _value(item, "udfName", str)
    if "returnType" not in item:
        raise SpecError(f"The entry for {function_name} has no returnType")
    return Entry(
        function_name=function_name,
        package=_text(item["udfFile"]) if item.get("udfFile") else None,
        return_type=parse_return_type(item["returnType"]),
        features=tuple(map(_text, _value(item, "features", list))),
        deterministic=item.get("deterministic") is True,
    )


def _text(value: object) -> str:
    """Stringify a scalar. Collections get a placeholder, as YAML aliases can make them huge."""
    return (
        f"<{type(value).__name__}>"
        if isinstance(value, (list, tuple, dict))
        else str(value)
    )


def _value(
    section: object, key: str, expected_type: type, default: Any = _REQUIRED
) -> Any:
    value = section.get(key) if isinstance(section, dict) else None
    if value is None or value == "":
        if default is _REQUIRED:
            raise SpecError(f"The spec has no {key}")
        return default
    if expected_type is str and not isinstance(value, (list, dict)):
        # YAML parses an unquoted directory name such as 2025 as a number.
        return str(value)
    if not isinstance(value, expected_type):
        raise SpecError(
            f"{key} must be a {expected_type.__name__}, not a {type(value).__name__}"
        )
    return value
