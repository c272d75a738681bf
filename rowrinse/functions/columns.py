"""Helpers for referencing columns by name, combining conditions and hashing rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

# JSON timestamp formats that preserve microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))


def column(name: str) -> Column:
    """Return the top-level column with this exact name, treating dots as literal characters."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def row_digest(col_names: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest of a row's values, distinguishing null from empty strings.

    Column order and null columns don't affect the digest, so stored digests stay valid when a
    column is added to the schema.
    """
    row_struct = struct(*[column(name) for name in sorted(col_names)])
    return unhex(sha2(to_json(row_struct, JSON_TIMESTAMP_OPTIONS), 256))


def row_fingerprint(schema: StructType) -> Column:
    """Return a 64-bit hash of a row's values, sufficient to distinguish versions of the same key.

    Spark's hash functions skip nulls, so null positions are hashed too, at any nesting depth.
    """
    cols = [column(name) for name in schema.names]
    nested_col_names = [
        field.name
        for field in schema
        if isinstance(field.dataType, (ArrayType, StructType))
    ]
    json_cols = [to_json(column(name)) for name in nested_col_names]
    return xxhash64(*cols, *[col.isNull() for col in cols], *json_cols)
