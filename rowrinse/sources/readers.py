"""Readers for raw datasets and for intermediate Parquet stages between jobs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowrinse import storage
from rowrinse.functions.columns import column
from rowrinse.functions.csv_values import from_text
from rowrinse.operators.cleanse import require_columns
from rowrinse.sources.csv_trees import read_csv, build_reader_options
from rowrinse.tables import build_string_schema

FORMATS = ("csv", "parquet")
SCHEMA_FILE = "_schema.json"

PARQUET_OPTIONS = {"recursiveFileLookup": True, "mergeSchema": True}

Paths = str | Sequence[str]


def validate_format(name: object) -> str:
    """Return the lowercase format name, or raise ``ValueError`` if it is not CSV or Parquet."""
    if not isinstance(name, str) or name.lower() not in FORMATS:
        raise ValueError(f"Unsupported format {name!r}: use csv or parquet")
    return name.lower()


def read_source(
    spark: SparkSession,
    path: Paths,
    file_format: str,
    required: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read a file, or a directory recursively, without partition discovery.

    Raises ``ValueError`` if the table, or any individual CSV file, lacks a ``required`` column.
    """
    if validate_format(file_format) == "csv":
        df = read_csv(spark, path, required, **options)
    else:
        df = read_parquet(spark, path, **options)
    require_columns(df, required)
    return df


def read_parquet(spark: SparkSession, path: Paths, **options) -> DataFrame:
    """Read Parquet recursively, merging schemas by name. Columns missing from a file are null."""
    return spark.read.options(**{**PARQUET_OPTIONS, **options}).load(path, "parquet")


def read_typed(
    spark: SparkSession, path: Paths, file_format: str, schema: StructType
) -> DataFrame:
    """Read CSV or Parquet output from ``write_table``, restoring the original column types."""
    if validate_format(file_format) == "parquet":
        return (
            spark.read.schema(schema).options(**PARQUET_OPTIONS).load(path, "parquet")
        )
    raw_df = (
        spark.read.schema(build_string_schema(schema.names))
        .options(**build_reader_options({}))
        .csv(path)
    )
    return raw_df.select(
        [
            from_text(column(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet stage with its stored types, discovering ``key=value`` partitions.

    Partition column types are inferred unless ``write_partitioned`` saved the schema.
    """
    if not storage.exists(spark, storage.join(path, SCHEMA_FILE)):
        return spark.read.parquet(path)
    schema = read_stored_schema(spark, path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select([column(name) for name in schema.names])
    )


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Load the table schema saved by ``write_partitioned``."""
    schema_json = storage.read_text(spark, storage.join(path, SCHEMA_FILE))
    return StructType.fromJson(json.loads(schema_json))
