"""Helpers for adding results to a DataFrame without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64


def row_key(*extra_cols: str) -> Column:
    """Build a compact join key that distinguishes documents even with duplicate or null ids."""
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"), *extra_cols
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    df: DataFrame, join_key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on its ``key`` column. Its other columns replace any with the same names."""
    key_col = get_unused_column_name(df)
    packed = results.select(
        col("key").alias(key_col), F.struct("*").alias(f"{key_col}_")
    )
    joined = df.withColumn(key_col, join_key).join(packed, key_col, how)
    return with_struct_fields(joined, col(f"{key_col}_").dropFields("key")).drop(
        *packed.columns
    )
