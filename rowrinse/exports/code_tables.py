"""Incremental label encoding for string columns. Existing codes stay fixed as new values arrive."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from rowrinse import storage
from rowrinse.functions.columns import column
from rowrinse.functions.text import is_blank
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.ordering import with_global_row_number
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.sinks.writers import write_parquet

BLANK_CODE = 0


@dataclass(frozen=True)
class CodeTable:
    """Append-only value-to-code lookup table for one column, stored as one directory per run."""

    spark: SparkSession
    root: str
    name: str

    def read(self) -> DataFrame:
        return self.spark.read.schema("value string, code int").parquet(*self._runs())

    def learn(self, df: DataFrame) -> None:
        """Assign consecutive codes to unseen values, starting after the current maximum code.

        Values are ordered by descending frequency, with ties broken by code point order.
        """
        existing_df = self.read()
        value_col = column(self.name).alias("value")
        counts_df = drop_blank_keys(df, [self.name]).groupBy(value_col).count()
        unseen_df = counts_df.join(existing_df, "value", "left_anti")
        ranked_df = with_global_row_number(unseen_df, [desc("count"), "value"], "rank")
        max_code = existing_df.agg(coalesce(F.max("code"), lit(BLANK_CODE))).scalar()
        codes_df = ranked_df.select(
            "value", (col("rank") + max_code).cast("int").alias("code")
        )
        write_parquet(
            codes_df, storage.join(self.root, f"run-{len(self._runs()) + 1:06d}")
        )

    def _runs(self) -> list[str]:
        return storage.list_committed_folders(self.spark, self.root, "run-*")


def with_codes(df: DataFrame, code_tables: Iterable[CodeTable]) -> DataFrame:
    """Add a ``<name>_code`` column per code table: 0 for blank values and null for unseen ones."""
    encoded_df = df
    for table in code_tables:
        value_col = column(table.name)
        codes_df = table.read().toDF("_value", "_code")
        hot_keys = find_hot_keys(df.withColumn("_value", value_col), ["_value"])
        joined_df = join_skewed(
            encoded_df.withColumn("_value", value_col),
            codes_df,
            ["_value"],
            "left",
            hot_keys,
        )
        code_col = when(is_blank(value_col), BLANK_CODE).otherwise(col("_code"))
        encoded_df = joined_df.select(
            *map(column, encoded_df.columns), code_col.alias(f"{table.name}_code")
        )
    return encoded_df
