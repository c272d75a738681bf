"""Queries that run the transform jobs and example specs on the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_entries, sort_array

from rowrinse.examples import (
    load_example_rewrites,
    distribute_card_functions,
    get_spec_path,
)
from rowrinse.operators.cleanse import deduplicate_rows
from rowrinse.operators.rewrite import rewrite_columns
from rowrinse.plans import jobs
from rowrinse.sinks.writers import write_parquet
from rowrinse.tables import read_table, table_path
from rowrinse.workspace import resolve_output_paths


def transform_configured_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive birth years from transactions with three chained transforms and stage the result."""
    return _transform_transactions(spark, data_dir, "birth_year", output)


def udf_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate transaction account numbers with a UDF from a zipped package and stage the result."""
    return _transform_transactions(spark, data_dir, "account_check", output)


def udf_scalar_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account records with one column converted to each of the ten scalar types."""
    accounts_df = read_table(spark, data_dir, "account_records")
    return _apply_spec(
        accounts_df.drop("acct_num", "address", "prefs", "card_token"), "scalar_types"
    )


def udf_nested_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse names into arrays, emails into structs and settings into maps, and stage the result."""
    (stage_path,) = resolve_output_paths(spark, output, "transformed")
    accounts_df = read_table(spark, data_dir, "account_records").select(
        "record_id", "full_name", "email", "prefs"
    )
    return _with_sorted_prefs_entries(
        write_parquet(_apply_spec(accounts_df, "nested_types"), stage_path)
    )


def dedup_rows_with_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each account's settings maps, ignoring entry order, and write the result."""
    (output_path,) = resolve_output_paths(spark, output, "settings")
    prefs_df = read_table(spark, data_dir, "account_records").select(
        "acct_num", "prefs"
    )
    return _with_sorted_prefs_entries(
        write_parquet(
            deduplicate_rows(_apply_spec(prefs_df, "settings_map")), output_path
        )
    )


def _transform_transactions(
    spark: SparkSession, data_dir: str, spec_name: str, output: str | None
) -> DataFrame:
    (stage_path,) = resolve_output_paths(spark, output, "transformed")
    distribute_card_functions(spark)
    transactions_path = table_path(data_dir, "raw_transactions")
    return jobs.transform_from_config(
        spark, transactions_path, get_spec_path(spec_name), stage_path
    )


def _apply_spec(df: DataFrame, spec_name: str) -> DataFrame:
    return rewrite_columns(df, load_example_rewrites(df.sparkSession, spec_name))


def _with_sorted_prefs_entries(df: DataFrame) -> DataFrame:
    """Convert the ``prefs`` map to key-ordered entries so that it can be compared and sorted."""
    return df.withColumn("prefs", sort_array(map_entries("prefs")))
