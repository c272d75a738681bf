"""Export queries for the service's transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowrinse.exports.analyst_tables import (
    pseudonymize,
    summarize_spending,
    cast_dates_and_amounts,
)
from rowrinse.exports.code_tables import CodeTable, with_codes
from rowrinse.exports.samples import sample_by_key
from rowrinse.operators.cleanse import cleanse
from rowrinse.operators.versions import split_by_time
from rowrinse.sinks.writers import write_parquet, write_partitioned
from rowrinse.sources.readers import read_stage
from rowrinse.tables import read_table, read_transactions
from rowrinse.workspace import resolve_output_paths


def publish_typed_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cleansed transactions with date and decimal types, partitioned by month."""
    (output_path,) = resolve_output_paths(spark, output, "transactions")
    typed_df = cast_dates_and_amounts(cleanse(read_transactions(spark, data_dir)))
    write_partitioned(typed_df, output_path, ["trans_month"])
    return read_stage(spark, output_path)


def pseudonymized_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str = "trial-secret",
) -> DataFrame:
    """Export cleansed transactions with account tokens, birth years and masked SSNs.

    The default secret is public, so use it only for testing.
    """
    (export_path,) = resolve_output_paths(spark, output, "export")
    return write_parquet(
        pseudonymize(cleanse(read_transactions(spark, data_dir)), secret), export_path
    )


def spend_by_gender_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleansed transactions by month, encoded gender and age band."""
    return summarize_spending(cleanse(read_transactions(spark, data_dir)))


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs_begin: tuple[datetime, ...] = (datetime(2025, 1, 1),),
) -> DataFrame:
    """Encode categories and merchants as integers, extending the code tables on each run."""
    col_names = ("category", "merchant")
    code_tables = [
        CodeTable(spark, *pair)
        for pair in zip(resolve_output_paths(spark, output, *col_names), col_names)
    ]
    raw_df = read_table(spark, data_dir, "raw_transactions")
    for batch_df in split_by_time(raw_df, "landed_at", runs_begin):
        for table in code_tables:
            table.learn(batch_df)
    encoded_df = with_codes(raw_df, code_tables)
    return encoded_df.select(
        "txn_id", "category", "category_code", "merchant", "merchant_code"
    )


def sample_accounts_for_trial(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic account-level sample to use as a source when testing a new spec."""
    (sample_path,) = resolve_output_paths(spark, output, "sample")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    return write_parquet(sample_by_key(raw_df, "acct_num", fraction, seed), sample_path)
