"""Queries that repair transaction dates, SSNs and merchant names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrinse.repair.dates import repair_date_columns
from rowrinse.repair.merchants import match_merchants
from rowrinse.repair.ssn import recover_ssns
from rowrinse.tables import DATE_COLUMNS, read_table, read_transactions


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's date columns, converting from alternative formats where needed."""
    return repair_date_columns(
        read_transactions(spark, data_dir).select("txn_id", *DATE_COLUMNS)
    )


def recover_blank_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that would be dropped for a blank SSN, with their account's majority SSN."""
    return recover_ssns(read_transactions(spark, data_dir))


def standardize_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw merchant name to its match in the merchant reference table."""
    merchants_df = read_table(spark, data_dir, "merchants")
    return match_merchants(read_transactions(spark, data_dir), merchants_df)
