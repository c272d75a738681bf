"""Queries that apply the cleansing rules, individually and combined, to the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowrinse.functions.dates import sanitize_date
from rowrinse.operators import cleanse
from rowrinse.tables import DATE_COLUMNS, read_table, read_transactions


def drop_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that have both an account number and an SSN."""
    return cleanse.drop_blank_keys(read_transactions(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw transactions with exact duplicates removed."""
    return cleanse.deduplicate_rows(read_transactions(spark, data_dir))


def encode_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with gender encoded as 1 for exactly ``F`` and 0 otherwise."""
    return cleanse.encode_flag(read_transactions(spark, data_dir))


def sanitize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with malformed or out-of-range dates replaced by 0000-00-00."""
    sanitized = {name: sanitize_date(col(name)) for name in DATE_COLUMNS}
    return read_transactions(spark, data_dir).withColumns(sanitized)


def cleanse_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily apply the standard cleanse to transactions, without writing any output."""
    return cleanse.cleanse(read_transactions(spark, data_dir))


def cleanse_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard cleanse to account records (array, struct, binary and float columns)."""
    return cleanse.cleanse(read_table(spark, data_dir, "account_records"))
