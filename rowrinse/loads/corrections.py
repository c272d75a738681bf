"""Upsert corrections into a table that holds the latest landed version of each transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrinse.operators.cleanse import drop_blank_keys, encode_flag
from rowrinse.sinks.keyed_table import KeyedTable
from rowrinse.tables import KEY_COLUMNS, TEXT_COLUMNS

_RAW_GENDER = "raw_gender"

# Raw values break ties between versions with the same landed_at, so the raw gender is retained.
_RAW_VALUES = [_RAW_GENDER if name == "gender" else name for name in TEXT_COLUMNS[1:]]
_VERSION_ORDER = ["landed_at", *_RAW_VALUES, "tenant_id"]


def merge_corrections(batch_df: DataFrame, table: str) -> None:
    """Upsert a batch by ``txn_id``, overwriting all columns of older versions, even with nulls.

    Rows with a blank ID or key are dropped. An older version never replaces a newer one.
    """
    valid_df = drop_blank_keys(batch_df, ["txn_id", *KEY_COLUMNS])
    encoded_df = encode_flag(valid_df.withColumn(_RAW_GENDER, valid_df["gender"]))
    _get_transactions_table(batch_df.sparkSession, table).merge(encoded_df)


def read_corrected_transactions(spark: SparkSession, table: str) -> DataFrame:
    return _get_transactions_table(spark, table).read().drop(_RAW_GENDER)


def _get_transactions_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, keys=["txn_id"], order=_VERSION_ORDER)
