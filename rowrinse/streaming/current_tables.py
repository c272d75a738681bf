"""Tables maintained by streaming upserts: per-tenant data quality counts and open accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from rowrinse.functions.dates import is_well_formed_date
from rowrinse.functions.text import all_not_blank
from rowrinse.holders.records import VERSION_ORDER, filter_open_accounts
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.sinks.keyed_table import KeyedTable
from rowrinse.streaming.runtime import StreamRuntime
from rowrinse.tables import KEY_COLUMNS


def start_quality_monitor(
    delivered: DataFrame, path: str, runtime: StreamRuntime, window_days: int = 7
) -> StreamingQuery:
    """Count rows, blank keys and malformed dates per tenant in windows sliding daily at midnight.

    There is no watermark, so late rows are always counted; the state is only one row per tenant
    and day. Each micro-batch upserts the totals for the windows it changed.
    """
    flagged_df = delivered.select(
        "tenant_id",
        "landed_at",
        (~all_not_blank(KEY_COLUMNS)).alias("blank_key"),
        (~is_well_formed_date(col("trans_date"))).alias("bad_date"),
    )
    counts_df = (
        flagged_df.groupBy(
            "tenant_id", window("landed_at", f"{window_days} days", "1 day")
        )
        .agg(
            count("*").alias("n_rows"),
            count_if("blank_key").alias("n_blank_key"),
            count_if("bad_date").alias("n_bad_date"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_window_counts_table(batch_df.sparkSession, path).merge(batch_df)

    writer = counts_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return runtime.start(delivered.sparkSession, writer)


def read_quality_counts(spark: SparkSession, path: str) -> DataFrame:
    return _get_window_counts_table(spark, path).read()


def start_account_upsert(
    records: DataFrame, path: str, runtime: StreamRuntime
) -> StreamingQuery:
    """Upsert the latest version of each account, tolerating duplicate and out-of-order updates.

    An account closure is retained as a tombstone so that an older version cannot reopen it.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_accounts_table(batch_df.sparkSession, path).merge(batch_df)

    writer = drop_blank_keys(records, ["acct_num"]).writeStream.foreachBatch(
        upsert_batch
    )
    return runtime.start(records.sparkSession, writer)


def read_open_accounts(spark: SparkSession, path: str) -> DataFrame:
    return filter_open_accounts(_get_accounts_table(spark, path).read())


def _get_window_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    # Counts increase monotonically, so the highest is the latest and batch replays are idempotent.
    return KeyedTable(spark, path, keys=["tenant_id", "window_start"], order=["n_rows"])


def _get_accounts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, keys=["acct_num"], order=VERSION_ORDER)
