"""Queries that replay the service's historical deliveries as incremental loads.

Each query takes its load schedule as an argument. Some default schedules repeat a period to
simulate a restart, so the loads must be idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from rowrinse.functions.dates import timestamp_ntz_literal
from rowrinse.holders.records import VERSION_ORDER, get_open_accounts_as_of
from rowrinse.loads import corrections, deliveries, history
from rowrinse.loads.differences import diff_snapshots
from rowrinse.operators.cleanse import cleanse
from rowrinse.operators.versions import split_by_time
from rowrinse.sinks.snapshots import list_snapshots, publish_snapshot
from rowrinse.tables import TEXT_COLUMNS, literal_table, read_table
from rowrinse.workspace import resolve_output_paths

_NOVEMBER = datetime(2024, 11, 1)
_NEW_YEAR = datetime(2025, 1, 1)
_RUN_TIMES = (
    datetime(2024, 9, 30, 23, 59, 59),
    _NEW_YEAR,
    datetime(2025, 4, 30, 13, 5, 9),
    _NEW_YEAR,
)


def cleanse_as_of(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Apply the standard cleanse to all rows that landed at or before ``run_time`` (UTC)."""
    landed_df = raw_df.filter(col("landed_at") <= timestamp_ntz_literal(run_time))
    return cleanse(landed_df.select(*TEXT_COLUMNS))


def publish_run_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = _RUN_TIMES,
) -> DataFrame:
    """Publish a timestamped snapshot of each standard run and return summary counts for each."""
    (root,) = resolve_output_paths(spark, output, "snapshots")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    for run_time in run_times:
        publish_snapshot(cleanse_as_of(raw_df, run_time), root, run_time)
    summary_dfs = [
        spark.read.parquet(snapshot.path).agg(
            lit(snapshot.stamp).alias("run_stamp"),
            count("*").alias("n_rows"),
            count_distinct("acct_num").alias("n_accounts"),
            count_if(col("gender") == 1).alias("n_female"),
        )
        for snapshot in list_snapshots(spark, root)
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def incremental_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loads_begin: Sequence[datetime] = (_NOVEMBER, datetime(2025, 3, 1)),
    load_order: Sequence[int] = (1, 2, 2, 3),
) -> DataFrame:
    """Append the unpublished rows of each numbered load. The result matches a full standard run."""
    (table,) = resolve_output_paths(spark, output, "transactions")
    loads = _split_transactions_by_landing_time(spark, data_dir, loads_begin)
    for load_no in load_order:
        deliveries.append_load(loads[load_no - 1].select(*TEXT_COLUMNS), table, load_no)
    return deliveries.read_loads(spark, table)


def upsert_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches_begin: Sequence[datetime] = (_NEW_YEAR,),
    batch_order: Sequence[int] = (1, 2, 1),
) -> DataFrame:
    """Upsert batches by ``txn_id``, keeping only the latest version of each transaction."""
    (table,) = resolve_output_paths(spark, output, "transactions")
    batches = _split_transactions_by_landing_time(spark, data_dir, batches_begin)
    for batch_no in batch_order:
        corrections.merge_corrections(batches[batch_no - 1], table)
    return corrections.read_corrected_transactions(spark, table)


def backfill_late_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    late_from: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Backfill late deliveries into a month-partitioned table and report the rewritten months."""
    table, staging_path = resolve_output_paths(
        spark, output, "transactions", "backfill_stage"
    )
    batches = _split_transactions_by_landing_time(spark, data_dir, [late_from])
    initial_df, late_df = (df.select(*TEXT_COLUMNS) for df in batches)
    deliveries.publish_by_month(initial_df, table)
    counts_before = deliveries.count_rows_by_month(spark, table)
    rewritten_months = deliveries.backfill(late_df, table, staging_path)
    report_rows = [
        (month, counts_before.get(month, 0), n_rows, month in rewritten_months)
        for month, n_rows in deliveries.count_rows_by_month(spark, table).items()
    ]
    schema = (
        "trans_month string, rows_before bigint, rows_after bigint, rewritten boolean"
    )
    return literal_table(spark, report_rows, schema)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier: datetime = _NOVEMBER,
    later: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Publish two snapshots of open accounts and return the accounts added, removed or changed."""
    (root,) = resolve_output_paths(spark, output, "snapshots")
    records_df = read_table(spark, data_dir, "account_records")
    old_df, new_df = (
        publish_snapshot(get_open_accounts_as_of(records_df, as_of), root, as_of)
        for as_of in (earlier, later)
    )
    return diff_snapshots(old_df, new_df, "acct_num", ignore=VERSION_ORDER).select(
        "acct_num",
        "change_type",
        "changed_columns",
        col("old.record_id").alias("old_record_id"),
        col("new.record_id").alias("new_record_id"),
    )


def account_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recent_from: datetime = _NOVEMBER,
) -> DataFrame:
    """Build SCD Type 2 history of credit limit and active status, loading older versions last."""
    (table,) = resolve_output_paths(spark, output, "history")
    records_df = read_table(spark, data_dir, "account_records")
    older_df, recent_df = split_by_time(records_df, "updated_at", [recent_from])
    for batch_df in (recent_df, older_df):
        history.merge_into_history(batch_df, table)
    return history.read_history(spark, table)


def _split_transactions_by_landing_time(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    return split_by_time(
        read_table(spark, data_dir, "raw_transactions"), "landed_at", cuts
    )
