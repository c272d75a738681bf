"""Incrementally load deliveries into a cleansed table, matching the result of a full standard run.

The table is partitioned by transaction month. Each row stores a digest of its raw values, because
duplicates cannot be reliably detected once gender is encoded. Duplicates always share a month, so
a delivery is deduplicated only against the digests in the partitions it touches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowrinse import storage
from rowrinse.functions.columns import column, row_digest
from rowrinse.functions.dates import to_year_month, strict_date
from rowrinse.operators.cleanse import (
    drop_blank_keys,
    encode_flag,
    require_columns,
    filter_and_deduplicate,
)
from rowrinse.plans.stages import RunProgress, run_stages
from rowrinse.sinks.writers import (
    rebalance_by_partition,
    replace_partitions,
    write_parquet,
    write_partitioned,
)
from rowrinse.sources.readers import read_stage, read_stored_schema
from rowrinse.tables import REQUIRED_COLUMNS
from rowrinse.workspace import materialize

log = logging.getLogger(__name__)

DIGEST_COLUMN = "row_digest"
MONTH_COLUMN = "trans_month"
LOAD_COLUMN = "load_no"

# Months with at least this fraction of a delivery's rows are written by the deduplication tasks,
# avoiding a second shuffle. The threshold bounds the number of files each task writes.
LARGE_MONTH_SHARE = 1 / 32


def append_load(delivery: DataFrame, table: str, load_no: int) -> None:
    """Append the delivery's unpublished rows as a new partition, leaving earlier loads unchanged.

    A load is complete once its partition is committed. Rerunning a completed load is a no-op, and
    rerunning an incomplete load overwrites its partial output.
    """
    spark = delivery.sparkSession
    load_path = storage.join(table, f"{LOAD_COLUMN}={load_no}")
    if storage.is_committed(spark, load_path):
        log.info("Load %s of %s is already finished", load_no, table)
        return
    is_first_load = not storage.list_committed_folders(spark, table, f"{LOAD_COLUMN}=*")
    month_counts = _count_delivery_rows_by_month(delivery)
    if is_first_load:
        new_rows_df = _prepare_for_publish(delivery)
    else:
        new_rows_df = _find_unpublished_rows(
            delivery, month_counts, _read_load_partitions(spark, table)
        )
    write_partitioned(
        new_rows_df, load_path, [MONTH_COLUMN], _is_in_large_month(month_counts)
    )


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """Read all committed loads, including the ``load_no`` that added each row.

    Columns missing from a load are filled with nulls.
    """
    return _read_load_partitions(spark, table).drop(DIGEST_COLUMN, MONTH_COLUMN)


def publish_by_month(rows: DataFrame, table: str) -> None:
    """Apply the standard cleanse and overwrite the table, partitioned by month for ``backfill``."""
    write_partitioned(
        _prepare_for_publish(rows),
        table,
        [MONTH_COLUMN],
        _is_in_large_month(_count_delivery_rows_by_month(rows)),
    )


def backfill(delivery: DataFrame, table: str, stage: str) -> list[str]:
    """Merge a late delivery, overwriting only the months with new rows, and return those months.

    The merged data is fully written to ``stage`` before any partition is replaced. If a previous
    backfill was interrupted while replacing partitions, it is first resumed from the staged data.
    Published rows are already partitioned by month, so they are copied and only their digests are
    shuffled.
    """
    spark = delivery.sparkSession
    merged_path = storage.join(stage, "merged_months")

    def stage_merged_months() -> None:
        published = read_stage(spark, table)
        new_rows_df = materialize(
            _find_unpublished_rows(
                delivery, _count_delivery_rows_by_month(delivery), published
            )
        )
        existing_df = published.filter(
            col(MONTH_COLUMN).isin(_list_distinct_months(new_rows_df))
        )
        write_parquet(
            existing_df.unionByName(
                rebalance_by_partition(new_rows_df, [MONTH_COLUMN])
            ),
            merged_path,
        )

    stages = {
        "merge": stage_merged_months,
        "replace": lambda: replace_partitions(
            read_stage(spark, merged_path), table, [MONTH_COLUMN]
        ),
    }
    progress = RunProgress(spark, stage)
    if progress.completed() == ["merge"]:
        run_stages(progress, stages, resume=True)
    run_stages(progress, stages, resume=False)
    return _list_distinct_months(read_stage(spark, merged_path))


def count_rows_by_month(spark: SparkSession, table: str) -> dict[str, int]:
    return dict(read_stage(spark, table).groupBy(MONTH_COLUMN).count().collect())


def _read_load_partitions(spark: SparkSession, table: str) -> DataFrame:
    load_paths = storage.list_committed_folders(spark, table, f"{LOAD_COLUMN}=*")
    if not load_paths:
        raise FileNotFoundError(f"No load of {table} is finished")
    fields = {}
    for load_path in load_paths:
        for field in read_stored_schema(spark, load_path):
            fields.setdefault(field.name.lower(), field)
    schema = StructType(list(fields.values())).add(LOAD_COLUMN, "integer")
    return spark.read.schema(schema).option("basePath", table).parquet(*load_paths)


def _derive_trans_month(rows: DataFrame) -> Column:
    """Derive the month from ``trans_date``, using the unknown month if the column is missing."""
    has_trans_date = "trans_date" in map(str.lower, rows.columns)
    return to_year_month(strict_date(col("trans_date") if has_trans_date else lit("")))


def _list_distinct_months(rows: DataFrame) -> list[str]:
    """Collect the distinct months: at most 2,400 (1900 to 2099), plus the unknown month."""
    return sorted(month for (month,) in rows.select(MONTH_COLUMN).distinct().collect())


def _count_delivery_rows_by_month(delivery: DataFrame) -> dict[str, int]:
    """Count rows per month, including duplicates."""
    return dict(delivery.groupBy(_derive_trans_month(delivery)).count().collect())


def _is_in_large_month(month_counts: Mapping[str, int]) -> Column:
    min_rows = LARGE_MONTH_SHARE * sum(month_counts.values())
    return col(MONTH_COLUMN).isin(
        [month for month, n_rows in month_counts.items() if n_rows >= min_rows]
    )


def _prepare_for_publish(rows: DataFrame) -> DataFrame:
    require_columns(rows, REQUIRED_COLUMNS)
    return _to_storage_format(filter_and_deduplicate(rows))


def _find_unpublished_rows(
    delivery: DataFrame, months: Iterable[str], published: DataFrame
) -> DataFrame:
    """Deduplicate the delivery and drop already published rows in a single shuffle by digest."""
    require_columns(delivery, REQUIRED_COLUMNS)
    published_digests_df = published.filter(
        col(MONTH_COLUMN).isin(list(months))
    ).select(DIGEST_COLUMN)
    rows = _to_storage_format(drop_blank_keys(delivery)).dropDuplicates([DIGEST_COLUMN])
    return rows.join(published_digests_df, DIGEST_COLUMN, "left_anti").select(
        [column(name) for name in rows.columns]
    )


def _to_storage_format(rows: DataFrame) -> DataFrame:
    metadata_columns = {
        DIGEST_COLUMN: row_digest(rows.columns),
        MONTH_COLUMN: _derive_trans_month(rows),
    }
    return encode_flag(rows.withColumns(metadata_columns))
