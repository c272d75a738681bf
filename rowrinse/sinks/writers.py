"""Idempotent writers that overwrite their target, so rerunning a job never duplicates rows."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit

from rowrinse import storage
from rowrinse.functions.columns import column, quoted
from rowrinse.functions.csv_values import to_text
from rowrinse.session import scoped_settings
from rowrinse.sources.readers import SCHEMA_FILE, validate_format

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Readers detect committed output by its success marker, so cluster config must not disable it.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Write options for callers that create the success marker themselves after a later step.
NO_SUCCESS_MARKER_OPTIONS = {_SUCCESS_MARKER_OPTION: False}
# Concurrent writers let a task write to a few partitions without sorting and spilling.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def write_table(rows: DataFrame, path: str, file_format: str, **options) -> None:
    write = write_csv if validate_format(file_format) == "csv" else write_parquet
    write(rows, path, **options)


def write_and_swap_table(
    rows: DataFrame, path: str, file_format: str, **options
) -> None:
    """Like ``write_table``, but preserve the existing data if the job fails.

    Rows are written once to a hidden staging directory next to ``path``, then renamed into place.
    The previous data is backed up there as ``superseded`` and restored if the rename fails.
    """
    spark = rows.sparkSession
    parent = storage.qualify_path(spark, path).rpartition("/")[0]
    swap_dir = storage.join(parent, f"_swap-{uuid.uuid4().hex}")
    staging_dir = storage.join(swap_dir, "draft")
    backup_dir = storage.join(swap_dir, "superseded")
    try:
        write_table(rows, staging_dir, file_format, **options)
        if storage.exists(spark, path):
            storage.rename(spark, path, backup_dir)
            log.info("The former %s is now %s", path, backup_dir)
        storage.rename(spark, staging_dir, path)
    finally:
        if storage.exists(spark, backup_dir) and not storage.exists(spark, path):
            storage.rename(spark, backup_dir, path)
        if not storage.exists(spark, backup_dir):
            file_system, hadoop_path = storage.resolve_hadoop_path(spark, swap_dir)
            file_system.delete(hadoop_path, True)


def write_parquet(rows: DataFrame, path: str, **options) -> DataFrame:
    """Overwrite ``path`` with unpartitioned Parquet and return a DataFrame that reads it back."""
    _get_overwrite_writer(rows).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))


def write_csv(rows: DataFrame, path: str, **options) -> None:
    """Overwrite ``path`` with CSV files, each with a header and RFC 4180 quoting.

    All types round-trip through ``read_typed``, except that empty values are read back as null.
    """
    if options.get("lineSep", "\n") != "\n":
        log.warning(
            "%s: Spark also writes line feeds inside values as the chosen lineSep", path
        )
    _get_overwrite_writer(cast_to_csv_strings(rows)).options(
        **{**CSV_OPTIONS, **options}
    ).csv(path)


def cast_to_csv_strings(rows: DataFrame) -> DataFrame:
    """Convert every column to its CSV string representation."""
    exprs = {
        field.name: to_text(column(field.name), field.dataType) for field in rows.schema
    }
    if len(exprs) == 1:
        # With a single column, a null would be written as an empty line, which readers skip.
        exprs = {name: coalesce(expr, lit("")) for name, expr in exprs.items()}
    return rows.withColumns(exprs)


def write_partitioned(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    in_large_folder: Column | None = None,
) -> None:
    """Overwrite a Parquet table with Hive-style partitioning on the ``folders`` columns.

    The schema is saved with the data because partition paths are untyped and an empty table has no
    files. The table is marked committed only after that. Rows are rebalanced by partition, except
    those matching ``in_large_folder``, which are written without a shuffle.
    """
    if in_large_folder is None:
        output_df = rebalance_by_partition(rows, folders)
    else:
        is_large = in_large_folder.eqNullSafe(True)
        output_df = rows.filter(is_large).union(
            rebalance_by_partition(rows.filter(~is_large), folders)
        )
    writer = (
        _get_overwrite_writer(output_df)
        .partitionBy(*folders)
        .option("partitionOverwriteMode", "static")
    )
    writer.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    storage.write_text(
        rows.sparkSession, storage.join(path, SCHEMA_FILE), rows.schema.json()
    )
    storage.mark_committed(rows.sparkSession, path)


def replace_partitions(rows: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    There is no shuffle: each task writes a file to every partition it has rows for. Call
    ``rebalance_by_partition`` first if a partition's rows are spread across many tasks.
    """
    writer = (
        _get_overwrite_writer(rows)
        .partitionBy(*folders)
        .option("partitionOverwriteMode", "dynamic")
    )
    with scoped_settings(rows.sparkSession, UNSORTED_WRITE_SETTINGS):
        writer.parquet(path)


def rebalance_by_partition(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Shuffle rows so each small output partition goes to one task and large ones are split."""
    return rows.hint("rebalance", *[quoted(name) for name in folders])


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Log a job's summary metrics and write them to a JSON file."""
    log.info("%s: %s", path, metrics)
    storage.write_text(spark, path, json.dumps(metrics, indent=2))


def _get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True)
