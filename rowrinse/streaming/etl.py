"""Streaming ETL for incoming files: extraction, standard cleansing and user-defined specs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowrinse import storage
from rowrinse.loads import deliveries
from rowrinse.operators.cleanse import require_columns
from rowrinse.plans.jobs import require_disjoint_paths, build_spec_transform
from rowrinse.plans.spec import Spec
from rowrinse.sinks.writers import CSV_OPTIONS, cast_to_csv_strings, write_parquet
from rowrinse.sources import landing
from rowrinse.streaming.runtime import StreamRuntime, read_file_stream
from rowrinse.tables import REQUIRED_COLUMNS
from rowrinse.workspace import materialize, release_materialized

_BATCH_COLUMN = "batch"


def start_cleanse(
    rows: DataFrame, output_path: str, runtime: StreamRuntime
) -> StreamingQuery:
    """Cleanse and deduplicate a stream, so the output matches a batch cleanse of all input.

    Each micro-batch is one incremental load. Duplicates are combined before the shuffle, then rows
    are checked against stored digests for the batch's months, so late duplicates are always dropped.
    """
    require_columns(rows, REQUIRED_COLUMNS)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries.append_load(batch_df, output_path, batch_id)

    return runtime.start(rows.sparkSession, rows.writeStream.foreachBatch(append_batch))


def read_cleansed(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rows from all batches committed by ``start_cleanse``."""
    return deliveries.read_loads(spark, output_path).drop(deliveries.LOAD_COLUMN)


def start_configured(
    spark: SparkSession, config_path: str, schema: str, runtime: StreamRuntime, **pace
) -> StreamingQuery:
    """Apply a spec to each file that arrives in its source, appending to its destination.

    ``pace`` accepts rate-limiting options such as ``maxBytesPerTrigger``.
    """
    spec = Spec.load(spark, config_path)
    source = spec.source
    transform = build_spec_transform(spec)
    destination = spec.destination
    require_disjoint_paths(spark, source.location, destination.location)
    read_options = {**source.options, **pace}
    df = transform(
        read_file_stream(spark, source.location, schema, source.format, **read_options)
    )
    write_options = {**destination.options, "path": destination.location}
    if destination.format == "csv":
        df = cast_to_csv_strings(df)
        write_options = {**CSV_OPTIONS, **write_options}
    return runtime.start(
        spark, df.writeStream.format(destination.format).options(**write_options)
    )


def start_ingest(
    files: DataFrame, stage: str, ledger: str, runtime: StreamRuntime
) -> StreamingQuery:
    """Stage the valid records from incoming raw files and write one ledger entry per file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(batch_df, batch_id, stage, ledger)

    return runtime.start(
        files.sparkSession, files.writeStream.foreachBatch(process_batch)
    )


def ingest_batch(files: DataFrame, batch_id: int, stage: str, ledger: str) -> None:
    """Write a batch to its own partition, first in the stage and then in the ledger.

    A replay overwrites both partitions. The batch is complete once its ledger partition commits.
    """
    partition_dir = f"{_BATCH_COLUMN}={batch_id}"
    file_columns = [name for name in ("rel_path", "tenant_id") if name in files.columns]
    materialized_dfs = list(
        map(materialize, landing.inspect_by_length(files.select(*file_columns, "body")))
    )
    inspected_df = reduce(DataFrame.union, materialized_dfs)
    try:
        write_parquet(
            landing.sound_records(inspected_df), storage.join(stage, partition_dir)
        )
        write_parquet(
            landing.ledger(inspected_df, file_columns),
            storage.join(ledger, partition_dir),
        )
    finally:
        release_materialized(*materialized_dfs)


def read_ingested(spark: SparkSession, stage: str, ledger: str) -> Sequence[DataFrame]:
    """Read the staged records and the ledger from the same committed batches, for consistency."""
    partition_dirs = list(
        map(
            storage.base_name,
            storage.list_committed_folders(spark, ledger, f"{_BATCH_COLUMN}=*"),
        )
    )
    if not partition_dirs:
        raise FileNotFoundError(f"No batch of {ledger} is finished")
    return [
        spark.read.parquet(
            *[storage.join(root, partition_dir) for partition_dir in partition_dirs]
        )
        for root in (stage, ledger)
    ]
