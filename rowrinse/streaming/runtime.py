"""File sources, triggers and state store configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowrinse import storage
from rowrinse.session import scoped_settings
from rowrinse.sources.csv_trees import stream_csv
from rowrinse.sources.readers import PARQUET_OPTIONS, validate_format

# RocksDB keeps state on executor disks instead of the heap. Changelog checkpointing stays off: file
# batches are large, so replaying changelogs would make restarts as slow as the batches themselves.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Hadoop's default rename implementation spawns a shell command for every file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRuntime:
    """Runtime settings for a streaming job. Restarting with the same ``checkpoint`` resumes it.

    With a trigger ``interval``, such as "1 minute", the job runs until stopped. Without one, it
    processes the available data and exits. ``state_partitions`` is fixed on the first run and
    defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query with its own copy of the settings, then restore the session's config."""
        is_local = storage.qualify_path(spark, self.checkpoint).startswith("file:")
        defaults = {**_STATE_DEFAULTS, **(_LOCAL_DISK_DEFAULTS if is_local else {})}
        query_conf = {
            key: spark.conf.get(key, value) for key, value in defaults.items()
        }
        if self.state_partitions:
            query_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with scoped_settings(spark, {**query_conf, **(settings or {})}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Stream files recursively from a directory, using an explicit schema.

    Options such as ``maxFilesPerTrigger`` are passed to Spark's reader.
    """
    if validate_format(file_format) == "csv":
        return stream_csv(spark, input_dir, schema, **options)
    return spark.readStream.load(
        input_dir, "parquet", schema, **{**PARQUET_OPTIONS, **options}
    )
