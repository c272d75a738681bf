"""Deduplicate rows within session windows (bursts), using bounded state.

Spark's built-in watermark would drop late rows, so open bursts are instead stored as Parquet
directories alongside the checkpoint, where rows of any age can be merged in. Each micro-batch adds
a directory, unless it advances event time by a day. In that case it is merged with all state
directories in one shuffle, and closed bursts are appended to the output and evicted from state.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    lit,
    make_interval,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from rowrinse import storage
from rowrinse.functions.columns import row_digest
from rowrinse.functions.dates import epoch_micros
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.sinks.writers import UNSORTED_WRITE_SETTINGS, write_parquet
from rowrinse.streaming.runtime import StreamRuntime
from rowrinse.tables import TEXT_COLUMNS, build_string_schema
from rowrinse.workspace import materialize, release_materialized

ALLOWED_LATENESS = "1 day"

_BURST_SCHEMA = f"""
    {build_string_schema(TEXT_COLUMNS)},
    first_landed timestamp_ntz, last_landed timestamp_ntz, n_copies bigint, is_late boolean
"""
_STATE_DIR = "open_bursts"
_MICROSECOND = timedelta(microseconds=1)
_CLOSING_INTERVAL = timedelta(days=1) // _MICROSECOND
_MIN_TIMESTAMP_MICROS = -(2**62)

# Merge duplicates within each partition before the shuffle to avoid skew from heavily repeated rows.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class _BatchState:
    """State snapshot taken after ``batch``. Times are in microseconds."""

    horizon: int
    batch: int = -1
    closed_until: int = _MIN_TIMESTAMP_MICROS
    open_folders: list[str] = field(default_factory=list)

    def save(self, spark: SparkSession, checkpoint: str) -> None:
        path = storage.join(checkpoint, _STATE_DIR, f"{self.batch:012d}.json")
        storage.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, checkpoint: str, batch: int | None = None
    ) -> _BatchState:
        """Load the given or latest batch's state, skipping empty files from interrupted writes."""
        pattern = "*.json" if batch is None else f"{batch:012d}.json"
        state_dir = storage.escape_glob(storage.join(checkpoint, _STATE_DIR))
        for path in reversed(storage.glob(spark, storage.join(state_dir, pattern))):
            if state_json := storage.read_text(spark, path):
                return cls(**json.loads(state_json))
        raise FileNotFoundError(f"{checkpoint} holds no finished batch")


def start_burst_collapse(
    delivered: DataFrame,
    output_path: str,
    runtime: StreamRuntime,
    horizon: str = "168 hours",
    allowed_disorder: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append one row per burst of duplicates, with at most ``horizon`` between consecutive arrivals.

    A burst is emitted once event time passes its end by ``horizon`` plus ``allowed_disorder``. Later
    rows are not dropped: their bursts are flagged ``is_late`` and merged in by ``read_bursts``.
    """
    spark = delivered.sparkSession
    checkpoint = runtime.checkpoint
    gap_micros, lateness_micros = (
        _interval_to_micros(spark, interval) for interval in (horizon, allowed_disorder)
    )
    written_dirs: set[str] = set()

    def write_open_bursts(bursts_df: DataFrame, name: str) -> str:
        written_dirs.add(state_dir := storage.join(checkpoint, _STATE_DIR, name))
        write_parquet(bursts_df, state_dir)
        return state_dir

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        end_micros = epoch_micros(col("last_landed"))
        state = (
            _BatchState.load(spark, checkpoint, batch_id - 1)
            if batch_id
            else _BatchState(gap_micros)
        )
        for stale_dir in written_dirs.difference(state.open_folders):
            fs, hadoop_path = storage.resolve_hadoop_path(spark, stale_dir)
            fs.delete(hadoop_path, True)
            written_dirs.remove(stale_dir)

        incoming_df = _to_single_row_bursts(batch, state.closed_until)
        (watermark,) = incoming_df.agg(
            epoch_micros(F.max("last_landed")) - lateness_micros
        ).first()
        if (
            watermark is not None
            and watermark >= state.closed_until + _CLOSING_INTERVAL
        ):
            merged_df = _merge_bursts(
                incoming_df.union(_read(spark, state.open_folders)), gap_micros
            )
            partitioned_df = materialize(
                merged_df.withColumn("is_open", end_micros + gap_micros >= watermark),
                "is_open",
            )
            closed_df = partitioned_df.filter(~col("is_open")).drop("is_open")
            write_parquet(closed_df, f"{output_path}/batch={batch_id}")
            compacted_dir = write_open_bursts(
                partitioned_df.filter("is_open").drop("is_open"), f"{batch_id}-rest"
            )
            release_materialized(partitioned_df)
            state = replace(state, closed_until=watermark, open_folders=[compacted_dir])
        else:
            new_dir = write_open_bursts(
                _merge_bursts(incoming_df, gap_micros), f"{batch_id}-new"
            )
            state = replace(state, open_folders=[*state.open_folders, new_dir])
        replace(state, batch=batch_id).save(spark, checkpoint)

    writer = delivered.writeStream.foreachBatch(process_batch)
    return runtime.start(
        spark, writer, {**_LOCAL_SESSION_MERGE_SETTINGS, **UNSORTED_WRITE_SETTINGS}
    )


def read_open_bursts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the bursts that are still open as of the last completed batch."""
    state = _BatchState.load(spark, checkpoint)
    open_df = _read(spark, state.open_folders)
    # Bursts within each directory were already merged on write.
    return (
        _merge_bursts(open_df, state.horizon)
        if len(state.open_folders) > 1
        else open_df
    )


def read_bursts(spark: SparkSession, output_path: str, checkpoint: str) -> DataFrame:
    """Read all bursts of a stopped job, merging late rows as if they had arrived in order."""
    state = _BatchState.load(spark, checkpoint)
    batch_dirs = storage.list_committed_folders(spark, output_path, "batch=*")
    completed_dirs = [
        path for path in batch_dirs if int(path.rpartition("=")[2]) <= state.batch
    ]
    bursts_df = _read(spark, completed_dirs).union(read_open_bursts(spark, checkpoint))
    stored_df = _read(spark, [*completed_dirs, *state.open_folders])
    late_digests_df = stored_df.filter("is_late").select(
        row_digest(TEXT_COLUMNS).alias("digest")
    )
    if not late_digests_df.isEmpty():
        late_digests_df = materialize(late_digests_df)
        join_condition = row_digest(TEXT_COLUMNS) == col("digest")
        merged_df = _merge_bursts(
            bursts_df.join(late_digests_df, join_condition, "semi"), state.horizon
        )
        bursts_df = bursts_df.join(late_digests_df, join_condition, "anti").union(
            merged_df
        )
    return bursts_df.drop("is_late")


def _to_single_row_bursts(delivered: DataFrame, watermark: int) -> DataFrame:
    landed_at = col("landed_at")
    return drop_blank_keys(delivered).select(
        *TEXT_COLUMNS,
        landed_at.alias("first_landed"),
        landed_at.alias("last_landed"),
        lit(1).alias("n_copies"),
        (epoch_micros(landed_at) < watermark).alias("is_late"),
    )


def _merge_bursts(bursts_df: DataFrame, horizon: int) -> DataFrame:
    """Merge bursts of the same row that are at most ``horizon`` microseconds apart."""
    start_micros, end_micros = (
        epoch_micros(col(name)) for name in ("first_landed", "last_landed")
    )
    minutes = expr("reach div 60000000")
    seconds = expr("reach % 60000000 * 0.000001")
    gap_duration = make_interval(mins=minutes.cast("int"), secs=seconds)
    return (
        bursts_df.withColumns(
            {
                "clock": timestamp_micros(start_micros),
                "reach": end_micros - start_micros + horizon,
            }
        )
        .groupBy(*TEXT_COLUMNS, session_window("clock", gap_duration))
        .agg(
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
            F.sum("n_copies").alias("n_copies"),
            bool_or("is_late").alias("is_late"),
        )
        .drop("session_window")
    )


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(_BURST_SCHEMA).parquet(*paths)


def _interval_to_micros(spark: SparkSession, interval: str) -> int:
    return spark.sql("SELECT INTERVAL {text}", text=interval).first()[0] // _MICROSECOND
