"""Publish and read full snapshots, each in a directory named after its UTC run time."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowrinse import storage
from rowrinse.sinks.writers import write_parquet

# Snapshot directory name: month, day, two-digit year, then the time of day.
STAMP_FORMAT = "%m%d%y_%H%M%S"


@dataclass(frozen=True, order=True)
class Snapshot:
    run_time: datetime
    path: str

    @property
    def stamp(self) -> str:
        return storage.base_name(self.path)


def run_stamp(run_time: datetime) -> str:
    """Format a run time as a snapshot directory name. Naive datetimes are treated as UTC."""
    utc_time = run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    return utc_time.strftime(STAMP_FORMAT)


def parse_stamp(name: str) -> datetime | None:
    """Parse a directory name as a UTC run time in 2000-2099, or return None if it is invalid."""
    if not re.fullmatch("[0-9]{6}_[0-9]{6}", name):
        return None
    try:
        run_time = datetime.strptime(name, STAMP_FORMAT)
    except ValueError:
        return None
    return run_time.replace(year=2000 + run_time.year % 100, tzinfo=timezone.utc)


def snapshot_path(root: str, run_time: datetime) -> str:
    return storage.join(root, run_stamp(run_time))


def publish_snapshot(df: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Write a run's snapshot to its own directory and read it back. Other runs are untouched."""
    return write_parquet(df, snapshot_path(root, run_time))


def list_snapshots(spark: SparkSession, root: str) -> list[Snapshot]:
    """List committed snapshots by ascending run time, since names don't sort across years."""
    return sorted(
        Snapshot(run_time, path)
        for path in storage.list_committed_folders(spark, root)
        if (run_time := parse_stamp(storage.base_name(path)))
    )


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed snapshot, adding its directory name as a ``run_stamp`` column."""
    snapshots = list_snapshots(spark, root)
    if not snapshots:
        raise FileNotFoundError(f"No finished snapshot below {root}")
    latest = snapshots[-1]
    return spark.read.parquet(latest.path).withColumn("run_stamp", lit(latest.stamp))
