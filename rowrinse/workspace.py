"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss and Spark can plan
downstream joins using their actual size.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from rowrinse import storage
from rowrinse.session import scoped_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowrinse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    scratch_dir = storage.join(get_shared_root(spark), f"rowrinse-{uuid.uuid4().hex}")
    fs, hadoop_path = storage.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def resolve_output_paths(
    spark: SparkSession, output_dir: str | None, *names: str
) -> list[str]:
    """Return a path for each named output under ``output_dir``, or a scratch directory if unset."""
    root = output_dir or create_scratch_dir(spark)
    return [storage.join(root, name) for name in names]


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage.

    ``split_by``, which must be the last column, partitions the table to allow partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    path = storage.join(scratch_dir, "rows")
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, partitionBy=split_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_dirs[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch directories of ``materialize`` results, which must not be read again."""
    for df in dfs:
        fs, hadoop_path = storage.resolve_hadoop_path(
            df.sparkSession, _scratch_dirs.pop(df)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block and release it on exit."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows, or those matching ``where``, in a single pass."""
    observation = Observation()
    count_expr = count_if(lit(True) if where is None else where).alias("rows")
    materialized_df = materialize(rows.observe(observation, count_expr))
    return materialized_df, observation.get["rows"]
