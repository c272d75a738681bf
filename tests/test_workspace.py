"""Tests for materializing intermediate results in the cluster's shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from rowrinse import storage, workspace
from tests.support import assert_rows_equal, get_query_plan


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.get_shared_root(session) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_fake_cluster_session({}))


def test_materialize_truncates_lineage_and_writes_to_shared_dir(spark):
    df = spark.range(10)
    materialized_df, n_matching = workspace.materialize_and_count(
        df, where=col("id") < 3
    )
    assert_rows_equal(materialized_df, df)
    assert n_matching == 3 and "Range" not in get_query_plan(materialized_df)
    root = workspace.get_shared_root(spark)
    assert all(
        storage.contains(spark, root, file) for file in materialized_df.inputFiles()
    )


def test_only_materialized_tables_can_be_released(spark):
    materialized_df = workspace.materialize(spark.range(10))
    files = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        workspace.release_materialized(spark.read.parquet(*files))
    workspace.release_materialized(materialized_df)
    assert not any(storage.exists(spark, file) for file in files)
