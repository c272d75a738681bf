"""Helpers for building test inputs and comparing Spark results with expected rows and DuckDB."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, sha2, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from rowrinse.tables import SCHEMAS, literal_table, table_path

# Simulate cluster scale: tables too large to broadcast and partitions too large to coalesce.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(ddl: str, *rows: tuple) -> DataFrame:
    return literal_table(SparkSession.active(), rows, ddl)


def write_files(root: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write each file's content verbatim to its relative path under ``root``."""
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def write_spec(
    base_dir: Path, transform_specs: Iterable[dict] = (), **overrides
) -> str:
    """Write a spec that by default reads CSV from ``raw`` and writes Parquet to ``out``."""
    defaults = {
        "sourceLocation": str(base_dir / "raw"),
        "sourceDataType": "csv",
        "destinationLocation": str(base_dir / "out"),
        "targetDataType": "parquet",
    }
    spec = {
        "dataSource": {**defaults, **overrides},
        "transformSpecs": list(transform_specs),
    }
    write_files(base_dir, {"spec.yaml": yaml.safe_dump(spec)})
    return str(base_dir / "spec.yaml")


def make_transform_spec(udf_name: str, *features: str, **keys) -> dict:
    return {
        "udfName": udf_name,
        "returnType": "string",
        "features": list(features),
        **keys,
    }


def read_files_recursively(root: Path | str) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in Path(root).rglob("*") if file.is_file()}


def write_uncommitted_output(df: DataFrame, path: Path | str) -> None:
    """Write data files without a ``_SUCCESS`` marker to simulate a job that fails mid-commit."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        str(path)
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a service table without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def comparable(value):
    """Return a hashable value with NaNs comparing equal and floats at 12 significant digits."""
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else Decimal(f"{value:.12g}")
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual: DataFrame, expected: Iterable | DataFrame) -> None:
    """Assert that the rows match, including duplicate counts, in any order."""
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    actual_counts, expected_counts = (
        Counter(map(comparable, rows)) for rows in (collect_rows(actual), expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]}; "
        f"{len(missing)} lacking rows, such as {missing[:3]}"
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    return run_sql(sql, data_dir).to_pylist()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual, expected.to_pylist())


def measure_max_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the final stage's largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_numpy()).values()) / len(partition_ids)


def measure_shuffle_bytes(action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes its jobs write."""
    sc = SparkSession.active().sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_scanned_rows(action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its jobs read from files."""
    sc = SparkSession.active().sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def incompressible_text(seed_col: str) -> Column:
    """Derive 1,024 characters of deterministic, hard-to-compress text from ``seed_col``."""
    return concat(*[sha2(concat_ws("/", seed_col, lit(i)), 512) for i in range(8)])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
