"""The extract, transform and load jobs, each in a standard and a spec-driven form.

Every job validates its arguments before overwriting its output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from rowrinse import storage
from rowrinse.operators.cleanse import cleanse
from rowrinse.operators.rewrite import rewrite_columns
from rowrinse.plans.registry import resolve_entries
from rowrinse.plans.spec import Dataset, Spec
from rowrinse.sinks.writers import write_parquet, write_table
from rowrinse.sources.readers import read_source, read_stage

Transform = Callable[[DataFrame], DataFrame]


def extract(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Stage a CSV file, or all files under a directory, as Parquet with string columns."""
    return extract_dataset(spark, Dataset(input_path, "csv"), output_path)


def extract_from_config(
    spark: SparkSession, config_path: str, output_path: str
) -> DataFrame:
    """Stage the CSV or Parquet source configured in a spec."""
    return extract_dataset(spark, Spec.load(spark, config_path).source, output_path)


def transform(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Apply the standard cleanse to staged data and write the next stage."""
    return transform_stage(spark, input_path, cleanse, output_path)


def transform_from_config(
    spark: SparkSession, input_path: str, config_path: str, output_path: str
) -> DataFrame:
    """Apply a spec's entries in order to staged data and write the next stage."""
    spec_transform = build_spec_transform(Spec.load(spark, config_path))
    return transform_stage(spark, input_path, spec_transform, output_path)


def load(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Copy staged data unchanged to a Parquet destination."""
    load_dataset(spark, input_path, Dataset(output_path, "parquet"))


def load_from_config(spark: SparkSession, input_path: str, config_path: str) -> None:
    """Write staged data using the destination and format configured in a spec."""
    load_dataset(spark, input_path, Spec.load(spark, config_path).destination)


def build_spec_transform(spec: Spec) -> Transform:
    """Build a batch or streaming transform from a spec's entries, resolving functions eagerly."""
    return partial(rewrite_columns, rewrites=resolve_entries(spec.entries))


def extract_dataset(
    spark: SparkSession,
    source: Dataset,
    stage: str,
    required: Sequence[str] = (),
    leave_out: str | None = None,
) -> DataFrame:
    """Stage a source, validating ``required`` columns and excluding the ``leave_out`` directory."""
    require_disjoint_paths(spark, source.location, stage)
    paths = (
        storage.build_globs_excluding(spark, source.location, leave_out)
        if leave_out
        else source.location
    )
    rows = read_source(spark, paths, source.format, required, **source.options)
    return write_parquet(rows, stage)


def transform_stage(
    spark: SparkSession, stage: str, change: Transform, output: str
) -> DataFrame:
    require_disjoint_paths(spark, stage, output)
    return write_parquet(change(read_stage(spark, stage)), output)


def load_dataset(spark: SparkSession, stage: str, destination: Dataset) -> None:
    require_disjoint_paths(spark, stage, destination.location)
    rows = read_stage(spark, stage)
    write_table(rows, destination.location, destination.format, **destination.options)


def require_disjoint_paths(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Reject overlapping paths, which would lose data: Spark clears the output before reading."""
    for first, second in combinations([input_path, *output_paths], 2):
        if storage.overlaps(spark, first, second):
            raise ValueError(f"{second} can't be written, because it overlaps {first}")
