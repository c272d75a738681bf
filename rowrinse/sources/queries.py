"""Queries that extract, validate and recover the raw files in ``landing_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrinse.sinks.writers import write_parquet, write_report
from rowrinse.sources import landing
from rowrinse.sources.readers import read_stage
from rowrinse.sources.salvage import salvage_files
from rowrinse.tables import read_table
from rowrinse.workspace import resolve_output_paths


def scan_csv_by_header(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage valid records, matching fields by header name, and write an extraction report."""
    stage_path, report_path = resolve_output_paths(
        spark, output, "extracted", "report.json"
    )
    report = landing.extract_files(_read_landing_files(spark, data_dir), stage_path)
    write_report(spark, report_path, report._asdict())
    return read_stage(spark, stage_path)


def csv_malformed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage valid records and return quarantined files and records with location and reason."""
    stage_path, quarantine_path = resolve_output_paths(
        spark, output, "extracted", "quarantine"
    )
    landing.extract_files(
        _read_landing_files(spark, data_dir), stage_path, quarantine_path
    )
    return read_stage(spark, quarantine_path).drop("raw_text")


def csv_salvage_broken_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage records recovered from files with stray quotes, truncation or a different delimiter."""
    (stage_path,) = resolve_output_paths(spark, output, "salvaged")
    return write_parquet(
        salvage_files(_read_landing_files(spark, data_dir)), stage_path
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the expected columns."""
    return landing.detect_schema_drift(_read_landing_files(spark, data_dir))


def landing_repeated_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a file manifest that flags duplicates redelivered under a new path."""
    (manifest_path,) = resolve_output_paths(spark, output, "manifest")
    return write_parquet(
        landing.build_delivery_manifest(_read_landing_files(spark, data_dir)),
        manifest_path,
    )


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
