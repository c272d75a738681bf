"""Strict extraction of landing CSV files with varying headers, line endings and data quality.

Each file is a row with a ``rel_path`` and its full text in ``body``. Files are parsed with column
expressions, and fields are matched by header name so values never end up in the wrong column.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    convert_timezone,
    count_if,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    substr,
    unhex,
    when,
    zeroifnull,
)

from rowrinse import storage
from rowrinse.functions import csv_text
from rowrinse.functions.columns import all_of, column
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.sinks.writers import NO_SUCCESS_MARKER_OPTIONS
from rowrinse.sources.csv_trees import BINARY_FILE_SCHEMA
from rowrinse.tables import REQUIRED_COLUMNS, TEXT_COLUMNS
from rowrinse.workspace import materialize, materialize_and_count

log = logging.getLogger(__name__)

# Records from larger files are repartitioned across tasks. This doesn't affect the result.
LONG_FILE_BYTES = 2**24
_RECORDS_PER_RUN = 1000


@dataclass(frozen=True)
class FileLayout:
    """A file's expected columns, in order, and the columns required for it to be loaded."""

    expected: Sequence[str] = TEXT_COLUMNS
    required: Sequence[str] = REQUIRED_COLUMNS

    def is_loadable(self, header: Column) -> Column:
        return all_of(array_contains(header, name) for name in self.required)


class ExtractionReport(NamedTuple):
    files_loaded: int
    files_refused: int
    records_staged: int
    records_skipped: int


def read_landing_tree(
    spark: SparkSession, root: str, as_stream: bool = False, **options
) -> DataFrame:
    """Read the UTF-8 files under ``root`` as rows of ``rel_path``, ``landed_at`` and ``body``."""
    reader = spark.readStream if as_stream else spark.read
    files = reader.load(
        root, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    rel_path_start = len(storage.join(storage.qualify_path(spark, root), "")) + 1
    modified_at = convert_timezone(None, lit("UTC"), col("modificationTime"))
    return files.select(
        substr("path", lit(rel_path_start)).alias("rel_path"),
        modified_at.alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def inspect_files(
    files: DataFrame, layout: FileLayout = FileLayout(), spread: bool = False
) -> DataFrame:
    """Parse and validate files and their records.

    Return one row per file, with ``record_no`` 0, and one row per record of each readable file.
    ``reason`` is null for valid rows. File errors are ``empty_file``, ``broken_quoting`` and
    ``missing_column``; record errors are ``too_few_fields``, ``too_many_fields`` and
    ``repeated_header``. Invalid rows keep their ``raw_text``, and records have the expected
    columns. All input columns except ``body`` pass through.

    Each file is parsed by the task that reads it, unless ``spread`` is set to repartition records.
    """
    passthrough_cols = [column(name) for name in files.columns if name != "body"]
    text = col("text")
    header = col("header")
    fields = col("fields")
    file_error = (
        when(~csv_text.is_well_quoted(text), "broken_quoting")
        .when(header.isNull(), "empty_file")
        .when(~layout.is_loadable(header), "missing_column")
    )
    raw_rows = when(col("file_fault").isNull(), csv_text.split_records(text))
    records = (
        _with_header(files)
        .withColumn("file_fault", file_error)
        .select(
            *passthrough_cols,
            "header",
            "file_fault",
            posexplode_outer(raw_rows.otherwise(array("body"))).alias(
                "record_no", "raw_text"
            ),
        )
        .transform(spread_records if spread else lambda records: records)
        .withColumn("fields", when(is_record(), csv_text.split_fields(col("raw_text"))))
    )
    record_error = (
        when(array_size(fields) < array_size(header), "too_few_fields")
        .when(array_size(fields) > array_size(header), "too_many_fields")
        .when(fields == header, "repeated_header")
    )
    return records.withColumn("reason", coalesce("file_fault", record_error)).select(
        *passthrough_cols,
        col("record_no").cast("long"),
        "reason",
        array_size(fields).alias("n_fields"),
        when(~is_sound(), col("raw_text")).alias("raw_text"),
        *[
            csv_text.get_field_by_name(fields, header, name).alias(name)
            for name in layout.expected
        ],
    )


def inspect_by_length(
    files: DataFrame, layout: FileLayout = FileLayout()
) -> Iterator[DataFrame]:
    """Yield ``inspect_files`` results for small files, then for any large files, repartitioned.

    Large files are counted by an observation on the first DataFrame, so run an action on it before
    requesting the second.
    """
    is_large = zeroifnull(octet_length("body")) > LONG_FILE_BYTES
    observation = Observation()
    observed = files.observe(observation, count_if(is_large).alias("n_long"))
    yield inspect_files(observed.filter(~is_large), layout)
    if observation.get["n_long"]:
        yield inspect_files(files.filter(is_large), layout, spread=True)


def spread_records(records: DataFrame) -> DataFrame:
    """Repartition records in consecutive chunks so a very large file is parsed in parallel."""
    return records.repartition("rel_path", floor(col("record_no") / _RECORDS_PER_RUN))


def is_record() -> Column:
    """Return whether an ``inspect_files`` row represents a record rather than a file."""
    return col("record_no") > 0


def is_sound() -> Column:
    return col("reason").isNull()


def sound_records(inspected: DataFrame, layout: FileLayout = FileLayout()) -> DataFrame:
    records = inspected.filter(is_record() & is_sound())
    return records.select("rel_path", *map(column, layout.expected))


def faults(inspected: DataFrame) -> DataFrame:
    return inspected.filter(~is_sound()).select(
        "rel_path", "record_no", "reason", "n_fields", "raw_text"
    )


def ledger(
    inspected: DataFrame, file_columns: Sequence[str] = ("rel_path",)
) -> DataFrame:
    """Return one row per file with its load status and its staged and skipped record counts."""
    is_loaded = bool_or(~is_record() & is_sound())
    return inspected.groupBy(*file_columns).agg(
        when(is_loaded, "loaded").otherwise("refused").alias("status"),
        count_if(is_record() & is_sound()).alias("n_staged"),
        count_if(is_record() & ~is_sound()).alias("n_skipped"),
    )


def extract_files(
    files: DataFrame,
    stage: str,
    quarantine: str | None = None,
    layout: FileLayout = FileLayout(),
) -> ExtractionReport:
    """Overwrite ``stage`` with valid records and their source paths, and return load statistics.

    If ``quarantine`` is given, overwrite it with the invalid files and records.
    """
    totals, mode = Counter(), "overwrite"
    for df in inspect_by_length(files.select("rel_path", "body"), layout):
        observation = Observation()
        inspected = df.observe(
            observation,
            count_if(~is_record() & is_sound()).alias("files_loaded"),
            count_if(~is_record() & ~is_sound()).alias("files_refused"),
            count_if(is_record() & is_sound()).alias("records_staged"),
            count_if(is_record() & ~is_sound()).alias("records_skipped"),
        )
        if quarantine:
            inspected = materialize(inspected)
            faults(inspected).write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
                quarantine, mode
            )
        sound_records(inspected, layout).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        ).parquet(stage, mode)
        totals.update(observation.get)
        mode = "append"
    for path in filter(None, (quarantine, stage)):
        storage.mark_committed(files.sparkSession, path)
    report = ExtractionReport(**totals)
    log.log(
        logging.WARNING if report.files_refused else logging.INFO,
        "%s: %s",
        stage,
        report,
    )
    return report


def detect_schema_drift(
    files: DataFrame, layout: FileLayout = FileLayout()
) -> DataFrame:
    """Compare each file's header with ``layout``. Missing or misquoted headers count as empty."""
    header = coalesce("header", array().cast("array<string>"))
    expected = lit(list(layout.expected))
    present = array_intersect(header, expected)
    return _with_header(files).select(
        "rel_path",
        array_except(expected, header).alias("missing"),
        array_except(header, expected).alias("unexpected"),
        (array_distinct(header) != header).alias("has_repeats"),
        (present != array_intersect(expected, header)).alias("reordered"),
        layout.is_loadable(header).alias("loadable"),
    )


def build_delivery_manifest(files: DataFrame) -> DataFrame:
    """Map each file to its tenant's earliest file with identical content, and flag duplicates.

    Bodies are compared by SHA-256, so they are read once and never shuffled.
    """
    dedup_keys = ["tenant_id", "digest"]
    digests, n_files = materialize_and_count(
        files.select(
            "rel_path",
            "tenant_id",
            "landed_at",
            octet_length("body").cast("long").alias("n_bytes"),
            unhex(sha2("body", 256)).alias("digest"),
        )
    )
    earliest = F.min(struct("landed_at", "rel_path"))
    first_paths = digests.groupBy(*dedup_keys).agg(
        earliest["rel_path"].alias("first_path")
    )
    hot_keys = find_hot_keys(digests, dedup_keys, n_files)
    is_duplicate = (col("first_path") != col("rel_path")).alias("is_repeat")
    return join_skewed(digests, first_paths, dedup_keys, hot_keys=hot_keys).select(
        "rel_path", "tenant_id", "n_bytes", "first_path", is_duplicate
    )


def _with_header(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("text", csv_text.strip_byte_order_mark(col("body")))
        .withColumn("header", csv_text.extract_header_record(col("text")))
        .withColumn("header", csv_text.split_fields(col("header")))
    )
