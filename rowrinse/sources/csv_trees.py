"""Read CSV files with differing headers, line endings and sizes into one DataFrame of strings.

Spark's CSV reader maps fields by position and assumes one line ending for all records. Here Spark
lists the files and distributes them to tasks, which map fields by each file's own header. Small and
large files, in both batch and streaming reads, use the same ``Dialect`` parser.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, regexp_extract, when
from pyspark.sql.types import StructType

from rowrinse import storage, task_files
from rowrinse.functions.columns import column
from rowrinse.sources.csv_dialect import CODECS, Dialect, check_header
from rowrinse.sources.large_csv import split_into_byte_ranges
from rowrinse.tables import build_string_schema

Options = Mapping[str, Any]

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Larger files are read in byte ranges. This needs a second pass but doesn't affect the result.
LARGE_FILE_BYTES = 2**30
RANGE_BYTES = 2**27

_DIALECT_OPTIONS = {"sep": "sep", "delimiter": "sep", "quote": "quote"}
_CUSTOM_READER_OPTIONS = {
    *_DIALECT_OPTIONS,
    "directaccess",
    "header",
    "mergeschema",
    "multiline",
}
_LISTING_OPTIONS = set("""
    latestfirst maxbytespertrigger maxfileage maxfilespertrigger modifiedafter modifiedbefore
    pathglobfilter recursivefilelookup
    """.split())
# Matches text that looks like a number, date or time: at least one digit and no letters.
_DATA_VALUE_PATTERN = r"\A(?=.*\d)\PL*\z"


def build_reader_options(overrides: Options) -> dict[str, Any]:
    """Return strict RFC 4180 options for Spark's built-in reader, with ``overrides`` applied."""
    defaults = {
        "recursiveFileLookup": True,
        "header": True,
        # Fail on an unexpected header or field count instead of silently dropping values.
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "escape": '"',
        # This defaults to NUL, which would strip NUL characters from quoted values.
        "charToEscapeQuoteEscaping": overrides.get("escape", '"'),
    }
    return {**defaults, **overrides}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    required: Sequence[str] = (),
    large_file_bytes: int = LARGE_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
    **options,
) -> DataFrame:
    """Read a CSV file or directory tree as string columns, converting empty values to null.

    Fields are matched by header name, and missing columns or fields are null. A missing
    ``required`` column, extra field or unclosed quote fails the job with an error naming the file.

    The schema is the union of all headers, read from the start of each file. With
    ``mergeSchema=False``, any column outside the header covering the most data is an error. Parsing
    options other than ``sep`` and ``quote``, such as ``encoding``, fall back to Spark's built-in
    reader and its semantics.
    """
    settings = _lowercase_keys(options)
    if not (dialect := _parse_dialect(settings)):
        schema = options.pop("schema", None)
        return spark.read.options(**build_reader_options(options)).csv(path, schema)

    files = _list_files(spark, spark.read.load, path, settings)
    is_splittable = lit("content" not in files.columns) & ~_is_compressed()
    is_large = is_splittable & (col("length") > large_file_bytes)
    headers = _collect_distinct_headers(
        files, dialect, is_large, is_trusted="header" in settings
    )
    if not headers:
        raise ValueError(f"There is no CSV file with a header in {path}")
    canonical_names: dict[str, str] = {}
    for header in headers[:1] if _is_disabled(settings, "mergeschema") else headers:
        for name in header.names:
            canonical_names.setdefault(name.lower(), name)
    columns = list(canonical_names.values())
    for header in headers:
        check_header(header.path, header.names, required, columns)

    parts = [files]
    if n_ranges := math.ceil(
        sum(header.large_bytes for header in headers) / range_bytes
    ):
        ranges = split_into_byte_ranges(
            files.filter(is_large), dialect, range_bytes, n_ranges
        )
        parts = [files.filter(~is_large), ranges]
    read = partial(dialect.read, columns=columns, required=required)
    return reduce(
        DataFrame.union,
        [_map_parts(df, read, build_string_schema(columns)) for df in parts],
    )


def stream_csv(
    spark: SparkSession, input_dir: str, schema: str, **options
) -> DataFrame:
    """Like ``read_csv``, but stream files arriving in ``input_dir``. Files are never split."""
    settings = _lowercase_keys(options)
    struct_type = StructType.fromDDL(schema)
    if not (dialect := _parse_dialect(settings)):
        return spark.readStream.load(
            input_dir, "csv", schema, **build_reader_options(options)
        )
    files = _list_files(spark, spark.readStream.load, input_dir, settings)
    read = partial(dialect.read, columns=struct_type.names, required=())
    casts = [
        column(field.name).try_cast(field.dataType).alias(field.name)
        for field in struct_type
    ]
    return _map_parts(files, read, build_string_schema(struct_type.names)).select(casts)


def _lowercase_keys(options: Options) -> dict[str, Any]:
    return {name.lower(): value for name, value in options.items()}


def _is_disabled(settings: Options, name: str) -> bool:
    return str(settings.get(name)).lower() == "false"


def _parse_dialect(settings: Options) -> Dialect | None:
    """Build a ``Dialect`` from the settings, or return None if they need Spark's reader."""
    dialect_options = {
        field_name: str(settings[name]).replace(r"\t", "\t")
        for name, field_name in _DIALECT_OPTIONS.items()
        if name in settings
    }
    are_single_bytes = all(
        len(value.encode()) == 1 for value in dialect_options.values()
    )
    is_supported = settings.keys() <= _CUSTOM_READER_OPTIONS | _LISTING_OPTIONS
    if are_single_bytes and is_supported and not _is_disabled(settings, "header"):
        return Dialect(**dialect_options)
    return None


def _list_files(
    spark: SparkSession, load: Callable, path: str | Sequence[str], settings: Options
) -> DataFrame:
    """List each file's ``path`` and ``length``, plus ``content`` if tasks can't open it."""
    options = {name: settings[name] for name in _LISTING_OPTIONS.intersection(settings)}
    files = load(
        path,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        **{"recursivefilelookup": True, **options},
    )
    roots = [path] if isinstance(path, str) else path
    schemes = {storage.qualify_path(spark, root).partition(":")[0] for root in roots}
    if schemes <= task_files.FILESYSTEM_SCHEMES.keys() and not _is_disabled(
        settings, "directaccess"
    ):
        return files.select("path", "length")
    return files.select("path", "length", "content")


def _is_compressed() -> Column:
    return regexp_extract("path", r"\.\w+\z", 0).isin(*CODECS)


def _collect_distinct_headers(
    files: DataFrame, dialect: Dialect, is_large: Column, is_trusted: bool
) -> list[Row]:
    """Collect each distinct header's ``names`` and a sample ``path``, by descending data size.

    If first lines differ, one containing a data value is treated as a missing header unless
    ``is_trusted`` is set. These lines are grouped together to avoid collecting one row per
    headerless file to the driver.
    """

    def read_header(file: dict) -> Iterator[pa.RecordBatch]:
        if names := dialect.header(file):
            header_info = {
                "path": [file["path"]],
                "length": [file["length"]],
                "names": [names],
            }
            yield pa.record_batch(header_info)

    is_data_row = lit(not is_trusted) & exists(
        "names", lambda name: name.rlike(_DATA_VALUE_PATTERN)
    )
    groups = (
        _map_parts(
            files, read_header, "path string, length bigint, names array<string>"
        )
        .groupBy(when(~is_data_row, col("names")).alias("sure_names"))
        .agg(
            F.min("names").alias("names"),
            F.max("names").alias("last_names"),
            F.min("path").alias("path"),
            F.sum("length").alias("all_bytes"),
            F.sum(col("length") * is_large.cast("int")).alias("large_bytes"),
        )
        .collect()
    )
    for group in groups:
        if not group.sure_names and (
            len(groups) > 1 or group.names != group.last_names
        ):
            raise ValueError(
                f"{group.path} seems to have no header; if it has, set header to true"
            )
    return sorted(groups, key=lambda group: (-group.all_bytes, group.path))


def _map_parts(
    parts: DataFrame, read: Callable[[dict], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from read(part)

    return parts.mapInArrow(read_parts, schema)
