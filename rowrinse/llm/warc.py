"""Read and write WARC files (ISO 28500).

Each record is a separate gzip member. Files with a ``.warc`` extension are the exception and are
read as uncompressed.

Tasks access files through Arrow file systems, so the folder must be on storage shared by all
workers: S3, GCS, HDFS or a common mount. Files are split into segments that are read in parallel.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrinse import storage
from rowrinse.session import get_shuffle_partitions
from rowrinse.task_files import create_file, open_file
from rowrinse.workspace import materialize

RECORD_SCHEMA = "file string, offset bigint, headers map<string, string>, block binary, is_sound boolean"
SEGMENT_BYTES = 2**25

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/\d\.\d+\r\n(?:[^\r\n]++\r\n)++\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r", re.IGNORECASE
)
_INFLATE_BYTES = 2**13
_READ_AHEAD_BYTES = 2**20
# In an uncompressed file, a header longer than this is treated as corrupt.
_MAX_HEADER_BYTES = 2**20
_ROWS_PER_BATCH = 256
# Non-alphanumeric characters allowed in a URI (RFC 3986).
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``stored`` holds the raw bytes at ``offset``."""

    offset: int
    stored: bytes
    headers: dict[str, str]
    block: bytes

    def is_sound(self) -> bool:
        """Validate the block digest. Return True if the digest is missing or unsupported."""
        algorithm, _, expected_digest = (
            self.headers.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = hashlib.new(algorithm, self.block).digest()
        return expected_digest in (
            digest.hex(),
            base64.b32encode(digest).decode().lower(),
        )


def write_warc(
    pages_df: DataFrame,
    folder: str,
    crawled_at: datetime,
    records_per_file: int = 20_000,
) -> DataFrame:
    """Write each row's ``html`` as a WARC record in a new folder and return ``n_records`` per file.

    Record IDs are derived from ``page_id``, ``url`` and the content. Nulls are written as empty
    values, duplicate rows are preserved, and an empty DataFrame produces no files.
    """
    spark = pages_df.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    root = storage.qualify_path(spark, folder)
    date = crawled_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with create_file(f"{root}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                for page in zip(*batch.columns, strict=True):
                    file.write(encode_record(*[value.as_py() for value in page], date))
                n_records += len(batch)
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    records_df = pages_df.select(
        col("page_id").cast("string"), "url", col("html").cast("binary")
    )
    n_files = max(math.ceil(pages_df.count() / records_per_file), 1)
    sorted_df = records_df.repartition(n_files).sortWithinPartitions(records_df.columns)
    return materialize(
        sorted_df.mapInArrow(write_partition, "file string, n_records bigint")
    )


def encode_record(
    page_id: str | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    block = html or b""
    uri = quote(url or "", safe=_URI_SAFE_CHARACTERS)
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {uri}\r\n"
        f"WARC-Block-Digest: sha1:{digest}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(block)}"
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, mtime=0
    )


def read_warc(
    spark: SparkSession, folder: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Recursively read all WARC files in a folder, skipping records that cannot be parsed.

    Files with multiple records per gzip member are rejected because those records have no offsets.
    In an uncompressed file, a complete record embedded in another record's block is also returned.
    """

    def records_to_rows(
        segment: dict, data: bytes, records: Iterator[Record]
    ) -> Iterator[dict]:
        for record in records:
            yield {**segment, **record._asdict(), "is_sound": record.is_sound()}

    return map_segments(
        list_segments(spark, folder, segment_bytes), records_to_rows, RECORD_SCHEMA
    )


def list_segments(spark: SparkSession, folder: str, segment_bytes: int) -> DataFrame:
    """Return ``path``, ``file``, ``start`` and ``end`` for each segment of every non-empty file."""
    files_df = spark.read.load(
        storage.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    root = storage.join(storage.qualify_path(spark, folder), "")
    start_offsets = sequence(lit(0), col("length") - 1, lit(segment_bytes))
    return files_df.withColumn("start", explode(start_offsets)).select(
        "path",
        substr("path", lit(len(root) + 1)).alias("file"),
        "start",
        least(col("start") + segment_bytes, "length").alias("end"),
    )


def map_segments(
    segments_df: DataFrame,
    map_func: Callable[[dict, bytes, Iterator[Record]], Iterable[dict]],
    columns: str,
) -> DataFrame:
    """Apply ``map_func`` to each segment, its bytes and the records that start in it."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(segment["path"]) as file:
                file.seek(segment["start"])
                data = file.read(segment["end"] - segment["start"])
                rows = iter(map_func(segment, data, _iter_records(file, segment, data)))
                while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, schema)

    n_partitions = get_shuffle_partitions(segments_df.sparkSession)
    return segments_df.repartitionByRange(n_partitions, "path", "start").mapInArrow(
        read_partition, columns
    )


def _iter_records(
    file: pa.NativeFile, segment: dict, content: bytes
) -> Iterator[Record]:
    """Yield the records that start in a segment. ``file`` must be positioned at the segment's end.

    A record is any byte range that decompresses to WARC data with a valid checksum or, if
    uncompressed, matches the length in its header. Reading can therefore start, or recover from
    corruption, at any offset.
    """
    start = segment["start"]
    is_uncompressed = segment["file"].lower().endswith(".warc")
    magic, read_record = (
        (_WARC_MAGIC, _read_uncompressed_record)
        if is_uncompressed
        else (_GZIP_MAGIC, _inflate)
    )
    data = bytearray(content + file.read(len(magic)))
    offset = data.find(magic)
    while 0 <= offset < len(content):
        record_bytes, end = read_record(data, offset, file)
        if record_bytes:
            if record_bytes.startswith(
                _WARC_MAGIC, _parse_record_end(record_bytes, 0) or len(record_bytes)
            ):
                raise ValueError(
                    f"{segment['path']} must compress each record by itself"
                )
            header, _, body = record_bytes.partition(_BLANK_LINE)
            fields = (
                line.partition(":")
                for line in header.decode(errors="replace").split("\r\n")
            )
            headers = {
                name.lower(): value.strip() for name, colon, value in fields if colon
            }
            yield Record(
                start + offset,
                bytes(data[offset:end]),
                headers,
                body.removesuffix(_BLANK_LINE),
            )
        offset = data.find(magic, offset + 1 if is_uncompressed else end)


def _parse_record_end(data: bytes | bytearray, start: int) -> int | None:
    """Return the end offset of the record at ``start``, or None if its length cannot be parsed."""
    header_match = _HEADER.match(data, start, start + _MAX_HEADER_BYTES)
    length_match = header_match and _CONTENT_LENGTH.search(header_match[0])
    return (
        header_match.end() + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else None
    )


def _read_uncompressed_record(
    data: bytearray, start: int, file: pa.NativeFile
) -> tuple[bytes | None, int]:
    """Read an uncompressed record, with the same contract as ``_inflate``.

    The record terminator is checked first so that a corrupt length does not trigger a large read.
    """
    if len(data) < start + _MAX_HEADER_BYTES:
        data += file.read(_MAX_HEADER_BYTES)
    end = _parse_record_end(data, start) or 0
    if (
        0
        < (remaining_bytes := end - len(data))
        <= file.size() - (position := file.tell())
    ):
        file.seek(position + remaining_bytes - len(_BLANK_LINE))
        has_terminator = file.read(len(_BLANK_LINE)) == _BLANK_LINE
        file.seek(position)
        if has_terminator:
            data += file.read(remaining_bytes)
    if end <= len(data) and data.endswith(_BLANK_LINE, start, end):
        return bytes(data[start:end]), end
    return None, start + 1


def _inflate(
    data: bytearray, start: int, file: pa.NativeFile
) -> tuple[bytes | None, int]:
    """Decompress the record at ``start``, extending ``data`` in place as needed.

    Return the record bytes (None if there is no valid record) and the offset to resume from.
    """
    decompressor = zlib.decompressobj(wbits=31)
    record_bytes = bytearray()
    offset = start
    while not decompressor.eof and record_bytes.startswith(
        _WARC_MAGIC[: len(record_bytes)]
    ):
        if offset == len(data):
            data += file.read(_READ_AHEAD_BYTES)
        if not (chunk := data[offset : offset + _INFLATE_BYTES]):
            break
        try:
            record_bytes += decompressor.decompress(chunk)
        except zlib.error:
            break
        offset += len(chunk)
    if decompressor.eof and record_bytes.startswith(_WARC_MAGIC):
        return bytes(record_bytes), offset - len(decompressor.unused_data)
    return None, start + 1
