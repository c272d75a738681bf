"""Executor-side parsing of a CSV file, or a byte range of one, using Arrow.

Records end at an unquoted LF, CRLF or bare CR, and line endings may be mixed. Empty lines and a
leading byte-order mark are ignored. A quote opens a quoted field only at the start of the field and
is a literal character elsewhere.

A part is an input split: a row with a ``path``, plus the file's ``content`` if the task can't open
it directly. A byte range also has ``start`` and ``end`` offsets and an ``in_quotes`` flag for
whether its first line begins inside a quoted field. It covers the lines and records that begin in
``(start, end]``.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import TextIO

import pyarrow as pa
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv
from pyspark import cloudpickle

from rowrinse.task_files import open_file

CODECS = {".gz": "gzip", ".deflate": "gzip", ".bz2": "bz2", ".zst": "zstd"}

_HADOOP_ONLY_EXTENSIONS = (".lz4", ".snappy")
_BUFFER_BYTES = 2**14
_CHUNK_BYTES = 2**22
# Files are read as Latin-1 (one character per byte) and only decoded as UTF-8 for parsing.
_BYTE_ORDER_MARK = "\xef\xbb\xbf"

# In these patterns, comma and double quote are placeholders for the dialect's delimiter and quote.
_OPEN_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_CLOSED_FIELD_PATTERN = (
    rf'(?<![^,\r\n])(?:{_OPEN_FIELD_PATTERN}"(?![^,\r\n])|"(?:[^"\r\n]++|"")*+")'
)
_OUTSIDE_QUOTES_PATTERN = rf'(?:[^"]++|{_CLOSED_FIELD_PATTERN}|(?<=[^,\r\n])")*+'

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Dialect:
    sep: str = ","
    quote: str = '"'

    def header(self, part: dict) -> list[str]:
        """Read column names from the start of a file. Return [] if it has only empty lines."""
        with _open_at_offset(part) as file:
            return self._read_header(file, part["path"])[0]

    def quote_states(self, part: dict) -> list[bool]:
        """Return whether a range ends inside quotes for each initial state: [outside, inside]."""
        with _open_at_offset(part, part["start"]) as file:
            skipped = file.readline() if part["start"] else ""
            remaining, states = part["end"] - part["start"] - len(skipped), [
                False,
                True,
            ]
            bom = "" if part["start"] else _BYTE_ORDER_MARK
            while lines := _read_lines(file, remaining):
                remaining, lines, bom = (
                    remaining - len(lines),
                    lines.removeprefix(bom),
                    "",
                )
                states = [bool(self._ends_in_quotes(lines, state)) for state in states]
        return states

    def read(
        self, part: dict, columns: Sequence[str], required: Sequence[str]
    ) -> Iterator:
        """Yield a part's records as Arrow batches of ``columns``, matched by header name."""
        path, start = part["path"], part.get("start", 0)
        file = _open_at_offset(part)
        try:
            names, position = self._read_header(file, path)
            if not names:
                return
            check_header(path, names, required, columns)
            if start >= position:
                file.close()
                file = _open_at_offset(part, start)
                position = start + len(file.readline())
                position += len(self._rest_of_record(file, part["in_quotes"], path))
            remaining = part.get("end", sys.maxsize) - position
            while lines := _read_lines(file, remaining):
                lines += self._rest_of_record(file, self._ends_in_quotes(lines), path)
                remaining -= len(lines)
                table = self._parse(lines, [name.lower() for name in names], path)
                arrays, nulls = dict(zip(table.column_names, table)), pa.nulls(
                    len(table), "string"
                )
                projected = {name: arrays.get(name.lower(), nulls) for name in columns}
                yield from pa.table(projected).to_batches()
        finally:
            file.close()

    def _read_header(self, file: TextIO, path: str) -> tuple[list[str], int]:
        """Return the column names, made unique using Spark's rules, and the bytes consumed."""
        line = file.readline()
        bytes_read = len(line)
        line = line.removeprefix(_BYTE_ORDER_MARK)
        while line and not line.strip("\r\n"):
            bytes_read += len(line := file.readline())
        rest = self._rest_of_record(file, self._ends_in_quotes(line), path)
        record = (line + rest).encode("latin-1").decode(errors="replace")
        names = next(self._split(record), [])
        name_counts = Counter(map(str.lower, names))
        unique_names = [
            (
                f"{name or '_c'}{index}"
                if not name or name_counts[name.lower()] > 1
                else name
            )
            for index, name in enumerate(names)
        ]
        return unique_names, bytes_read + len(rest)

    def _ends_in_quotes(
        self, lines: str, begins_in_quotes: bool = False
    ) -> bool | None:
        """Return whether ``lines`` ends inside a quoted field.

        Return None if text follows the closing quote of a multiline field.
        """
        if self.quote not in lines:
            return begins_in_quotes
        text = f"{self.quote}\n{lines}" if begins_in_quotes else lines
        char_map = {ord(","): re.escape(self.sep), ord('"'): re.escape(self.quote)}
        rest = text[re.match(_OUTSIDE_QUOTES_PATTERN.translate(char_map), text).end() :]
        return (
            bool(rest)
            if not rest or re.fullmatch(_OPEN_FIELD_PATTERN.translate(char_map), rest)
            else None
        )

    def _rest_of_record(self, file: TextIO, in_quotes: bool | None, path: str) -> str:
        lines = []
        while in_quotes and (line := file.readline()):
            lines.append(line)
            in_quotes = self._ends_in_quotes(line, begins_in_quotes=True)
        if in_quotes is not False:
            raise ValueError(
                f"{path} has an unclosed quote, which would swallow later records"
            )
        return "".join(lines)

    def _parse(self, records: str, names: list[str], path: str) -> pa.Table:
        """Parse complete records as strings. Fill missing fields with null and raise on extras."""
        text = records.encode("latin-1").decode(errors="replace")
        # Arrow can miss a quote after a NUL, and rejects records with the wrong field count.
        if "\0" not in text:
            with suppress(pa.ArrowInvalid):
                return self._parse_regular(f"\n{text}".encode(), names)
        rows = [[field or None for field in row] for row in self._split(text) if row]
        if any(len(row) > len(names) for row in rows):
            raise ValueError(f"{path} has a record with more fields than its header")
        schema = pa.schema(dict.fromkeys(names, pa.string()))
        return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)

    def _parse_regular(self, data: bytes, names: list[str]) -> pa.Table:
        dialect_options = {"delimiter": self.sep, "quote_char": self.quote}
        column_types = dict.fromkeys(names, pa.string())
        return read_csv(
            pa.py_buffer(data),
            ReadOptions(
                column_names=names, block_size=len(data) + 1, use_threads=False
            ),
            ParseOptions(newlines_in_values=True, **dialect_options),
            ConvertOptions(
                column_types=column_types, null_values=[""], strings_can_be_null=True
            ),
        )

    def _split(self, text: str) -> Iterator[list[str]]:
        csv.field_size_limit(sys.maxsize)
        return csv.reader(
            io.StringIO(text, newline=""), delimiter=self.sep, quotechar=self.quote
        )


def check_header(
    path: str, names: Sequence[str], required: Sequence[str], allowed: Sequence[str]
) -> None:
    """Raise ``ValueError`` unless the header has all ``required`` and only ``allowed`` columns."""
    if not "".join(names).strip():
        raise ValueError(
            f"{path} begins with a line of white space instead of a header"
        )
    if missing := _format_missing_names(required, names):
        raise ValueError(f"Required columns are missing from {path}: {missing}")
    if unknown := _format_missing_names(names, allowed):
        raise ValueError(f"{path} has columns that the schema lacks: {unknown}")


def _format_missing_names(names: Sequence[str], available: Sequence[str]) -> str:
    available_lower = set(map(str.lower, available))
    return ", ".join(name for name in names if name.lower() not in available_lower)


def _open_at_offset(part: dict, offset: int = 0) -> TextIO:
    if (suffix := PurePosixPath(part["path"]).suffix) in _HADOOP_ONLY_EXTENSIONS:
        raise ValueError(
            f"{part['path']} needs Spark's own reader: set the option compression"
        )
    file = (
        pa.BufferReader(part["content"])
        if "content" in part
        else open_file(part["path"])
    )
    file.seek(offset)
    stream = pa.input_stream(file, CODECS.get(suffix), _BUFFER_BYTES)
    return io.TextIOWrapper(stream, "latin-1", newline="")


def _read_lines(file: TextIO, remaining: int) -> str:
    """Read the next chunk of complete lines that start within the ``remaining`` bytes."""
    return (
        file.read(min(remaining, _CHUNK_BYTES)) + file.readline()
        if remaining >= 0
        else ""
    )
