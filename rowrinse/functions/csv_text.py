"""Regex-based RFC 4180 parsing for whole CSV files stored in a string column.

Spark's CSV reader tolerates misplaced quotes and pads short records, so it can't report why a file
is malformed. These expressions can. Records end at LF or CRLF; a leading byte-order mark and empty
lines are ignored. Quantifiers are possessive, so matching takes linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from rowrinse.functions.text import matches

BYTE_ORDER_MARK = "\ufeff"
LINE_END = r"\r?\n"
QUOTED_FIELD = '"(?:[^"]++|"")*+"'

_UNQUOTED_FIELD = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD = f"(?>{QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = rf'(?:[^"\r\n]++|{QUOTED_FIELD}|\r(?!\n))++'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_well_quoted(text: Column) -> Column:
    """Return false for quotes in unquoted fields, text after a closing quote or unclosed quotes."""
    return matches(text, f"{_FIELD}(?:(?:,|{LINE_END}){_FIELD})*+")


def extract_header_record(text: Column) -> Column:
    """Return the first record without parsing the rest, or null if missing or incorrectly quoted."""
    pattern = rf"\A(?:{LINE_END})*+({_FIELD}(?:,{_FIELD})*+)(?:{LINE_END}|\z)"
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def split_records(text: Column) -> Column:
    """Split correctly quoted CSV text into raw records, including multiline records."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    return replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted field values."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    values = transform(
        raw_fields,
        lambda field: when(field.startswith('"'), unquote(field)).otherwise(field),
    )
    return when(record.contains('"'), values).otherwise(split(record, ","))


def get_field_by_name(fields: Column, header: Column, col_name: str) -> Column:
    """Return the field under the first header equal to ``col_name``, or null if missing or empty."""
    position = array_position(header, col_name).cast("int")
    return nullif(get(fields, position - 1), lit(""))
