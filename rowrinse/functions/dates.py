"""Column expressions for date and time strings. None of them raise on malformed input.

Dates can be handled in three ways: ``sanitize_date`` checks only format and range, ``strict_date``
requires a valid calendar date, and ``repair_date`` also parses alternative formats.
"""

from __future__ import annotations

import sys
from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    day,
    floor,
    lit,
    month,
    regexp_replace,
    substring,
    substring_index,
    timestamp_diff,
    translate,
    typeof,
    when,
    year,
)

from rowrinse.functions.text import is_ascii, matches

INVALID_DATE_SENTINEL = "0000-00-00"
UNKNOWN_MONTH = "unknown"

_DATE_FORMAT_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}\n?"
_WELL_FORMED_DATE_PATTERN = r"[0-9]{4}-(?:0[0-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])\n?"
_PLAUSIBLE_YEAR = "(?:19|20)[0-9]{2}"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_YEAR = f"(?<year>{_PLAUSIBLE_YEAR})"
_MONTH = "(?<month>[0-9]{1,2})"
_DAY = "(?<day>[0-9]{1,2})"
_REPAIRABLE_FORMATS = (
    f"{_YEAR}-{_MONTH}-{_DAY}",
    f"{_YEAR}/{_MONTH}/{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    f"{_DAY}[.]{_MONTH}[.]{_YEAR}",
    _YEAR + "(?<month>[0-9]{2})(?<day>[0-9]{2})",
)
_IGNORED_TIME = "(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_PADDING = r"[ \t\r\n]*+"


@cache
def foreign_digits() -> tuple[str, str]:
    """Return all non-ASCII Unicode decimal digits and their ASCII equivalents."""
    non_ascii_digits = "".join(
        filter(str.isdecimal, map(chr, range(0x80, sys.maxunicode + 1)))
    )
    return non_ascii_digits, "".join(str(int(digit)) for digit in non_ascii_digits)


def to_ascii_digits(text: Column) -> Column:
    """Replace Unicode decimal digits with ASCII 0-9."""
    return when(is_ascii(text), text).otherwise(translate(text, *foreign_digits()))


def is_well_formed_date(text: Column) -> Column:
    """Check for YYYY-MM-DD format with a month of 0-12 and a day of 1-31. False for null.

    Accepts any Unicode decimal digits and one trailing newline. Does not check that the date exists.
    """
    return text.isNotNull() & matches(to_ascii_digits(text), _WELL_FORMED_DATE_PATTERN)


def sanitize_date(value: Column) -> Column:
    """Keep well-formed dates unchanged and replace other values, including null, with 0000-00-00.

    Date and timestamp columns are first converted to date strings.
    """
    text = value.cast("string")
    is_timestamp = typeof(value).startswith("timestamp")
    date_text = when(is_timestamp, substring_index(text, " ", 1)).otherwise(text)
    return when(is_well_formed_date(date_text), date_text).otherwise(
        INVALID_DATE_SENTINEL
    )


def classify_date_text(text: Column) -> Column:
    """Return the reason ``sanitize_date`` rejects a string, or a ``kept_*`` quality label."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(~matches(to_ascii_digits(text), _DATE_FORMAT_PATTERN), "bad_shape")
        .when(~is_well_formed_date(text), "out_of_range")
        .when(~is_ascii(text) | text.endswith("\n"), "kept_odd_text")
        .when(
            text.startswith("0000") | text.try_cast("date").isNull(), "kept_impossible"
        )
        .otherwise("kept_valid")
    )


def strict_date(text: Column) -> Column:
    """Parse an exact YYYY-MM-DD calendar date in 1900-2099, or return null."""
    return when(
        matches(text, _PLAUSIBLE_YEAR + "-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def repair_date(text: Column) -> Column:
    """Parse a date in 1900-2099 formatted as Y-M-D, Y/M/D, M/D/Y, D.M.Y or YYYYMMDD.

    Accepts any Unicode decimal digits, surrounding whitespace and a trailing time of day.
    """
    normalized = to_ascii_digits(text)
    patterns = [
        rf"\A{_PADDING}{date_format}{_IGNORED_TIME}{_PADDING}\z"
        for date_format in _REPAIRABLE_FORMATS
    ]
    candidates = [
        when(
            normalized.rlike(pattern),
            regexp_replace(normalized, pattern, "${year}-${month}-${day}"),
        )
        for pattern in patterns
    ]
    # Try the strict parse first: most dates need no repair and can skip the other patterns.
    return coalesce(strict_date(text), coalesce(*candidates).try_cast("date"))


def strict_timestamp(date_text: Column, time_text: Column) -> Column:
    """Combine a strict date and an exact HH:MM:SS time into a TIMESTAMP_NTZ, or return null."""
    is_valid = strict_date(date_text).isNotNull() & matches(time_text, _TIME_OF_DAY)
    return when(
        is_valid, concat_ws(" ", date_text, time_text).try_cast("timestamp_ntz")
    )


def strict_hour(time_text: Column) -> Column:
    """Extract the hour from an exact HH:MM:SS time, or return null."""
    return when(
        matches(time_text, _TIME_OF_DAY), substring(time_text, 1, 2).try_cast("int")
    )


def to_year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as YYYY-MM, or return ``unknown`` for null."""
    return coalesce(
        F.date_format(timestamp.cast("date"), "yyyy-MM"), lit(UNKNOWN_MONTH)
    )


def age_band(birth_date: Column, as_of: Column) -> Column:
    """Return the age on ``as_of``, rounded down to a multiple of ten.

    Returns -1 if ``as_of`` is before the birth date or either date is null. In non-leap years,
    February 29 birthdays fall on March 1.
    """
    is_before_birthday = month(as_of) * 100 + day(as_of) < month(
        birth_date
    ) * 100 + day(birth_date)
    age = year(as_of) - year(birth_date) - is_before_birthday.cast("int")
    return when(birth_date <= as_of, floor(age / 10).cast("int") * 10).otherwise(-1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal, so comparisons don't depend on the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the Unix epoch."""
    return timestamp_diff(
        "MICROSECOND", timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp
    )
