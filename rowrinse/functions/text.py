"""String predicates and normalization. "Space" means U+0020 only; case conversion is ASCII-only."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

from rowrinse.functions.columns import all_of, column


def is_not_blank(value: Column) -> Column:
    """Check that a value is not null, empty or all spaces.

    The null check is explicit so that it can be pushed down to the scan.
    """
    return value.isNotNull() & (trim(value) != "")


def is_blank(value: Column) -> Column:
    return ~is_not_blank(value)


def all_not_blank(column_names: Iterable[str]) -> Column:
    return all_of(is_not_blank(column(name)) for name in column_names)


def blank_to_null(value: Column) -> Column:
    return when(is_not_blank(value), value)


def is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def upper_ascii(text: Column) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_name(text: Column) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces."""
    return trim(regexp_replace(lower_ascii(text), "  +", " "))


def normalize_merchant(text: Column) -> Column:
    """Normalize a merchant name and strip a trailing store number such as `` #12``."""
    return regexp_replace(normalize_name(text), r" #[0-9]+\z", "")


def normalize_category(text: Column) -> Column:
    """Trim and lowercase a spending category, or return null if it is blank."""
    return lower_ascii(trim(blank_to_null(text)))


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def shape(text: Column) -> Column:
    """Return a format mask: 9 for digits, A for letters and ? for anything but printable ASCII."""
    printable = regexp_replace(text, "[^ -~]", "?")
    replacements = "9" * len(digits) + "A" * len(ascii_letters)
    return translate(printable, digits + ascii_letters, replacements)
