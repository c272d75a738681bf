"""Validation, normalization and masking of personal identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    substring,
    translate,
    trim,
    when,
)

from rowrinse.functions.text import lower_ascii, matches, extract_digits

# Placeholders that upstream sources use for unknown values.
PLACEHOLDER_SSN = "000-00-0000"
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def is_valid_ssn(text: Column) -> Column:
    """Check that the text is exactly ddd-dd-dddd and is not the placeholder SSN."""
    return matches(text, "[0-9]{3}-[0-9]{2}-[0-9]{4}") & (text != PLACEHOLDER_SSN)


def normalize_ssn(text: Column) -> Column:
    """Format nine digits as ddd-dd-dddd, ignoring hyphens and spaces.

    Returns null for all zeros or any other input.
    """
    stripped = translate(text, "- ", "")
    groups = [
        substring(stripped, 1, 3),
        substring(stripped, 4, 2),
        substring(stripped, 6, 4),
    ]
    return when(matches(stripped, "(?!0{9})[0-9]{9}"), concat_ws("-", *groups))


def normalize_email(text: Column) -> Column:
    """Trim and lowercase an email address, or return null if it has no @."""
    return when(text.contains("@"), lower_ascii(trim(text)))


def nullify_placeholder_birth_date(birth_date: Column) -> Column:
    """Replace birth dates on or before the placeholder date with null."""
    return when(birth_date > lit(PLACEHOLDER_BIRTH_DATE).cast("date"), birth_date)


def mask_ssn(text: Column) -> Column:
    """Mask an SSN as XXX-XX-dddd, or return null unless it contains exactly nine digits."""
    digits = extract_digits(text)
    return when(length(digits) == 9, concat(lit("XXX-XX-"), substring(digits, 6, 4)))


def keyed_hash(text: Column, secret: Column) -> Column:
    """Pseudonymize the text with a deterministic SHA-256 hash that requires the secret to compute."""
    return sha2(concat(secret, lit(":"), text), 256)
