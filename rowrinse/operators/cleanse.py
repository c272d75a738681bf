"""The three shared cleansing rules, and the standard cleanse that chains them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, first
from pyspark.sql.types import DoubleType, FloatType

from rowrinse.functions.columns import column
from rowrinse.functions.text import all_not_blank
from rowrinse.tables import KEY_COLUMNS

COPY_COUNT_COLUMN = "_copies"
FLAG_COLUMN = "gender"
FLAG_VALUE = "F"


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing. Matching is case-insensitive."""
    present = {name.lower() for name in rows.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")


def drop_blank_keys(rows: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Drop rows where any key is null, empty or only spaces. Values are not trimmed."""
    return rows.filter(all_not_blank(keys))


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``COPY_COUNT_COLUMN``.

    Null equals null, NaN equals NaN, 0.0 equals -0.0, and map entry order is ignored. Partial
    aggregation runs before the shuffle, so heavily duplicated rows don't cause skew.
    """
    # Grouping normalizes -0.0 to 0.0, so take floating-point values from one of the original rows.
    float_aliases = {
        field.name: f"_original_{position}"
        for position, field in enumerate(rows.schema)
        if isinstance(field.dataType, (FloatType, DoubleType))
    }
    grouped = rows.groupBy([column(name) for name in rows.columns]).agg(
        count("*").alias(COPY_COUNT_COLUMN),
        *[first(column(name)).alias(alias) for name, alias in float_aliases.items()],
    )
    output_columns = [
        column(float_aliases.get(name, name)).alias(name) for name in rows.columns
    ]
    return grouped.select(*output_columns, COPY_COUNT_COLUMN)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows, comparing all columns regardless of data type."""
    return count_copies(rows).drop(COPY_COUNT_COLUMN)


def to_flag(value: Column, flagged: str = FLAG_VALUE) -> Column:
    """Return 1 if the value exactly matches ``flagged``, otherwise 0 (including for null)."""
    return value.cast("string").eqNullSafe(flagged).cast("int")


def encode_flag(
    rows: DataFrame, flag_column: str = FLAG_COLUMN, flagged: str = FLAG_VALUE
) -> DataFrame:
    """Encode a column as 0 or 1 with ``to_flag``, preserving its position."""
    return rows.withColumn(flag_column, to_flag(column(flag_column), flagged))


def filter_and_deduplicate(
    rows: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Drop rows with blank keys and deduplicate: the standard cleanse without flag encoding."""
    return deduplicate_rows(drop_blank_keys(rows, keys))


def cleanse(
    rows: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    flag_column: str = FLAG_COLUMN,
    flagged: str = FLAG_VALUE,
) -> DataFrame:
    """Apply the standard cleanse: drop blank keys, deduplicate, then encode the flag column.

    Encoding runs last, so rows that differ only in that column are all kept, even if they end up
    identical. Other columns pass through. The plan has one shuffle.
    """
    require_columns(rows, [*keys, flag_column])
    return encode_flag(filter_and_deduplicate(rows, keys), flag_column, flagged)
