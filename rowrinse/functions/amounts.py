"""Parsing and aggregation of monetary amounts that arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from rowrinse.functions.text import matches

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(28,2)"

_AMOUNT_PATTERN = "-?[0-9]{1,10}(?:[.][0-9]{1,2})?"


def strict_amount(text: Column) -> Column:
    """The exact amount if the text is a plain number with at most two decimals, else null."""
    return when(matches(text, _AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))


def sum_amounts(amount: Column) -> Column:
    """Sum amounts to the cent, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
