"""Parse dates in alternative formats instead of discarding them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from rowrinse.functions.columns import column
from rowrinse.functions.dates import repair_date
from rowrinse.tables import DATE_COLUMNS


def repair_date_columns(
    df: DataFrame, column_names: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Parse string columns as dates and add a ``<name>_status`` column after each.

    The status is ``missing``, ``invalid``, ``valid`` or, if the value was reformatted, ``repaired``.
    """
    repaired_df = df.withColumns(
        {f"_{name}": repair_date(column(name)) for name in column_names}
    )
    output_cols = []
    for name in df.columns:
        raw_value = column(name)
        parsed_date = column(f"_{name}")
        if name in column_names:
            output_cols += [
                parsed_date.alias(name),
                _status(raw_value, parsed_date).alias(f"{name}_status"),
            ]
        else:
            output_cols.append(raw_value)
    return repaired_df.select(output_cols)


def _status(raw_value: Column, parsed_date: Column) -> Column:
    return (
        when(raw_value.isNull() | (raw_value == ""), "missing")
        .when(parsed_date.isNull(), "invalid")
        .when(raw_value == parsed_date.cast("string"), "valid")
        .otherwise("repaired")
    )
