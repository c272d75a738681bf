"""Detect changes between two snapshots of a table with a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from rowrinse.functions.columns import names_where


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``added``, ``removed`` or ``changed`` key, with old and new structs.

    ``changed_columns`` lists the differing columns in schema order, excluding those in ``ignore``.
    Comparisons are null-safe, NaN equals NaN, and 0.0 equals -0.0.
    """
    old_row, new_row = col("old"), col("new")
    in_both = old_row.isNotNull() & new_row.isNotNull()
    compared_columns = [name for name in new_df.columns if name not in (key, *ignore)]
    changed_columns = names_where(
        {
            name: in_both & ~old_row[name].eqNullSafe(new_row[name])
            for name in compared_columns
        }
    )
    change_type = (
        when(in_both, "changed").when(old_row.isNull(), "added").otherwise("removed")
    )
    return (
        old_df.select(key, struct("*").alias("old"))
        .join(new_df.select(key, struct("*").alias("new")), key, "full")
        .withColumns({"change_type": change_type, "changed_columns": changed_columns})
        .filter(~in_both | (size("changed_columns") > 0))
    )
