"""Preview the changes each spec entry would make, without writing any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from rowrinse.functions.columns import column
from rowrinse.functions.csv_values import to_text
from rowrinse.operators.rewrite import Rewrite, rewrite_columns
from rowrinse.tables import literal_table

_FEATURE_KEYS = ["entry_no", "feature"]
_FEATURE_LIST_SCHEMA = "entry_no int, feature string, skipped boolean"


def dry_run(df: DataFrame, rewrites: Sequence[Rewrite]) -> DataFrame:
    """Count the changed rows, and the distinct values before and after, per entry and feature.

    Features missing from the input are marked ``skipped``. Values are compared as strings, since an
    entry may change a column's type. Metrics for all entries are computed in a single scan.
    """
    feature_rows = []
    change_structs = []
    tracked_df = df
    for entry_no, rewrite in enumerate(rewrites, start=1):
        feature_cols = list(dict.fromkeys(rewrite.features))
        feature_rows += [
            (entry_no, name, name not in df.columns) for name in feature_cols
        ]
        prefixes = {
            name: f"_{entry_no}_{i}"
            for i, name in enumerate(feature_cols)
            if name in df.columns
        }
        tracked_df = _snapshot_columns(tracked_df, prefixes, "before")
        tracked_df = _snapshot_columns(
            rewrite_columns(tracked_df, [rewrite]), prefixes, "after"
        )
        change_structs += [
            _build_change_struct(entry_no, name, prefix)
            for name, prefix in prefixes.items()
        ]

    changes_type = (
        "array<struct<entry_no: int, feature: string, before: string, after: string>>"
    )
    changes_df = tracked_df.select(inline(array(*change_structs).cast(changes_type)))
    is_changed = ~col("before").eqNullSafe(col("after"))
    metrics_df = (
        changes_df.groupBy(*_FEATURE_KEYS, "before", "after")
        .count()
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.sum(when(is_changed, col("count"))).alias("n_changed"),
            count_distinct("before").alias("distinct_before"),
            count_distinct("after").alias("distinct_after"),
        )
    )
    features_df = literal_table(df.sparkSession, feature_rows, _FEATURE_LIST_SCHEMA)
    return features_df.join(metrics_df, _FEATURE_KEYS, "left").fillna(0)


def _snapshot_columns(
    df: DataFrame, prefixes: dict[str, str], suffix: str
) -> DataFrame:
    """Add string copies of columns as ``<prefix>_<suffix>``, so later entries don't overwrite them."""
    snapshot_cols = [
        to_text(column(name), df.schema[name].dataType).alias(f"{prefix}_{suffix}")
        for name, prefix in prefixes.items()
    ]
    return df.select("*", *snapshot_cols)


def _build_change_struct(entry_no: int, feature: str, prefix: str) -> Column:
    return struct(
        lit(entry_no),
        lit(feature),
        col(f"{prefix}_before").alias("before"),
        col(f"{prefix}_after").alias("after"),
    )
