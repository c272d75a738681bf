"""``lag`` and ``row_number`` for groups that are too large for one task.

A window sends all rows of a group to one task. Here a large group is first range-partitioned into
slices by its sort order, and the window runs within each slice. Results carry across slices through
one boundary row or one row count per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from rowrinse.operators.skew import find_hot_keys, is_hot_key
from rowrinse.operators.versions import get_latest_per_key
from rowrinse.tables import literal_table
from rowrinse.workspace import materialize

_SLICE_COLUMN = "_slice"
_BOUNDARY_ROW_COLUMN = "_borrowed"


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_columns: Mapping[str, str],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Add values from the previous row of the same key; ``lag_columns`` maps new to source columns.

    ``order`` is ascending and must be unique within a key. Only hot keys are range-partitioned.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return _with_lags(rows, keys, order, lag_columns)

    is_hot = is_hot_key(keys, hot_keys)
    sliced = _slice(rows.filter(is_hot), [*keys, *order])
    next_slice = lead(_SLICE_COLUMN).over(
        Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    )
    boundary_rows = (
        get_latest_per_key(sliced, [*keys, _SLICE_COLUMN], order)
        .withColumns({_SLICE_COLUMN: next_slice, _BOUNDARY_ROW_COLUMN: lit(True)})
        .filter(col(_SLICE_COLUMN).isNotNull())
    )
    combined = (
        rows.filter(~is_hot)
        .unionByName(sliced, allowMissingColumns=True)
        .unionByName(boundary_rows, allowMissingColumns=True)
    )
    lagged = _with_lags(combined, [*keys, _SLICE_COLUMN], order, lag_columns)
    return lagged.filter(col(_BOUNDARY_ROW_COLUMN).isNull()).drop(
        _SLICE_COLUMN, _BOUNDARY_ROW_COLUMN
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a consecutive global row number starting at 1. ``order`` must be unique."""
    sliced = _slice(rows, order)
    # Collects only one row per shuffle partition, regardless of table size.
    slice_sizes = dict(sorted(sliced.groupBy(_SLICE_COLUMN).count().collect()))
    slice_starts = zip(slice_sizes, accumulate(slice_sizes.values(), initial=0))
    offsets = literal_table(
        rows.sparkSession, slice_starts, f"{_SLICE_COLUMN} int, _offset bigint"
    )
    local_row_number = row_number().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(*order)
    )
    joined = sliced.join(broadcast(offsets), _SLICE_COLUMN)
    return joined.select(
        *rows.columns, (col("_offset") + local_row_number).alias(output_column)
    )


def _slice(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Spark resamples range boundaries on each evaluation, so materialize to keep slices stable.
    return materialize(
        rows.repartitionByRange(*order).withColumn(_SLICE_COLUMN, spark_partition_id())
    )


def _with_lags(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: lag(source).over(window) for name, source in lag_columns.items()}
    )
