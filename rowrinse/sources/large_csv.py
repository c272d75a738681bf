"""Split very large CSV files into byte ranges for parallel reads, supporting multiline values.

A task can't tell whether its range starts inside quotes. A first pass computes each range's final
quote state for both cases, and a window over that small result propagates the actual state from the
start of the file (the two-pass method of Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019). File
contents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, explode, lag, lit, sequence

from rowrinse.sources.csv_dialect import Dialect

_RANGE_QUOTE_STATE_SCHEMA = (
    "path string, start bigint, end bigint, if_outside boolean, if_within boolean"
)


def split_into_byte_ranges(
    files: DataFrame, dialect: Dialect, range_bytes: int, n_partitions: int
) -> DataFrame:
    """Return each byte range's ``path``, ``start``, ``end`` and initial ``in_quotes`` state."""

    def add_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if_outside, if_within = zip(*map(dialect.quote_states, batch.to_pylist()))
            batch = batch.append_column("if_outside", pa.array(if_outside))
            yield batch.append_column("if_within", pa.array(if_within))

    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.select("path", explode(start_offsets).alias("start"))
    ranges = ranges.withColumn("end", col("start") + range_bytes)
    # A range with the same final state in both cases resets the state. Others keep or toggle it.
    file_window = Window.partitionBy("path").orderBy("start")
    n_resets = count_if(col("if_outside") == col("if_within")).over(file_window)
    n_toggles = count_if("if_outside").over(
        Window.partitionBy("path", "era").orderBy("start")
    )
    return (
        ranges.repartition(n_partitions)
        .mapInArrow(add_quote_states, _RANGE_QUOTE_STATE_SCHEMA)
        .withColumn("era", n_resets)
        .withColumn("ends_within", n_toggles % 2 == 1)
        .withColumn("in_quotes", lag("ends_within", default=False).over(file_window))
        .select("path", "start", "end", "in_quotes")
        .repartition(n_partitions)
    )
