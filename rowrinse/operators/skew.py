"""Hot key detection, salted joins and row expansion for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rowrinse.session import get_shuffle_partitions

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 2_000

_SAMPLES_PER_HOT_KEY = 100
_TIER_GROWTH = 4
_COPIES_PER_CHUNK = 50_000
_SALT_COLUMN = "_salt"


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> list[int]:
    """Return hashes of up to ``MAX_HOT_KEYS`` keys with too many rows for one task, hottest first.

    The sampled estimate affects only partitioning, never the result: undetected keys are processed
    normally. Passing ``n_rows`` skips the scan when there are too few rows for any key to be hot.
    """
    if n_rows is not None and n_rows < HOT_KEY_ROWS:
        return []
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    grouped_sample = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys)
    return find_hot_keys_from_counts(
        grouped_sample.agg((F.count("*") / fraction).alias("_rows")), keys, "_rows"
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count: str
) -> list[int]:
    """Return hot key hashes as in ``find_hot_keys``, using precomputed row counts per key."""
    top_keys = (
        key_counts.filter(col(count) >= HOT_KEY_ROWS)
        .orderBy(desc(count))
        .limit(MAX_HOT_KEYS)
    )
    return [key_hash for (key_hash,) in top_keys.select(xxhash64(*keys)).collect()]


def is_hot_key(keys: Sequence[str], hot_keys: Sequence[int]) -> Column:
    return xxhash64(*keys).isin(list(hot_keys))


def salt_count(
    keys: Sequence[str], hot_keys: Sequence[int], n_partitions: int
) -> Column:
    """Return the number of salt values to use for each key.

    The r-th hottest key holds at most 1/r of the rows, so it needs only 1/r of the partitions. All
    hot keys then total under 20 replicas per partition, so a small lookup table stays small.
    """
    n_salts, rank = lit(1), 1
    while rank <= len(hot_keys) and rank < n_partitions:
        tier = hot_keys[rank - 1 : rank * _TIER_GROWTH - 1]
        n_salts = when(
            is_hot_key(keys, tier), math.ceil(n_partitions / rank)
        ).otherwise(n_salts)
        rank *= _TIER_GROWTH
    return n_salts


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: Sequence[int] | None = None,
    keep_width: bool = False,
) -> DataFrame:
    """Join skewed rows (inner, left, semi or anti) to a lookup table with few rows per key.

    Hot keys are salted with the source partition ID, which spreads even exact duplicates and is
    stable across task retries. Only the lookup rows of hot keys are replicated. The join keys must
    have the same types on both sides.

    Adaptive query execution coalesces partitions by byte size. For a join with high fan-out, set
    ``keep_width`` to keep the configured number of shuffle partitions instead.
    """
    keys, n_partitions = list(keys), get_shuffle_partitions(rows.sparkSession)
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    if hot_keys:
        n_salts = salt_count(keys, hot_keys, n_partitions)
        rows = rows.withColumn(_SALT_COLUMN, pmod(spark_partition_id(), n_salts))
        lookup = lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), n_salts - 1)))
        keys.append(_SALT_COLUMN)
    if keep_width:
        rows, lookup = (
            side.repartition(n_partitions, *keys) for side in (rows, lookup)
        )
    joined = rows.join(lookup, keys, how)
    return joined.drop(_SALT_COLUMN) if hot_keys else joined


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row by the value in its ``count`` column, then drop that column.

    Large counts are split into chunks that are exploded in parallel.
    """
    chunk_starts = sequence(lit(0), col(count) - 1, lit(_COPIES_PER_CHUNK))
    chunks = rows.filter(col(count) > 0).withColumn("_start", explode(chunk_starts))
    chunk_size = least(col(count) - col("_start"), lit(_COPIES_PER_CHUNK))
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count, "_start", "_copy")
    )
