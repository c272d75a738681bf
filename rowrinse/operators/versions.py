"""Latest-record selection, upserts and splitting tables by time range."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rowrinse.functions.columns import row_fingerprint
from rowrinse.functions.dates import timestamp_ntz_literal
from rowrinse.session import get_shuffle_partitions
from rowrinse.workspace import materialized

# Keys are hashed into a bitmap of 64-bit words. This caps the words broadcast, at any table size.
SLOT_WORDS = 2**20

IS_EXISTING_COLUMN = "_is_settled"


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``, with nulls sorting lowest.

    Ties are broken by the greatest of the remaining columns, so the result is deterministic. Uses
    an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(rows.columns)


@contextmanager
def merged_versions(
    settled: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Upsert ``changes`` into the existing rows, ``settled``, using ``get_latest_per_key``.

    Yields two values, valid only inside the ``with`` block: the latest rows for keys that may
    change, with ``IS_EXISTING_COLUMN`` marking those already stored, and a function that selects
    the rows of the unaffected keys from any subset of ``settled``.

    Both inputs must be stored tables with the same schema, and ``settled`` must have one row per
    key. Hashes are compared first, so unaffected rows skip the shuffle and changes that duplicate
    them are dropped. Keys that collide with a changed key in the bitmap are shuffled unnecessarily,
    which doesn't alter the result.
    """
    # Using a multiple of the shuffle partition count keeps all keys of a word in the same task.
    n_partitions = get_shuffle_partitions(settled.sparkSession)
    word_index = pmod(F.hash("_key"), max(SLOT_WORDS // n_partitions, 1) * n_partitions)
    key_bit = expr("shiftleft(1L, CAST(pmod(_key, 64) AS int))")
    changed_mask = col("_differs")
    conflict_mask = changed_mask.bitwiseAND(col("_in_both"))

    def aggregate_bitmask(flag_column: str) -> Column:
        return bit_or(when(col(flag_column), key_bit)).alias(flag_column)

    def filter_by_bitmap(rows: DataFrame, mask: Column, how: str) -> DataFrame:
        mask_words = bitmap.select("_word", mask.alias("_marks")).filter(
            col("_marks") != 0
        )
        is_bit_set = (word_index == col("_word")) & (
            col("_marks").bitwiseAND(key_bit) != 0
        )
        hashed = rows.withColumn("_key", xxhash64(*keys))
        return hashed.join(broadcast(mask_words), is_bit_set, how).drop("_key")

    keys_by_word = _compare_keys(settled, changes, keys).groupBy(
        word_index.alias("_word")
    )
    bitmap_words = keys_by_word.agg(
        aggregate_bitmask("_differs"), aggregate_bitmask("_in_both")
    )
    with materialized(bitmap_words.filter(changed_mask.isNotNull())) as bitmap:
        existing = filter_by_bitmap(settled, conflict_mask, "semi").withColumn(
            IS_EXISTING_COLUMN, lit(True)
        )
        incoming = filter_by_bitmap(changes, changed_mask, "semi").withColumn(
            IS_EXISTING_COLUMN, lit(False)
        )
        latest = get_latest_per_key(existing.union(incoming), keys, order)
        yield latest, lambda rows: filter_by_bitmap(rows, conflict_mask, "anti")


def split_by_time(
    rows: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows at the ascending ``cutoffs`` into [start, end) ranges, unbounded at both ends."""
    timestamp = col(time_column)
    unbounded = lit(True)
    lower_bounds = [
        unbounded,
        *[timestamp >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs],
    ]
    upper_bounds = [
        *[timestamp < timestamp_ntz_literal(cutoff) for cutoff in cutoffs],
        unbounded,
    ]
    return [
        rows.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def _compare_keys(
    settled: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag whether each key hash in ``changes`` already exists, and whether it has new data."""
    hashes = xxhash64(*keys).alias("_key"), row_fingerprint(settled.schema).alias("row")
    combined = settled.select(*hashes, lit(True).alias("is_settled")).union(
        changes.select(*hashes, lit(False))
    )
    key_exists = bool_or("is_settled")
    compared = combined.groupBy("_key").agg(
        (~key_exists | (F.min("row") != F.max("row"))).alias("_differs"),
        (key_exists & ~bool_and("is_settled")).alias("_in_both"),
    )
    return compared.filter(col("_differs") | col("_in_both"))
