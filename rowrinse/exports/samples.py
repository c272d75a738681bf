"""Hash-based sampling to build small datasets for testing new specs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from rowrinse.functions.columns import column
from rowrinse.operators.cleanse import drop_blank_keys

_HASH_BUCKETS = 2**52


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of non-blank keys, keeping all their rows, even invalid or duplicate ones.

    Selection depends only on the key's value and the seed, so the sample is deterministic, stays
    consistent as the table grows, and needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not at {fraction}")
    bucket = pmod(xxhash64(lit(seed).cast("long"), column(key)), lit(_HASH_BUCKETS))
    return drop_blank_keys(df, [key]).filter(bucket < int(fraction * _HASH_BUCKETS))
