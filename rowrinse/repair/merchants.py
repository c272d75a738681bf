"""Fuzzy-match raw merchant names against the merchant reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rowrinse.functions.text import normalize_merchant
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.similarity import fuzzy_join
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.workspace import materialize_and_count


def match_merchants(df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Return each distinct ``merchant`` value with its row count and closest reference merchant.

    Matching ignores case, spacing and store numbers, and allows an edit distance of up to two.
    Ties are broken by the smallest ``merchant_id``. Each normalized name is matched only once,
    regardless of how many rows share it.
    """
    raw_names_df, n_raw_names = materialize_and_count(
        drop_blank_keys(df, ["merchant"])
        .groupBy("merchant")
        .agg(count("*").alias("n_rows"))
        .withColumn("text", normalize_merchant(col("merchant")))
    )
    lookup_df = merchants_df.groupBy(
        normalize_merchant(col("merchant_name")).alias("text")
    ).agg(F.min(struct("merchant_id", "merchant_name")).alias("shop"))
    candidates_df = fuzzy_join(raw_names_df.select("text").distinct(), lookup_df)
    best_matches_df = candidates_df.groupBy("text").agg(
        F.min(struct("edit_distance", "other.shop")).alias("nearest")
    )
    hot_keys = find_hot_keys(raw_names_df, ["text"], n_raw_names)
    return join_skewed(
        raw_names_df, best_matches_df, ["text"], "left", hot_keys
    ).select("merchant", "n_rows", "nearest.shop.*", "nearest.edit_distance")
