"""Detect likely duplicate holders by exact birth date and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, struct

from rowrinse.functions.identifiers import nullify_placeholder_birth_date
from rowrinse.functions.text import blank_to_null, normalize_name
from rowrinse.holders.records import VERSION_ORDER, get_latest_records
from rowrinse.operators.similarity import fuzzy_self_join
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.session import get_shuffle_partitions
from rowrinse.workspace import materialize

_MATCH_KEY_COLUMNS = ["dob", "text"]


def find_similar_holders(records: DataFrame) -> DataFrame:
    """Find account pairs whose latest records have equal birth dates and names within two edits.

    The indexed similarity join compares names once per distinct name and birth date. Only matching
    names are joined back to their accounts, so the cost scales with the output size.
    """
    latest_records = get_latest_records(
        records.select("acct_num", *VERSION_ORDER, "dob", "full_name", "ssn")
    )
    accounts = materialize(
        latest_records.select(
            nullify_placeholder_birth_date(col("dob")).alias("dob"),
            normalize_name(blank_to_null(col("full_name"))).alias("text"),
            struct("acct_num", blank_to_null(col("ssn")).alias("ssn")).alias("account"),
        ).dropna()
    )
    pair_counts = materialize(
        accounts.groupBy(*_MATCH_KEY_COLUMNS).agg((count("*") ** 2).alias("n_pairs"))
    )
    exact_matches = pair_counts.filter(col("n_pairs") > 1).select(
        *_MATCH_KEY_COLUMNS,
        struct(*_MATCH_KEY_COLUMNS).alias("other"),
        lit(0).alias("edit_distance"),
    )
    matches = fuzzy_self_join(
        pair_counts.select(*_MATCH_KEY_COLUMNS), block=["dob"]
    ).unionByName(exact_matches)

    hot_keys = find_hot_keys_from_counts(pair_counts, _MATCH_KEY_COLUMNS, "n_pairs")
    left_matches = (
        join_skewed(accounts, matches, _MATCH_KEY_COLUMNS, hot_keys=hot_keys)
        .select("other.*", "edit_distance", col("account").alias("first"))
        .repartition(get_shuffle_partitions(records.sparkSession), "first")
    )
    left, right = col("first"), col("account")
    return (
        join_skewed(left_matches, accounts, _MATCH_KEY_COLUMNS, hot_keys=hot_keys)
        .filter((col("edit_distance") > 0) | (left["acct_num"] < right["acct_num"]))
        .select(
            least(left["acct_num"], right["acct_num"]).alias("acct_a"),
            greatest(left["acct_num"], right["acct_num"]).alias("acct_b"),
            "edit_distance",
            coalesce(left["ssn"] == right["ssn"], lit(False)).alias("same_ssn"),
        )
    )
