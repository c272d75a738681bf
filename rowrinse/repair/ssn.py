"""Impute blank SSNs by majority vote among the other rows of the same account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from rowrinse.functions.identifiers import is_valid_ssn
from rowrinse.functions.text import is_blank
from rowrinse.operators.cleanse import deduplicate_rows, drop_blank_keys
from rowrinse.operators.skew import find_hot_keys, join_skewed


def recover_ssns(df: DataFrame) -> DataFrame:
    """Return distinct rows with an account but no SSN, adding ``recovered_ssn`` and ``n_votes``.

    Each distinct row with a valid SSN counts as one vote, so duplicates do not affect the result.
    An SSN is recovered only if it has more than half of its account's votes.
    """
    with_account_df = drop_blank_keys(df, ["acct_num"])
    valid_ssn_df = deduplicate_rows(with_account_df.filter(is_valid_ssn(col("ssn"))))
    most_frequent = F.max(struct("count", "ssn"))
    n_votes = F.sum("count")
    majority_ssn_df = (
        valid_ssn_df.groupBy("acct_num", "ssn")
        .count()
        .groupBy("acct_num")
        .agg(
            when(most_frequent["count"] * 2 > n_votes, most_frequent["ssn"]).alias(
                "recovered_ssn"
            ),
            n_votes.alias("n_votes"),
        )
    )
    blank_ssn_df = with_account_df.filter(is_blank(col("ssn")))
    hot_keys = find_hot_keys(blank_ssn_df, ["acct_num"])
    recovered_df = join_skewed(
        deduplicate_rows(blank_ssn_df), majority_ssn_df, ["acct_num"], "left", hot_keys
    )
    return recovered_df.select(
        *df.columns, "recovered_ssn", zeroifnull("n_votes").alias("n_votes")
    )
