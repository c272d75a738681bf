"""Resolve chains of account reissues to the current account number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.graph import resolve_chains
from rowrinse.operators.versions import get_latest_per_key


def resolve_current_account_numbers(reissues: DataFrame) -> DataFrame:
    """Return ``current_acct_num``, ``hops`` and ``in_cycle`` for each replaced account number.

    If reissues conflict, the latest is used. Reissues with a blank number or with identical old
    and new numbers are ignored. Chains that lead into a cycle have a null ``current_acct_num``.
    """
    old_acct = col("old_acct_num")
    new_acct = col("new_acct_num")
    valid_reissues = drop_blank_keys(reissues, ["old_acct_num", "new_acct_num"]).filter(
        old_acct != new_acct
    )
    latest_reissues = get_latest_per_key(
        valid_reissues, ["old_acct_num"], ["reissued_at", "reissue_id"]
    )
    return resolve_chains(
        latest_reissues.select(old_acct.alias("node"), new_acct.alias("target"))
    ).select(
        col("node").alias("old_acct_num"),
        col("target").alias("current_acct_num"),
        col("hops").cast("int"),
        col("target").isNull().alias("in_cycle"),
    )


def count_transactions_to_remap(
    account_mapping: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add ``n_txn_rows``, the number of transaction rows that still use the old account number.

    ``account_mapping`` is the output of ``resolve_current_account_numbers``.
    """
    txn_counts = transactions.groupBy(col("acct_num").alias("old_acct_num")).agg(
        count("*").alias("n_txn_rows")
    )
    return account_mapping.join(txn_counts, "old_acct_num", "left").fillna(
        {"n_txn_rows": 0}
    )
