"""Query entry points for account holder data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrinse.holders.clusters import build_identity_clusters
from rowrinse.holders.duplicates import find_similar_holders
from rowrinse.holders.linkage import link_holders
from rowrinse.holders.records import build_golden_records
from rowrinse.holders.reissues import (
    resolve_current_account_numbers,
    count_transactions_to_remap,
)
from rowrinse.tables import read_table, read_transactions
from rowrinse.workspace import resolve_output_paths


def golden_holder_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per holder, with the latest valid value of each field."""
    return build_golden_records(read_table(spark, data_dir, "account_records"))


def fuzzy_duplicate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same birth date and similar names."""
    return find_similar_holders(read_table(spark, data_dir, "account_records"))


def holder_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared SSN or email address."""
    return build_identity_clusters(read_table(spark, data_dir, "account_records"))


def holder_linkage_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the record linkage model, and return the scored account pairs."""
    (model_path,) = resolve_output_paths(spark, output, "linkage_model.json")
    pairs, model = link_holders(read_table(spark, data_dir, "account_records"))
    model.save(spark, model_path)
    return pairs


def resolve_reissued_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map replaced account numbers to their current numbers and count the transactions to remap."""
    account_mapping = resolve_current_account_numbers(
        read_table(spark, data_dir, "account_reissues")
    )
    return count_transactions_to_remap(
        account_mapping, read_transactions(spark, data_dir)
    )
