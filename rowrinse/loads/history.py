"""Slowly changing dimension (SCD Type 2) history of account credit limits and active status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rowrinse.functions.dates import epoch_micros
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.ordering import with_previous
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.operators.versions import get_latest_per_key
from rowrinse.sinks.keyed_table import KeyedTable
from rowrinse.workspace import materialize

TRACKED_COLUMNS = ["credit_limit", "is_active"]

_ACCOUNT_KEYS = ["acct_num"]
_VERSION_KEYS = ["acct_num", "valid_from"]


def merge_into_history(records_df: DataFrame, path: str) -> None:
    """Idempotently merge a batch of account records, even a late one, into the history table.

    A late-arriving version can split a validity period, so a previously unchanged version may then
    start a new period. The table therefore retains every version and flags those that start a
    period. Only the accounts in the batch are recomputed.
    """
    table = _get_history_table(records_df.sparkSession, path)
    incoming_df = drop_blank_keys(records_df, _ACCOUNT_KEYS).select(
        "acct_num", col("updated_at").alias("valid_from"), "record_id", *TRACKED_COLUMNS
    )
    stored_df = (
        table.read_versions().select(incoming_df.columns)
        if table.exists()
        else incoming_df.limit(0)
    )
    hot_accounts = find_hot_keys(incoming_df.unionByName(stored_df), _ACCOUNT_KEYS)
    accounts_df = incoming_df.select(*_ACCOUNT_KEYS).distinct()
    affected_df = join_skewed(
        stored_df, accounts_df, _ACCOUNT_KEYS, hot_keys=hot_accounts
    )
    deduplicated_df = get_latest_per_key(
        incoming_df.unionByName(affected_df), _VERSION_KEYS, ["record_id"]
    )
    periods_df = _mark_validity_periods(deduplicated_df, hot_accounts)
    table.merge(periods_df.withColumn("revision", lit(table.next_merge_number())))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Return validity periods with no gaps or overlaps. Current rows have a null ``valid_to``."""
    periods_df = _get_history_table(spark, path).read().filter("opens_period")
    is_current = col("valid_to").isNull().alias("is_current")
    return periods_df.select(*_VERSION_KEYS, "valid_to", *TRACKED_COLUMNS, is_current)


def _get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, keys=_VERSION_KEYS, order=["revision"])


def _mark_validity_periods(
    versions_df: DataFrame, hot_accounts: list[int]
) -> DataFrame:
    """Flag period starts in ``opens_period`` and set their ``valid_to`` to the next start."""
    states_df = versions_df.withColumn("state", struct(*TRACKED_COLUMNS))
    lagged_df = with_previous(
        states_df, _ACCOUNT_KEYS, ["valid_from"], {"before": "state"}, hot_accounts
    )
    opens_period = ~col("state").eqNullSafe(col("before"))
    flagged_df = materialize(
        lagged_df.select(*versions_df.columns, opens_period.alias("opens_period"))
    )

    period_starts_df = flagged_df.filter("opens_period").withColumn(
        "age", -epoch_micros(col("valid_from"))
    )
    periods_df = with_previous(
        period_starts_df,
        _ACCOUNT_KEYS,
        ["age"],
        {"valid_to": "valid_from"},
        hot_accounts,
    )
    unchanged_df = flagged_df.filter(~col("opens_period"))
    return periods_df.drop("age").unionByName(unchanged_df, allowMissingColumns=True)
