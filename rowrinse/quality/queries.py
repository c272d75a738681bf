"""Data quality queries: validated publishing, audits, profiles and approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrinse.examples import load_example_rewrites
from rowrinse.quality import audits, profiles, sketches
from rowrinse.quality.dry_run import dry_run
from rowrinse.quality.gate import publish_with_quality_gate
from rowrinse.quality.quarantine import cleanse_or_quarantine, rewrite_or_quarantine
from rowrinse.quality.reconciliation import publish_and_reconcile
from rowrinse.sinks.writers import write_parquet
from rowrinse.tables import read_table, read_transactions
from rowrinse.workspace import resolve_output_paths


def cleanse_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cleansed rows, quarantine dropped rows and return every row's outcome."""
    paths = resolve_output_paths(spark, output, "published", "quarantine")
    return cleanse_or_quarantine(read_transactions(spark, data_dir), *paths)


def udf_error_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply two strict UDFs and quarantine rows where either raises an error."""
    paths = resolve_output_paths(spark, output, "published", "quarantine")
    rewrites = load_example_rewrites(spark, "strict_numbers")
    published_df, quarantined_df = rewrite_or_quarantine(
        _read_raw_transactions(spark, data_dir), rewrites, *paths
    )
    return published_df.select("txn_id", "amt", "trans_time").unionByName(
        quarantined_df.select("txn_id", "failed_column", "failed_value"),
        allowMissingColumns=True,
    )


def run_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish cleansed rows and reconcile the counts and amounts read, dropped and published."""
    (snapshot_path,) = resolve_output_paths(spark, output, "published")
    return publish_and_reconcile(read_transactions(spark, data_dir), snapshot_path)


def quality_gate_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily tenant batches with a blank-key rate of at most 20% and hold back the rest."""
    paths = resolve_output_paths(spark, output, "published", "held")
    return publish_with_quality_gate(_read_raw_transactions(spark, data_dir), *paths)


def transform_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each entry of the ``tidy_text`` spec would change the transactions."""
    return dry_run(
        read_transactions(spark, data_dir), load_example_rewrites(spark, "tidy_text")
    )


def date_sanitize_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per tenant which dates the sanitiser clears and why, and which anomalies it keeps."""
    return audits.audit_dates(_read_raw_transactions(spark, data_dir))


def gender_encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gender values that map to the same code and rows that become duplicates as a result."""
    return audits.audit_gender_encoding(read_transactions(spark, data_dir))


def conflicting_txn_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with multiple published versions and list the columns that differ."""
    return audits.find_conflicting_versions(read_transactions(spark, data_dir))


def account_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that have no account record or have transactions with a mismatched SSN."""
    accounts_df = read_table(spark, data_dir, "account_records")
    return audits.audit_account_keys(read_transactions(spark, data_dir), accounts_df)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per tenant, to size the lookback window for reruns."""
    return audits.audit_late_arrivals(_read_raw_transactions(spark, data_dir))


def double_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated under a different transaction ID within two minutes."""
    return audits.find_double_charges(read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every transaction column before and after the standard cleanse."""
    return profiles.profile_cleanse(read_transactions(spark, data_dir))


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw formats of keys, dates and amounts, to help choose a spec's functions."""
    column_names = ["acct_num", "ssn", "trans_date", "trans_time", "dob", "amt"]
    return profiles.profile_value_formats(
        _read_raw_transactions(spark, data_dir), column_names
    )


def suggest_return_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a ``returnType`` for each ``statement_uploads`` column from all of its values."""
    return profiles.suggest_types(read_table(spark, data_dir, "statement_uploads"))


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts and transactions per tenant from sketches."""
    (path,) = resolve_output_paths(spark, output, "key_summaries")
    sketches_df = write_parquet(
        sketches.build_key_sketches(_read_raw_transactions(spark, data_dir)), path
    )
    return sketches.estimate_distinct_keys(sketches_df)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, for setting outlier thresholds."""
    return sketches.estimate_amount_quantiles(read_transactions(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys and non-blank placeholder values using bounded memory."""
    column_names = ["acct_num", "ssn", "dob", "merchant"]
    return sketches.find_frequent_values(
        read_transactions(spark, data_dir), column_names
    )


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")
