"""Deduplicate exported account versions to one record per account or per holder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    struct,
    when,
)

from rowrinse.functions.dates import timestamp_ntz_literal
from rowrinse.functions.identifiers import nullify_placeholder_birth_date, normalize_ssn
from rowrinse.functions.text import blank_to_null, is_not_blank
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.versions import get_latest_per_key

VERSION_ORDER = ("updated_at", "record_id")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each non-blank account number."""
    return get_latest_per_key(
        drop_blank_keys(records, ["acct_num"]), ["acct_num"], VERSION_ORDER
    )


def filter_open_accounts(latest_records: DataFrame) -> DataFrame:
    """Filter out closed accounts. A null ``is_active`` is treated as open."""
    return latest_records.filter(coalesce("is_active", lit(True)))


def get_open_accounts_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of open accounts from records updated strictly before ``as_of``."""
    return filter_open_accounts(
        get_latest_records(
            records.filter(col("updated_at") < timestamp_ntz_literal(as_of))
        )
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one golden record per valid SSN, with the latest valid value of each field."""
    validity_checks = {
        "full_name": is_not_blank(col("full_name")),
        "gender": col("gender").isin("F", "M"),
        "dob": nullify_placeholder_birth_date(col("dob")).isNotNull(),
        "email": col("email").contains("@"),
        "address": is_not_blank(col("address.postcode")),
    }
    version_key = struct(*VERSION_ORDER)
    latest_values = [
        max_by(name, when(is_valid, version_key)).alias(name)
        for name, is_valid in validity_checks.items()
    ]
    return (
        records.withColumn("ssn", normalize_ssn(col("ssn")))
        .filter(col("ssn").isNotNull())
        .groupBy("ssn")
        .agg(
            count_distinct("record_id").alias("n_records"),
            count_distinct(blank_to_null(col("acct_num"))).alias("n_accounts"),
            *latest_values,
        )
    )
