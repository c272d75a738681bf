"""Audits of the data quality issues that the standard cleanse removes, merges or misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    size,
    struct,
    timestamp_diff,
    when,
)

from rowrinse.functions.amounts import strict_amount
from rowrinse.functions.columns import column, names_where
from rowrinse.functions.dates import (
    to_year_month,
    classify_date_text,
    strict_date,
    strict_timestamp,
)
from rowrinse.functions.text import all_not_blank
from rowrinse.operators.cleanse import (
    FLAG_COLUMN,
    deduplicate_rows,
    drop_blank_keys,
    to_flag,
    filter_and_deduplicate,
)
from rowrinse.operators.ordering import with_previous
from rowrinse.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    join_skewed,
)
from rowrinse.quality.profiles import cells
from rowrinse.tables import DATE_COLUMNS, KEY_COLUMNS, TEXT_COLUMNS
from rowrinse.workspace import materialize


def audit_dates(
    deliveries_df: DataFrame, date_cols: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Return the row count and share of each date sanitiser outcome per tenant and column."""
    classification = classify_date_text(col("value")).alias("verdict")
    counts_df = (
        cells(deliveries_df, date_cols, keep=["tenant_id"])
        .groupBy("tenant_id", "column_name", classification)
        .agg(count("*").alias("n_rows"))
    )
    # Each window partition holds only one row per outcome.
    column_window = Window.partitionBy("tenant_id", "column_name")
    return counts_df.withColumn(
        "row_share", col("n_rows") / F.sum("n_rows").over(column_window)
    )


def audit_gender_encoding(df: DataFrame) -> DataFrame:
    """Return each raw gender value's code and its row and account counts in the standard cleanse.

    ``n_twinned`` counts the rows that duplicate another published row after encoding. The wide
    rows are scanned and shuffled once, to collect the raw values for each distinct encoded row.
    """
    gender = column(FLAG_COLUMN)
    other_cols = df.drop(FLAG_COLUMN).columns
    is_duplicate = (size("spellings") > 1).alias("is_twinned")
    return (
        drop_blank_keys(df)
        .groupBy(*map(column, other_cols), to_flag(gender))
        .agg(collect_set(struct(gender)).alias("spellings"))
        .select("acct_num", is_duplicate, inline("spellings"))
        .groupBy(gender, to_flag(gender).alias("gender_code"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct("acct_num").alias("n_accounts"),
            count_if("is_twinned").alias("n_twinned"),
        )
    )


def find_conflicting_versions(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Return IDs with multiple versions after the standard cleanse, and the columns that differ.

    Most IDs are unique, so a count by key filters them out before full rows are compared.
    """
    valid_df = drop_blank_keys(df, [key, *KEY_COLUMNS])
    duplicate_keys_df = materialize(
        valid_df.groupBy(key).count().filter(col("count") > 1)
    )
    hot_keys = find_hot_keys_from_counts(duplicate_keys_df, [key], "count")
    versions_df = deduplicate_rows(
        join_skewed(valid_df, duplicate_keys_df, [key], "left_semi", hot_keys)
    )
    differing_cols = names_where(
        {name: _has_multiple_values(column(name)) for name in df.columns if name != key}
    )
    return (
        versions_df.groupBy(key)
        .agg(count("*").alias("n_versions"), differing_cols.alias("differing"))
        .filter(col("n_versions") > 1)
    )


def audit_account_keys(df: DataFrame, account_records_df: DataFrame) -> DataFrame:
    """Check each account and its SSNs against the account records, after the standard cleanse.

    The status is ``unknown_account``, ``ssn_mismatch`` or ``ok``. Both sides are reduced to one row
    per join key before each join, so a pooled account doesn't cause skew.
    """
    join_keys = list(KEY_COLUMNS)
    known_pairs_df = account_records_df.select(
        *join_keys, lit(True).alias("is_matched")
    ).distinct()
    known_accounts_df = account_records_df.select(
        "acct_num", lit(True).alias("is_known")
    ).distinct()
    unmatched_count = when(col("is_matched"), 0).otherwise(col("count"))
    account_stats_df = (
        filter_and_deduplicate(df)
        .groupBy(*join_keys)
        .count()
        .join(known_pairs_df, join_keys, "left")
        .groupBy("acct_num")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_ssns"),
            F.sum(unmatched_count).alias("n_unmatched"),
        )
    )
    status = (
        when(col("is_known").isNull(), "unknown_account")
        .when(col("n_unmatched") > 0, "ssn_mismatch")
        .otherwise("ok")
    )
    joined_df = account_stats_df.join(known_accounts_df, "acct_num", "left")
    return joined_df.select(*account_stats_df.columns, status.alias("status"))


def audit_late_arrivals(
    deliveries_df: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Report the lag in days from transaction date to first arrival, per tenant and arrival month.

    ``p95_lag`` is exact. It is computed from a histogram with one row per lag in days, so the
    window size depends on the date range rather than on the number of records.
    """
    lag, record_count = col("lag"), col("count")
    valid_df = deliveries_df.filter(strict_date(col("trans_date")).isNotNull())
    first_arrivals_df = valid_df.groupBy("tenant_id", *TEXT_COLUMNS).agg(
        F.min("landed_at").alias("landed_at")
    )
    histogram_df = first_arrivals_df.groupBy(
        "tenant_id",
        to_year_month(col("landed_at")).alias("landed_month"),
        datediff(col("landed_at").cast("date"), strict_date(col("trans_date"))).alias(
            "lag"
        ),
    ).count()

    month_window = Window.partitionBy("tenant_id", "landed_month")
    reaches_p95 = (
        F.sum(record_count).over(month_window.orderBy(lag)) * 100
        >= F.sum(record_count).over(month_window) * 95
    )
    return (
        histogram_df.withColumn("covers_95", reaches_p95)
        .groupBy("tenant_id", "landed_month")
        .agg(
            F.sum(record_count).alias("n_records"),
            F.sum(when(lag < 0, record_count).otherwise(0)).alias("n_future"),
            F.sum(when(lag > late_after_days, record_count).otherwise(0)).alias(
                "n_late"
            ),
            F.min(when(col("covers_95"), lag)).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_double_charges(df: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Find charges that closely follow one with the same account, merchant and amount but another ID."""
    match_keys = ["acct_num", "merchant", "amt"]
    parsed_df = df.select(
        "txn_id",
        "acct_num",
        "merchant",
        strict_amount(col("amt")).alias("amt"),
        strict_timestamp(col("trans_date"), col("trans_time")).alias("trans_ts"),
    )
    charges_df = (
        parsed_df.filter(all_not_blank(["txn_id", "acct_num", "merchant"]))
        .dropna()
        .distinct()
    )
    lag_cols = {"prev_txn_id": "txn_id", "prev_ts": "trans_ts"}
    gap_seconds = timestamp_diff("SECOND", "prev_ts", "trans_ts")
    hot_keys = find_hot_keys(parsed_df, match_keys)
    return (
        with_previous(
            charges_df, match_keys, ["trans_ts", "txn_id"], lag_cols, hot_keys
        )
        .filter(
            (col("prev_txn_id") != col("txn_id")) & (gap_seconds <= max_gap_seconds)
        )
        .select(
            *parsed_df.columns,
            "prev_txn_id",
            gap_seconds.cast("int").alias("gap_seconds"),
        )
    )


def _has_multiple_values(value: Column) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, including null."""
    is_partly_null = count(value).between(1, count("*") - 1)
    return is_partly_null | ~F.min(value).eqNullSafe(F.max(value))
