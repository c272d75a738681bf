"""Publish valid rows and quarantine rejected rows, unmodified and with a rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rowrinse.functions.columns import column
from rowrinse.functions.csv_values import to_text
from rowrinse.functions.text import is_blank
from rowrinse.operators.cleanse import (
    COPY_COUNT_COLUMN,
    count_copies,
    drop_blank_keys,
    encode_flag,
    to_flag,
    require_columns,
)
from rowrinse.operators.rewrite import Rewrite
from rowrinse.operators.skew import repeat_rows
from rowrinse.sinks.writers import write_parquet
from rowrinse.tables import REQUIRED_COLUMNS
from rowrinse.workspace import materialize

_FAILURE_TYPE = "struct<failed_column: string, failed_value: string, error: string>"


def cleanse_or_quarantine(
    df: DataFrame, published_path: str, quarantine_path: str
) -> DataFrame:
    """Publish the standard cleanse output and quarantine each dropped row with its ``outcome``.

    The outcome of a dropped row is ``blank_both``, ``blank_acct_num``, ``blank_ssn`` or
    ``duplicate``. Returns every input row with its outcome; ``kept`` rows also have a
    ``gender_code``.
    """
    require_columns(df, REQUIRED_COLUMNS)
    counts_df = materialize(count_copies(drop_blank_keys(df)))
    deduplicated_df = counts_df.drop(COPY_COUNT_COLUMN)
    duplicates_df = repeat_rows(
        counts_df.withColumn(COPY_COUNT_COLUMN, col(COPY_COUNT_COLUMN) - 1),
        COPY_COUNT_COLUMN,
    )

    is_account_blank = is_blank(col("acct_num"))
    is_ssn_blank = is_blank(col("ssn"))
    blank_outcome = (
        when(is_account_blank & is_ssn_blank, "blank_both")
        .when(is_account_blank, "blank_acct_num")
        .otherwise("blank_ssn")
    )
    blank_keys_df = df.filter(is_account_blank | is_ssn_blank).withColumn(
        "outcome", blank_outcome
    )
    rejected_df = blank_keys_df.unionByName(
        duplicates_df.withColumn("outcome", lit("duplicate"))
    )

    quarantined_df = write_parquet(rejected_df, quarantine_path)
    write_parquet(encode_flag(deduplicated_df), published_path)
    accepted_df = deduplicated_df.withColumns(
        {"outcome": lit("kept"), "gender_code": to_flag(col("gender"))}
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True)


def rewrite_or_quarantine(
    df: DataFrame,
    rewrites: Sequence[Rewrite],
    published_path: str,
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Publish rows where every rewrite succeeds and quarantine the rest with their original values.

    Each quarantined row records its first ``failed_column``, the original ``failed_value`` and the
    ``error``. Each function is evaluated once and needs no modification to support quarantining.
    Returns the published and quarantined DataFrames.
    """
    original = col("_original")
    failure = col("_failure")
    outcome = col("_outcome")
    rewritten_df = df.withColumns(
        {"_original": struct("*"), "_failure": lit(None).cast(_FAILURE_TYPE)}
    )
    for rewrite in rewrites:
        for name in rewrite.features_in(df):
            original_value = to_text(original[name], df.schema[name].dataType)
            error_details = struct(lit(name), original_value, outcome["error"]).cast(
                _FAILURE_TYPE
            )
            first_failure = coalesce(
                failure, when(outcome["error"].isNotNull(), error_details)
            )
            rewritten_df = rewritten_df.withColumn(
                "_outcome", rewrite.function.attempt(column(name))
            )
            rewritten_df = rewritten_df.withColumns(
                {name: outcome["result"], "_failure": first_failure}
            )

    has_failure = failure.isNotNull()
    pruned_df = rewritten_df.drop("_outcome").withColumn(
        "_original", when(has_failure, original)
    )
    materialized_df = materialize(pruned_df)
    accepted_df = materialized_df.filter(~has_failure).drop("_original", "_failure")
    rejected_df = materialized_df.filter(has_failure).select(
        "_original.*", "_failure.*"
    )
    return write_parquet(accepted_df, published_path), write_parquet(
        rejected_df, quarantine_path
    )
