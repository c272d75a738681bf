"""Reconcile row counts and amount totals to verify that a standard run lost no data."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from rowrinse import storage
from rowrinse.functions.amounts import TOTAL_TYPE, sum_amounts, strict_amount
from rowrinse.functions.text import all_not_blank
from rowrinse.operators.cleanse import (
    COPY_COUNT_COLUMN,
    count_copies,
    drop_blank_keys,
    encode_flag,
    require_columns,
)
from rowrinse.sinks.writers import NO_SUCCESS_MARKER_OPTIONS, write_parquet
from rowrinse.tables import KEY_COLUMNS, REQUIRED_COLUMNS, literal_table

REPORT_SCHEMA = f"item string, n_rows bigint, amt_total {TOTAL_TYPE}, n_bad_amt bigint"
REPORT_SUFFIX = ".reconciliation"


class ReconciliationError(RuntimeError):
    """Raised when the dropped and published totals do not sum to the input totals."""


class ControlTotals(NamedTuple):
    n_rows: int
    amt_total: Decimal
    n_bad_amt: int


def publish_and_reconcile(df: DataFrame, snapshot_path: str) -> DataFrame:
    """Publish the cleansed snapshot, write a reconciliation report beside it and return the report.

    The report has control totals for ``extracted``, ``blank_key``, ``duplicate`` and ``published``
    rows, measured independently on the input, during the cleanse and on the written files. The
    snapshot is marked as committed only if ``extracted`` equals the sum of the others; otherwise
    ``ReconciliationError`` is raised.
    """
    require_columns(df, [*REQUIRED_COLUMNS, "amt"])
    has_blank_key = (~all_not_blank(KEY_COLUMNS)).cast("int")
    extracted_totals, blank_key_totals = df.agg(
        _control_totals_struct(lit(1)), _control_totals_struct(has_blank_key)
    ).first()

    duplicate_metrics = Observation()
    counts_df = count_copies(drop_blank_keys(df))
    observed_df = counts_df.observe(
        duplicate_metrics, *_control_total_columns(col(COPY_COUNT_COLUMN) - 1)
    )
    published_df = write_parquet(
        encode_flag(observed_df.drop(COPY_COUNT_COLUMN)),
        snapshot_path,
        **NO_SUCCESS_MARKER_OPTIONS,
    )
    (published_totals,) = published_df.agg(_control_totals_struct(lit(1))).first()

    control_totals = {
        "extracted": ControlTotals(*extracted_totals),
        "blank_key": ControlTotals(*blank_key_totals),
        "duplicate": ControlTotals(**duplicate_metrics.get),
        "published": ControlTotals(*published_totals),
    }
    report_rows = [(item, *totals) for item, totals in control_totals.items()]
    report_df = literal_table(df.sparkSession, report_rows, REPORT_SCHEMA).coalesce(1)
    stored_report_df = write_parquet(
        report_df, snapshot_path.rstrip("/") + REPORT_SUFFIX
    )
    input_totals, *outcome_totals = control_totals.values()
    if input_totals != tuple(map(sum, zip(*outcome_totals))):
        raise ReconciliationError(
            f"The items of {snapshot_path} don't add up: {control_totals}"
        )
    storage.mark_committed(df.sparkSession, snapshot_path)
    return stored_report_df


def _control_totals_struct(weight: Column) -> Column:
    return struct(*_control_total_columns(weight))


def _control_total_columns(weight: Column) -> list[Column]:
    """Build the aggregate expressions for ``ControlTotals``, weighting each row by ``weight``."""
    amount = strict_amount(col("amt"))
    return [
        zeroifnull(F.sum(weight)).alias("n_rows"),
        sum_amounts(amount * weight).alias("amt_total"),
        zeroifnull(F.sum(when(amount.isNull(), weight))).alias("n_bad_amt"),
    ]
