"""Typed, pseudonymized and aggregated tables built from the cleansed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, year

from rowrinse.functions.amounts import sum_amounts, strict_amount
from rowrinse.functions.columns import names_where
from rowrinse.functions.dates import age_band, to_year_month, strict_date
from rowrinse.functions.identifiers import keyed_hash, mask_ssn
from rowrinse.tables import literal_table

_CONVERSIONS = {"trans_date": strict_date, "dob": strict_date, "amt": strict_amount}


def cast_dates_and_amounts(cleansed_df: DataFrame) -> DataFrame:
    """Cast the date and amount columns, and add ``bad_columns`` and ``trans_month``.

    A value that fails to cast becomes null, and its column is listed in ``bad_columns``.
    """
    cast_exprs = {name: convert(col(name)) for name, convert in _CONVERSIONS.items()}
    cast_failures = {
        name: col(name).isNotNull() & expr.isNull() for name, expr in cast_exprs.items()
    }
    return cleansed_df.withColumns(
        {
            **cast_exprs,
            "bad_columns": names_where(cast_failures),
            "trans_month": to_year_month(cast_exprs["trans_date"]),
        }
    )


def pseudonymize(cleansed_df: DataFrame, secret: str) -> DataFrame:
    """Tokenize accounts deterministically, mask SSNs, reduce ``dob`` to a year and drop free text.

    The secret is passed as a scalar subquery, not a literal, to keep it out of plans and event logs.
    """
    if not secret:
        raise ValueError(
            "Tokens made without a secret could be reversed by trying all accounts"
        )
    secret_subquery = literal_table(
        cleansed_df.sparkSession, [(secret,)], "secret string"
    ).scalar()
    return cleansed_df.select(
        "txn_id",
        keyed_hash(col("acct_num"), secret_subquery).alias("acct_token"),
        mask_ssn(col("ssn")).alias("ssn_masked"),
        "gender",
        year(strict_date(col("dob"))).alias("birth_year"),
        "trans_date",
        "amt",
        "category",
    )


def summarize_spending(cleansed_df: DataFrame) -> DataFrame:
    """Compute row count, account count and exact spend by month, encoded gender and age band.

    Age bands span ten years. Rows with invalid dates are kept under month ``unknown`` or band -1.
    """
    trans_date = strict_date(col("trans_date"))
    return cleansed_df.groupBy(
        to_year_month(trans_date).alias("trans_month"),
        "gender",
        age_band(strict_date(col("dob")), trans_date).alias("age_band"),
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("acct_num").alias("n_accounts"),
        sum_amounts(strict_amount(col("amt"))).alias("amt_total"),
    )
