"""Exact profiles of string columns, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from rowrinse.functions.columns import column, names_where
from rowrinse.functions.dates import strict_date
from rowrinse.functions.text import (
    all_not_blank,
    is_blank,
    is_not_blank,
    matches,
    shape,
)
from rowrinse.operators.cleanse import (
    COPY_COUNT_COLUMN,
    FLAG_COLUMN,
    count_copies,
    to_flag,
)
from rowrinse.tables import KEY_COLUMNS, literal_table
from rowrinse.workspace import materialize

MIN_TYPE_MATCH_PERCENT = 95

# Reject leading zeros so that zero-padded identifiers are inferred as strings.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,8})"


def cells(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the named columns into ``column_name`` and ``value``, casting values to string."""
    string_cols = [column(name).cast("string").alias(name) for name in names]
    return df.unpivot(list(keep), string_cols, "column_name", "value")


def profile_cleanse(df: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, length range and mode for every column.

    Each column is profiled before (``extracted``) and after (``transformed``) the standard
    cleanse. Both profiles are computed from the distinct rows, weighted by the number of times
    each row occurs at that stage.
    """
    copy_count = col(COPY_COUNT_COLUMN)
    valid_weight = all_not_blank(KEY_COLUMNS).cast("long")
    zero = lit(0)
    weighted_values = [
        _build_weighted_value_struct(
            name,
            column(name),
            copy_count,
            zero if name == FLAG_COLUMN else valid_weight,
        )
        for name in df.columns
    ]
    weighted_values.append(
        _build_weighted_value_struct(
            FLAG_COLUMN, to_flag(column(FLAG_COLUMN)), zero, valid_weight
        )
    )
    frequencies_df = (
        count_copies(df)
        .select(inline(array(*weighted_values)))
        .groupBy("column_name", "value")
        .agg(
            F.sum("extracted").alias("extracted"),
            F.sum("transformed").alias("transformed"),
        )
        .transform(_with_placeholder_rows, df.columns)
        .unpivot(["column_name", "value"], ["extracted", "transformed"], "stage", "n")
    )

    frequency = col("n")
    value = when(frequency > 0, col("value"))
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), "value"))
    )
    return frequencies_df.groupBy("stage", "column_name").agg(
        zeroifnull(F.sum(frequency)).alias("n_rows"),
        zeroifnull(F.sum(when(value.isNull(), frequency))).alias("n_null"),
        zeroifnull(F.sum(when(value.isNotNull() & is_blank(value), frequency))).alias(
            "n_blank"
        ),
        count(value).alias("n_distinct"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )


def profile_value_formats(raw_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return row count, tenant count, first landing time and row share per column and format."""
    tenant_counts_df = (
        cells(raw_df, names, keep=["tenant_id", "landed_at"])
        .filter(col("value").isNotNull())
        .groupBy("column_name", shape(col("value")).alias("shape"), "tenant_id")
        .agg(count("*").alias("n_rows"), F.min("landed_at").alias("first_landed"))
    )
    formats_df = materialize(
        tenant_counts_df.groupBy("column_name", "shape").agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_tenants"),
            F.min("first_landed").alias("first_landed"),
        )
    )
    # Small enough to broadcast: one row per profiled column.
    totals_df = broadcast(
        formats_df.groupBy("column_name").agg(F.sum("n_rows").alias("n_values"))
    )
    row_share = (col("n_rows") / col("n_values")).alias("row_share")
    return formats_df.join(totals_df, "column_name").select(
        *formats_df.columns, row_share
    )


def suggest_types(df: DataFrame) -> DataFrame:
    """Infer each column's type, trying boolean, int, double and date in that order.

    A type must match at least ``MIN_TYPE_MATCH_PERCENT`` percent of the non-blank values.
    Falls back to string if none does.
    """
    value = col("value")
    type_checks = {
        "boolean": matches(value, "(?i)true|false"),
        "int": matches(value, _INTEGER_PATTERN),
        "double": matches(value, _INTEGER_PATTERN + "(?:[.][0-9]++)?"),
        "date": strict_date(value).isNotNull(),
    }
    counts_df = (
        _with_placeholder_rows(cells(df, df.columns), df.columns)
        .groupBy("column_name")
        .agg(
            count_if(is_not_blank(value)).alias("n_values"),
            *[
                count_if(check).alias(f"n_{name}")
                for name, check in type_checks.items()
            ],
        )
    )
    threshold = greatest(col("n_values") * MIN_TYPE_MATCH_PERCENT, lit(1))
    matching_types = names_where(
        {name: col(f"n_{name}") * 100 >= threshold for name in type_checks}
    )
    return counts_df.withColumn(
        "return_type", coalesce(get(matching_types, 0), lit("string"))
    )


def _build_weighted_value_struct(
    name: str, value: Column, extracted: Column, transformed: Column
) -> Column:
    return struct(
        lit(name).alias("column_name"),
        value.cast("string").alias("value"),
        extracted.alias("extracted"),
        transformed.alias("transformed"),
    )


def _with_placeholder_rows(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add an uncounted placeholder row per column so that empty tables are still profiled."""
    placeholders_df = literal_table(
        values.sparkSession, [(name,) for name in names], "column_name string"
    )
    return values.unionByName(placeholders_df, allowMissingColumns=True)
