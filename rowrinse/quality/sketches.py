"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from rowrinse.functions.amounts import strict_amount
from rowrinse.functions.dates import to_year_month
from rowrinse.functions.text import blank_to_null
from rowrinse.operators.cleanse import filter_and_deduplicate
from rowrinse.quality.profiles import cells

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
COUNTED_KEYS = {"accounts": "acct_num", "txns": "txn_id"}

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Keeps the error in a value's estimated count below 0.05% of the column's total value count.
MAX_TRACKED_VALUES = 4096
_NUM_MERGE_TASKS = 256

_TENANT_MONTH_KEYS = ["tenant_id", "landed_month"]


def build_key_sketches(raw_df: DataFrame) -> DataFrame:
    """Count rows and build account and transaction ID sketches per tenant and landing month."""
    sketch_aggs = [
        hll_sketch_agg(blank_to_null(col(source_column)), HLL_LOG_REGISTERS).alias(name)
        for name, source_column in COUNTED_KEYS.items()
    ]
    with_month_df = raw_df.withColumn("landed_month", to_year_month(col("landed_at")))
    return with_month_df.groupBy(*_TENANT_MONTH_KEYS).agg(
        count("*").alias("n_rows"), *sketch_aggs
    )


def estimate_distinct_keys(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct accounts and transactions from sketches alone.

    Multiple sketches for the same month, such as one per batch, are merged.
    """
    monthly_df = sketches_df.groupBy(*_TENANT_MONTH_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in COUNTED_KEYS],
    )
    cumulative_window = Window.partitionBy("tenant_id").orderBy("landed_month")
    return monthly_df.select(
        *_TENANT_MONTH_KEYS,
        "n_rows",
        *[hll_sketch_estimate(name).alias(name) for name in COUNTED_KEYS],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in COUNTED_KEYS
        ],
    )


def estimate_amount_quantiles(df: DataFrame) -> DataFrame:
    """Estimate per-category quantiles of the valid amounts in the cleansed rows.

    Blank categories form one group. The count, minimum and maximum are exact. Each quantile is an
    observed amount, with no interpolation.
    """
    amount = strict_amount(col("amt"))
    category = coalesce(blank_to_null(col("category")), lit(""))
    amounts_df = filter_and_deduplicate(df.filter(amount.isNotNull())).select(
        category.alias("category"), amount.alias("amt")
    )
    quantiles = percentile_approx("amt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return amounts_df.groupBy("category").agg(
        count("*").alias("n_rows"),
        F.min("amt").alias("min_amt"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        F.max("amt").alias("max_amt"),
    )


def find_frequent_values(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.0025
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a column's non-null values.

    Each task builds one frequent-items sketch per column. The sketches are merged in two stages
    so that no single task has to read all of them.
    """
    max_tracked = lit(MAX_TRACKED_VALUES)
    partial_sketches_df = (
        cells(df, column_names)
        .filter(col("value").isNotNull())
        .withColumn("merger", spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy("column_name", "merger")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("n_values"),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy("column_name").agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n_values").alias("n_values"),
    )
    top_k = lit(min(MAX_TRACKED_VALUES, math.ceil(2 / min_share)))
    top_values = call_function("approx_top_k_estimate", col("sketch"), top_k)
    estimates_df = merged_sketches_df.select(
        "column_name",
        inline(top_values).alias("frequent_value", "est_rows"),
        "n_values",
    )
    return estimates_df.filter(col("est_rows") >= col("n_values") * min_share)
